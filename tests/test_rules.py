"""Typing, rounding, classifier and archive-selection rules, case by case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.numbers import round2
from marketlens.functions.timestamps import parse_double, parse_timestamp, parse_uint
from marketlens.operators.sentiment import label_reviews
from marketlens.operators.typing import rejected_values, type_table


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_timestamp_forms(spark):
    values = [
        "2018-01-02",
        "2018-01-02 03:04:05",
        "2018-01-02T03:04:05",
        "2018-01-02T03:04:05Z",
        "2018-01-02T03:04:05+02:00",
        "2018-01-02T03:04:05-03:30",
        "02/01/2018",
        "2018-02-30 00:00:00",
        "2018-01-02 03:04:05Z",
        "",
        " 2018-01-02",
    ]
    got = [r[0] for r in one_col(spark, values).select(parse_timestamp(F.col("v"))).collect()]
    assert got == [
        dt.datetime(2018, 1, 2),
        dt.datetime(2018, 1, 2, 3, 4, 5),
        dt.datetime(2018, 1, 2, 3, 4, 5),
        dt.datetime(2018, 1, 2, 3, 4, 5),
        dt.datetime(2018, 1, 2, 1, 4, 5),
        dt.datetime(2018, 1, 2, 6, 34, 5),
        None,
        None,
        None,
        None,
        None,
    ]


def test_unsigned_and_double_rules(spark):
    got = [r[0] for r in one_col(spark, ["200", "300", "007", "-1", "40.0", "", " 5"]).select(
        parse_uint(F.col("v"), 255)).collect()]
    assert got == [200, None, 7, None, None, None, None]
    got = [r[0] for r in one_col(spark, ["58.90", "-19.5", "1e3", "abc", "", "0.0"]).select(
        parse_double(F.col("v"))).collect()]
    assert got == [58.9, -19.5, 1000.0, None, None, 0.0]


def test_round2_half_even_on_scaled_double(spark):
    got = [r[0] for r in one_col(spark, [3.125, 1.015, 1.245, 2.5, -0.125], "double").select(
        round2(F.col("v"))).collect()]
    assert got == [3.12, 1.01, 1.25, 2.5, -0.12]


def test_blank_optional_becomes_null_and_space_is_kept(spark):
    raw = spark.createDataFrame(
        [("r1", "o1", "5", "", " ", "2018-01-01", "2018-01-02 00:00:00")], schemas.ORDER_REVIEWS.staging_schema
    )
    row = type_table(raw, schemas.ORDER_REVIEWS).first()
    assert row.review_comment_title is None
    assert row.review_comment_message == " "
    assert row.review_score == 5


def test_rejected_value_fails_the_table_and_is_audited(spark):
    raw = spark.createDataFrame(
        [("o1", "1", "p", "s", "2018-01-01", "", "1.0"), ("o2", "300", "p", "s", "2018-01-01", "2.0", "1.0")],
        schemas.ORDER_ITEMS.staging_schema,
    )
    with pytest.raises(Exception, match="rejected"):
        type_table(raw, schemas.ORDER_ITEMS).collect()
    audit = sorted(tuple(r) for r in rejected_values(raw, schemas.ORDER_ITEMS).collect())
    assert audit == [("order_items", "order_item_id", "o2", "300"), ("order_items", "price", "o1", "")]


def test_text_columns_pass_unchanged(spark):
    raw = spark.createDataFrame(
        [("c1", "u1", "01001", " Sao  Paulo", "NA"), ("c2", "null", "", "", "SP")], schemas.CUSTOMERS.staging_schema
    )
    assert [tuple(r) for r in type_table(raw, schemas.CUSTOMERS).collect()] == [
        ("c1", "u1", "01001", " Sao  Paulo", "NA"),
        ("c2", "null", "", "", "SP"),
    ]


# Messages are made up for the test; each exercises one rule of the classifier.
CLASSIFIER_CASES = [
    ("não recebi", 5, "Negative", "Warehouse (Missing Items / Quantity Shortage)"),
    ("bom mas demorou", 4, "Negative", "Logistics (Delay)"),
    ("Veio QUEBRADO", 3, "Negative", "Product Quality (Defect)"),
    ("produto errado", 3, "Negative", "Warehouse (Wrong Delivery)"),
    ("entrega com defeito", 1, "Negative", "Logistics (Delay)"),
    ("incompleto", 3, "Negative", "Warehouse (Missing Items / Quantity Shortage)"),
    ("NÃO RECEBI", 5, "Positive", "General Appreciation"),
    ("não recomendo", 1, "Positive", "General Appreciation"),
    ("rápido e perfeito", 3, "Positive", "Praise: Fast Delivery"),
    ("excelente", 2, "Positive", "Praise: Product Quality"),
    ("ótimo", 3, "Neutral", "Neutral / No Comment"),
    ("100%", 3, "Positive", "General Appreciation"),
    ("100 unidades", 3, "Neutral", "Neutral / No Comment"),
    ("veio danificado", 2, "Negative", "Product Quality (Defect)"),
    ("antes do prazo", 4, "Positive", "Praise: Fast Delivery"),
    (None, 2, "Negative", "Other Complaints (Rating-based)"),
    (None, 3, "Neutral", "Neutral / No Comment"),
    ("", 5, "Positive", "General Appreciation"),
]


def test_classifier_cases(spark):
    df = spark.createDataFrame(
        [(i, m, s) for i, (m, s, _, _) in enumerate(CLASSIFIER_CASES)],
        "i int, review_comment_message string, review_score int",
    )
    got = {r.i: (r.sentiment_category, r.customer_feedback_topic) for r in label_reviews(df).collect()}
    assert got == {i: (c[2], c[3]) for i, c in enumerate(CLASSIFIER_CASES)}


def test_unicode_fold_matches_upper_case_accents(spark):
    df = spark.createDataFrame([("NÃO RECEBI", 5)], "review_comment_message string, review_score int")
    row = label_reviews(df, fold="unicode").first()
    assert (row.sentiment_category, row.customer_feedback_topic) == (
        "Negative", "Warehouse (Missing Items / Quantity Shortage)")


LISTING = "file_name string, size_bytes bigint, modified_at timestamp_ntz"
