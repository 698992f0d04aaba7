"""Values at the edge of the typing rules, long fields, time zones and interrupted refreshes."""

from __future__ import annotations

import io
import os
import time

import pytest
from pyspark.sql import functions as F

from marketlens.functions import timestamps as ts
from marketlens.plans import reviews
from marketlens.warehouse import merge


def test_line_feeds_and_infinite_values_are_rejected(spark):
    rows = [("5\n", "5.5\n", "2022-01-01\n"), ("0" * 30 + "7", "1e999", "2022-01-01"), ("70000000000", "-1e-400", "")]
    df = spark.createDataFrame(rows, "u string, d string, t string")
    out = df.select(ts.parse_uint(F.col("u"), 2**32 - 1), ts.parse_double(F.col("d")), ts.is_valid_timestamp(F.col("t"))).collect()
    assert [tuple(r) for r in out] == [(None, None, False), (7, None, True), (None, 0.0, False)]


def test_answer_delay_does_not_follow_the_session_time_zone(spark):
    df = spark.createDataFrame([(5, "2022-03-13 00:00:00", "2022-03-13 12:00:00")], "review_score int, a string, b string")
    typed = df.select("review_score", F.col("a").cast("timestamp_ntz").alias("review_creation_date"), F.col("b").cast("timestamp_ntz").alias("review_answer_timestamp"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert reviews.review_response_time(typed).first()["avg_hours"] == 12.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_row_hash_sees_which_column_holds_a_value(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "title string, message string")
    assert df.select(merge._row_hash(["title", "message"])).distinct().count() == 2
