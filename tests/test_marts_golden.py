"""Hand-worked marketplace: every mart checked against values computed by hand from the rules."""

from __future__ import annotations

import pytest

from conftest import write_snapshot
from marketlens.plans import marts


def ts(day: int, hh: int = 0, mm: int = 0) -> str:
    return f"2018-01-{day:02d} {hh:02d}:{mm:02d}:00"


ORDERS = [
    ("o1", "c1", "delivered", ts(1, 23), ts(2, 1), ts(10, 8), ts(10)),
    ("o2", "c2", "delivered", ts(1, 10), ts(5, 10), ts(7, 10), ts(10)),
    ("o3", "c2", "delivered", ts(3, 10), "", "", ts(12)),
    ("o4", "c9", "shipped", ts(4, 10), ts(5, 10), "", ts(15)),
]
ITEMS = [
    ("o1", "1", "p2", "s1", ts(3), "100", "10"),
    ("o1", "2", "p1", "s2", ts(3), "50", "20"),
    ("o2", "1", "p1", "s1", ts(3), "200", "25"),
    ("o4", "1", "p1", "s2", ts(6), "80", "8"),
]
REVIEWS = [
    ("r1", "o1", "1", "não recebi"),
    ("r2", "o2", "5", ""),
    ("r3", "o2", "4", "muito bom"),
    ("r4", "o9", "3", ""),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    tables = {
        "customers": [
            dict(customer_id="c1", customer_unique_id="u1", customer_zip_code_prefix="01001",
                 customer_city="sao paulo", customer_state="SP"),
            dict(customer_id="c2", customer_unique_id="u2", customer_zip_code_prefix="20000",
                 customer_city="rio", customer_state="RJ"),
        ],
        "sellers": [
            dict(seller_id="s1", seller_zip_code_prefix="01002", seller_city="sao paulo", seller_state="SP"),
            dict(seller_id="s2", seller_zip_code_prefix="20001", seller_city="rio", seller_state="RJ"),
        ],
        "products": [
            dict(product_id="p1", product_category_name="beleza", product_name_lenght="10",
                 product_description_lenght="120", product_photos_qty="2", product_weight_g="500",
                 product_length_cm="10", product_height_cm="10", product_width_cm="10"),
            dict(product_id="p2"),
        ],
        "category_translation": [dict(product_category_name="beleza", product_category_name_english="beauty")],
        "shop_orders": [
            dict(zip(
                ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_delivered_carrier_date", "order_delivered_customer_date",
                 "order_estimated_delivery_date"], o))
            for o in ORDERS
        ],
        "order_items": [
            dict(zip(["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                      "freight_value"], i))
            for i in ITEMS
        ],
        "order_reviews": [
            dict(review_id=r, order_id=o, review_score=s, review_comment_message=m,
                 review_creation_date=ts(11), review_answer_timestamp=ts(12))
            for r, o, s, m in REVIEWS
        ],
    }
    return write_snapshot(spark, folder, tables)


def test_review_sentiment_mart(spark, golden):
    rows = {r.review_id: r for r in marts.run_mart_review_sentiment(spark, golden).collect()}
    got = {
        k: (r.comment_length, r.sentiment_category, r.customer_feedback_topic, r.customer_city, r.customer_state,
            r.category_english)
        for k, r in rows.items()
    }
    assert got == {
        "r1": (11, "Negative", "Warehouse (Missing Items / Quantity Shortage)", "sao paulo", "SP", ""),
        "r2": (None, "Positive", "General Appreciation", "rio", "RJ", "beauty"),
        "r3": (9, "Positive", "General Appreciation", "rio", "RJ", "beauty"),
        "r4": (None, "Neutral", "Neutral / No Comment", "", "", ""),
    }


def test_review_sentiment_unicode_lengths(spark, golden):
    rows = {r.review_id: r for r in marts.run_mart_review_sentiment_unicode(spark, golden).collect()}
    assert rows["r1"].comment_length == 10
    assert rows["r3"].comment_length == 9


def test_delivery_impact_mart(spark, golden):
    got = sorted(
        (r.order_id, r.review_score, r.is_late, r.days_delay, r.seller_handling_days, r.carrier_transit_days,
         r.freight_value_pct)
        for r in marts.run_mart_delivery_impact(spark, golden).collect()
    )
    assert got == sorted([
        ("o1", 1, 1, 0, 1, 8, 20.0),
        ("o2", 5, 0, -3, 4, 2, 12.5),
        ("o2", 4, 0, -3, 4, 2, 12.5),
        ("o3", 0, 0, 0, 0, 0, 0.0),
    ])


def test_delivery_impact_nulls_keeps_unmatched_null(spark, golden):
    rows = [r for r in marts.run_mart_delivery_impact_nulls(spark, golden).collect() if r.order_id == "o3"]
    assert len(rows) == 1
    r = rows[0]
    assert (r.review_score, r.days_delay, r.seller_handling_days, r.carrier_transit_days, r.freight_value_pct) == (
        None, None, None, None, None)
    assert r.is_late == 0


def test_seller_quality_mart(spark, golden):
    got = sorted(
        (r.order_id, r.product_id, r.seller_id, r.review_score, r.product_category, r.total_seller_orders,
         r.seller_bayesian_rating, r.seller_late_shipping_rate)
        for r in marts.run_mart_seller_quality(spark, golden).collect()
    )
    assert got == sorted([
        ("o1", "p2", "s1", 1, "", 2, 3.26, 66.67),
        ("o2", "p1", "s1", 5, "beauty", 2, 3.26, 66.67),
        ("o2", "p1", "s1", 4, "beauty", 2, 3.26, 66.67),
        ("o1", "p1", "s2", 1, "beauty", 2, 2.93, 0.0),
        ("o4", "p1", "s2", 0, "beauty", 2, 2.93, 0.0),
    ])


def test_regional_gaps_mart(spark, golden):
    got = sorted(
        (r.customer_state, r.customer_city, r.total_orders, r.avg_review_score, r.pct_orders_late,
         r.avg_freight_value, r.pct_interstate_shipments)
        for r in marts.run_mart_regional_gaps(spark, golden).collect()
    )
    assert got == sorted([
        ("SP", "sao paulo", 1, 1.0, 200.0, 15.0, 50.0),
        ("RJ", "rio", 2, 3.0, 0.0, 16.67, 100.0),
        ("", "", 1, 0.0, 0.0, 8.0, 100.0),
    ])


def test_regional_gaps_order_share(spark, golden):
    got = {
        (r.customer_state, r.customer_city): (r.pct_orders_late, r.pct_interstate_shipments)
        for r in marts.run_mart_regional_gaps_order_share(spark, golden).collect()
    }
    assert got[("SP", "sao paulo")] == (100.0, 100.0)
    assert got[("RJ", "rio")] == (0.0, 100.0)


def test_yearly_order_rating(spark, golden):
    got = [tuple(r) for r in marts.run_yearly_order_rating(spark, golden).collect()]
    assert got == [(2018, 4, 3.33)]


def test_seller_scorecard_matches_mart(spark, golden):
    card = {r.seller_id: r for r in marts.run_seller_scorecard(spark, golden).collect()}
    assert card["s1"].item_review_rows == 3
    assert card["s2"].item_review_rows == 2
    assert card["s1"].seller_bayesian_rating == 3.26
