"""Experience reports on small hand-worked rows, and their sums over a snapshot."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import write_snapshot
from marketlens.plans import experience


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Invented orders: u1 returns after a late first delivery, u2 orders again before the first one arrived."""
    order = lambda i, c, bought, got, due: dict(
        order_id=i, customer_id=c, order_status="delivered" if got else "shipped", order_purchase_timestamp=bought,
        order_delivered_customer_date=got, order_estimated_delivery_date=due,
    )
    line = lambda o, s, price, freight: dict(order_id=o, order_item_id="1", product_id="p", seller_id=s, shipping_limit_date="2021-01-03", price=price, freight_value=freight)
    review = lambda r, o, score, made, answered: dict(review_id=r, order_id=o, review_score=score, review_creation_date=made, review_answer_timestamp=answered)
    tables = {
        "customers": [dict(customer_id=f"c{i}", customer_unique_id=u, customer_state="SP") for i, u in enumerate(["u1", "u1", "u2", "u2"])],
        "shop_orders": [
            order("a", "c0", "2021-01-01", "2021-01-10", "2021-01-05"),
            order("b", "c1", "2021-01-12", "", "2021-01-20"),
            order("c", "c2", "2021-02-01", "2021-02-10", "2021-02-15"),
            order("d", "c3", "2021-02-05", "", "2021-02-20"),
        ],
        "order_items": [line("a", "s", "100", "10"), line("c", "s", "100", "30"), line("x", "t", "50", "5")],
        "order_reviews": [review("r", "a", "1", "2021-01-11", "2021-01-12"), review("q", "c", "5", "2021-02-11", "2021-02-13")],
    }
    return write_snapshot(spark, str(tmp_path_factory.mktemp("shop")), tables)


def test_only_orders_after_the_delivery_are_returns(spark, shop):
    found = {tuple(r) for r in experience.run_loyalty_after_first_delivery(spark, shop).collect()}
    assert found == {(2021, True, 1, 1, 1, 1.0, 2.0), (2021, False, 5, 1, 0, 0.0, None)}


def test_answers_count_as_quick_up_to_a_full_day(spark, shop):
    found = {r.seller_id: tuple(r)[1:4] for r in experience.run_seller_response_sla(spark, shop).collect()}
    assert found == {"s": (2, 0.5, 36.0), "t": (0, None, None)}


def test_freight_is_split_by_complaints(spark, shop):
    (row,) = experience.run_category_freight_burden(spark, shop).collect()
    assert tuple(row) == ("", 3, 250.0, 45.0, 18.0, 1, 10.0, 23.33)


def test_streaks_cross_years_and_end_at_gaps(spark):
    late = {"s": ["2021-11", "2021-12", "2022-01", "2022-03", "2022-04"], "t": ["2021-11", "2022-01"], "v": ["2021-11", "2021-12", "2022-03", "2022-04"]}
    rows = [(s, m, 4, 2) for s, months in late.items() for m in months] + [("u", m, 10, 0) for m in sorted({m for ms in late.values() for m in ms})]
    found = experience.consistently_slow_sellers(spark.createDataFrame(rows, "seller_id string, limit_month string, lines long, late_lines long"))
    assert {tuple(r) for r in found.collect()} == {("s", 3, "2021-11", "2022-01", 12, 6, 0.5), ("v", 2, "2022-03", "2022-04", 8, 4, 0.5)}


def test_effects_sum_to_the_change_of_the_mean(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    s = experience.Snapshot(spark, folder)
    years = s.core_distinct("order_reviews").join(s.core_distinct("shop_orders"), "order_id").groupBy(F.year("order_purchase_timestamp").alias("y"))
    mean = {r.y: r.m for r in years.agg(F.avg("review_score").alias("m")).collect()}
    found = experience.run_rating_change_drivers(spark, folder).groupBy("purchase_year", "driver").agg(F.sum(F.col("score_effect") + F.col("mix_effect")).alias("e")).collect()
    assert len(found) == 3 * (len(mean) - 1)
    assert all(r.e == pytest.approx(mean[r.purchase_year] - mean[r.purchase_year - 1]) for r in found)


def test_each_level_of_the_cube_sums_to_its_total(spark, data_dir):
    rows = experience.run_experience_cube(spark, os.path.join(data_dir, "sf0.001")).collect()
    names = ["purchase_month", "customer_state", "category_english"]
    (total,) = [r for r in rows if all(r[n] is None for n in names)]
    for n in names:
        level = [r for r in rows if r[n] is not None and all(r[m] is None for m in names if m != n)]
        for measure in ("orders", "delivered", "late", "reviews", "negative_reviews"):
            assert sum(r[measure] for r in level) == total[measure]
