"""Reports on hand-worked rows with repeats, orphans, blanks and ties."""

from __future__ import annotations

import pytest

from conftest import write_snapshot
from marketlens.plans import delivery, geo, leads, payments, reviews, sellers


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Invented orders: a is late, b arrives exactly at its estimate, c has no delivery time, d was cancelled."""
    names = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    orders = [
        ("a", "c1", "delivered", "2021-01-01 23:00:00", "2021-01-03", "2021-01-10 01:00:00", "2021-01-09"),
        ("a", "c1", "delivered", "2021-01-01 23:00:00", "2021-01-03", "2021-01-10 01:00:00", "2021-01-09"),
        ("b", "missing", "delivered", "2021-01-31", "2021-02-01", "2021-02-05", "2021-02-05"),
        ("c", "c1", "delivered", "2021-02-10", "", "", "2021-03-01"),
        ("d", "c1", "canceled", "2021-02-11", "2021-02-12", "2021-02-20", "2021-02-15"),
    ]
    opinions = [("r1", "a", "1"), ("r1", "a", "1"), ("r2", "a", "2"), ("r3", "orphan", "5"), ("r4", "c", "4")]
    times = dict(review_creation_date="2021-03-01", review_answer_timestamp="2021-03-02")
    lines = [("a", "2021-01-02"), ("b", "2021-02-01"), ("orphan", "2021-02-02")]
    paid = [("a", "1", "boleto", "1", "10.00"), ("a", "1", "boleto", "1", "10.00"), ("a", "2", "boleto", "3", "20.00"), ("b", "1", "voucher", "1", "10.00")]
    payment = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]
    tables = {
        "order_payments": [dict(zip(payment, p, strict=True)) for p in paid],
        "mql": [dict(mql_id=m, landing_page_id=p) for m, p in [("m1", "p1"), ("m2", "p1"), ("m3", "p2")]],
        "closed_deals": [dict(mql_id="m1", seller_id="s")],
        "customers": [dict(customer_id="c1", customer_unique_id="u", customer_state="SP")],
        "shop_orders": [dict(zip(names, o, strict=True)) for o in orders],
        "order_reviews": [dict(zip(["review_id", "order_id", "review_score"], r, strict=True)) | times for r in opinions],
        "order_items": [dict(order_id=o, order_item_id="1", product_id="p", seller_id="s", shipping_limit_date=d, price="1", freight_value="1") for o, d in lines],
    }
    return write_snapshot(spark, str(tmp_path_factory.mktemp("shop")), tables)


@pytest.mark.parametrize(
    "run,expected",
    [
        (delivery.run_late_vs_ontime_scores, {(1, 1, 2, 1.5, 1.0), (0, 1, 0, None, None)}),
        (delivery.run_delay_bucket_scores, {(1, 1, 2, 1.5)}),
        (delivery.run_delivery_legs_by_state, {("SP", 1, 2.0, 7.0, 9.0), ("", 1, 1.0, 4.0, 5.0)}),
        (delivery.run_monthly_delivery_trend, {("2021-01", 2, 2, 1, 0.5, 1.5), ("2021-02", 2, 0, 0, None, 4.0)}),
        (sellers.run_seller_late_handoff_by_month, {("s", "2021-01", 1, 1, 1.0), ("s", "2021-02", 2, 0, 0.0)}),
        (delivery.run_order_status_summary, {("delivered", 3, 2, 2, 2, 7 / 3), ("canceled", 1, 1, 1, 0, None)}),
        (geo.run_repeat_customer_share, {("SP", 1, 1, 1.0)}),
        (payments.run_payment_type_mix, {("boleto", 2, 1, 30.0, 2.0, 0.75), ("voucher", 1, 1, 10.0, 1.0, 0.25)}),
        (leads.run_landing_page_conversion, {("p1", 2, 1, 0.5), ("p2", 1, 0, 0.0)}),
        (reviews.run_duplicate_review_audit, {("order_id", "a", 2, 2)}),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_report(spark, shop, run, expected):
    assert {tuple(r) for r in run(spark, shop).collect()} == expected
