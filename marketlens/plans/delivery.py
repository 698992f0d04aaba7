"""Delivery service reports: lateness against reviews, delay buckets, legs, trend and backlog.

Every report counts an exact repeated input row once (``Snapshot.core_distinct``).
Order headers are de-duplicated on ``order_id``, so each order contributes one
row, and reviews are reduced to per-order totals before they meet the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import safe_ratio
from marketlens.functions.timestamps import calendar_days, year_month
from marketlens.plans.marts import is_late
from marketlens.sources.tables import Snapshot


def _review_stats(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum("review_score").alias("score_sum"),
        F.sum(F.when(F.col("review_score") <= 2, 1).otherwise(0)).alias("low_rows"),
    )


def _delivered_with_time(orders: DataFrame) -> DataFrame:
    return orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )


def _customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the customer_state of their customer ('' when missing)."""
    return orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left").withColumn(
        "customer_state", F.coalesce("customer_state", F.lit(""))
    )


def late_vs_ontime_scores(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review volume, mean score and low-score share for late versus on-time delivered orders."""
    delivered = _delivered_with_time(orders).select(
        "order_id",
        is_late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("is_late"),
    )
    per_order = delivered.join(_review_stats(reviews), "order_id", "left")
    out = per_order.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("review_rows"), F.lit(0)).alias("reviews"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("low_rows").alias("low_rows"),
    )
    return out.select(
        F.col("is_late").cast("int"),
        F.col("orders").cast("long"),
        F.col("reviews").cast("long"),
        safe_ratio(F.col("score_sum"), F.col("reviews")).alias("avg_score"),
        safe_ratio(F.col("low_rows"), F.col("reviews")).alias("low_score_share"),
    )


def delay_bucket_scores(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per calendar-day delay against the estimate: reviewed orders, review rows and mean score."""
    delivered = _delivered_with_time(orders).select(
        "order_id",
        calendar_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias(
            "days_delay"
        ),
    )
    per_order = delivered.join(_review_stats(reviews), "order_id", "inner")
    return per_order.groupBy("days_delay").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("review_rows").cast("long").alias("reviews"),
        (F.sum("score_sum") / F.sum("review_rows")).alias("avg_score"),
    )


def delivery_legs_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: mean days with the seller, with the carrier and in total."""
    delivered = _delivered_with_time(orders).where(F.col("order_delivered_carrier_date").isNotNull())
    legs = _customer_state(delivered, customers).select(
        "customer_state",
        "order_id",
        calendar_days(F.col("order_delivered_carrier_date"), F.col("order_purchase_timestamp")).alias("handling"),
        calendar_days(F.col("order_delivered_customer_date"), F.col("order_delivered_carrier_date")).alias(
            "transit"
        ),
        calendar_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("total"),
    )
    return legs.groupBy("customer_state").agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.avg("handling").alias("avg_handling_days"),
        F.avg("transit").alias("avg_transit_days"),
        F.avg("total").alias("avg_total_days"),
    )


def monthly_delivery_trend(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per purchase month: orders, delivered, late, late share and mean review score."""
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    per_order = orders.select(
        "order_id",
        year_month(F.col("order_purchase_timestamp")).alias("purchase_month"),
        F.when(delivered, 1).otherwise(0).alias("delivered"),
        F.when(delivered, is_late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")))
        .otherwise(0)
        .alias("late"),
    ).join(_review_stats(reviews), "order_id", "left")
    out = per_order.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("delivered").alias("delivered"),
        F.sum("late").alias("late"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("review_rows").alias("review_rows"),
    )
    return out.select(
        "purchase_month",
        F.col("orders").cast("long"),
        F.col("delivered").cast("long"),
        F.col("late").cast("long"),
        safe_ratio(F.col("late"), F.col("delivered")).alias("late_share"),
        safe_ratio(F.col("score_sum"), F.col("review_rows")).alias("avg_score"),
    )


CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def undelivered_backlog(orders: DataFrame) -> DataFrame:
    """Open orders past their estimate at the snapshot time (the latest purchase), with days overdue."""
    as_of = orders.agg(F.max("order_purchase_timestamp")).scalar()
    open_orders = orders.where(
        F.col("order_delivered_customer_date").isNull() & ~F.col("order_status").isin(*CLOSED_STATUSES)
    )
    return open_orders.where(F.col("order_estimated_delivery_date") < as_of).select(
        "order_id",
        "order_status",
        "order_estimated_delivery_date",
        F.greatest(calendar_days(as_of, F.col("order_estimated_delivery_date")), F.lit(0)).alias("days_overdue"),
    )


def order_status_summary(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order status: orders, how many carry carrier and delivery times and reviews, mean score."""
    per_order = orders.select(
        "order_id",
        "order_status",
        F.col("order_delivered_carrier_date").isNotNull().cast("int").alias("has_carrier"),
        F.col("order_delivered_customer_date").isNotNull().cast("int").alias("has_delivery"),
    ).join(_review_stats(reviews), "order_id", "left")
    out = per_order.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("has_carrier").alias("with_carrier"),
        F.sum("has_delivery").alias("with_delivery"),
        F.count("review_rows").alias("reviewed"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("review_rows").alias("review_rows"),
    )
    return out.select(
        "order_status",
        F.col("orders").cast("long"),
        F.col("with_carrier").cast("long"),
        F.col("with_delivery").cast("long"),
        F.col("reviewed").cast("long"),
        safe_ratio(F.col("score_sum"), F.col("review_rows")).alias("avg_score"),
    )


def approx_delay_quantiles_by_state(orders: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per customer state: exact order count and approximate p50, p90, p99 of the delay in days.

    ``percentile_approx`` keeps a mergeable quantile summary per state, so it
    aggregates partially on each executor; its rank error is at most
    1/``accuracy`` of the state's orders, and it returns observed values.
    """
    delivered = _customer_state(_delivered_with_time(orders), customers).select(
        "customer_state",
        calendar_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias(
            "days_delay"
        ),
    )
    q = F.percentile_approx("days_delay", [0.5, 0.9, 0.99], accuracy)
    out = delivered.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select(
        "customer_state",
        F.col("orders").cast("long"),
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


# --------------------------------------------------------------------------
# Runs against a snapshot folder
# --------------------------------------------------------------------------


def run_late_vs_ontime_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return late_vs_ontime_scores(s.core_distinct("shop_orders"), s.core_distinct("order_reviews"))


def run_delay_bucket_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return delay_bucket_scores(s.core_distinct("shop_orders"), s.core_distinct("order_reviews"))


def run_delivery_legs_by_state(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return delivery_legs_by_state(s.core_distinct("shop_orders"), s.core_distinct("customers"))


def run_monthly_delivery_trend(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return monthly_delivery_trend(s.core_distinct("shop_orders"), s.core_distinct("order_reviews"))


def run_undelivered_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return undelivered_backlog(Snapshot(spark, folder).core_distinct("shop_orders"))


def run_order_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return order_status_summary(s.core_distinct("shop_orders"), s.core_distinct("order_reviews"))


def run_approx_delay_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return approx_delay_quantiles_by_state(s.core_distinct("shop_orders"), s.core_distinct("customers"))
