"""Payment reports: payment-type mix and reconciliation of payments against item totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import Snapshot


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: payments, orders, total value, mean instalments and share of all value."""
    per_order = payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("value"),
        F.sum("payment_installments").alias("installments"),
    )
    out = per_order.groupBy("payment_type").agg(
        F.sum("payments").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").alias("total_value"),
        (F.sum("installments") / F.sum("payments")).alias("avg_installments"),
    )
    grand_total = payments.agg(F.sum("payment_value")).scalar()
    return out.select(
        "payment_type",
        F.col("payments").cast("long"),
        F.col("orders").cast("long"),
        F.col("total_value").cast("double"),
        F.col("avg_installments").cast("double"),
        F.try_divide(F.col("total_value"), grand_total).alias("value_share"),
    )


def order_payment_reconciliation(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose payments differ from item prices plus freight by more than one cent.

    Both sides are summed per order first and then full-outer joined on
    ``order_id``; the comparison is made in whole cents (half-even) so that
    binary fractions cannot blur the one-cent threshold.
    """
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    billed = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("billed"))
    both = paid.join(billed, "order_id", "full_outer")
    paid_cents = F.rint(F.coalesce("paid", F.lit(0.0)) * 100).cast("long")
    billed_cents = F.rint(F.coalesce("billed", F.lit(0.0)) * 100).cast("long")
    cents = both.select(
        "order_id",
        paid_cents.alias("paid_cents"),
        billed_cents.alias("billed_cents"),
        F.col("billed").isNotNull().alias("has_items"),
        F.col("paid").isNotNull().alias("has_payments"),
    )
    return cents.where(F.abs(F.col("paid_cents") - F.col("billed_cents")) > 1).select(
        "order_id",
        (F.col("paid_cents") / 100.0).alias("paid"),
        (F.col("billed_cents") / 100.0).alias("billed"),
        ((F.col("paid_cents") - F.col("billed_cents")) / 100.0).alias("difference"),
        "has_items",
        "has_payments",
    )


def run_payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_mix(Snapshot(spark, folder).core_distinct("order_payments"))


def run_order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return order_payment_reconciliation(s.core_distinct("order_payments"), s.core_distinct("order_items"))
