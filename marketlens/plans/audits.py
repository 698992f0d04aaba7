"""Snapshot health checks: orphan references, rejected values, blank-value profile, core tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.typing import rejected_values_all
from marketlens.sources.tables import Snapshot

# Every reference the marts join on: (child table, child column, parent table, parent column).
RELATIONS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("closed_deals", "mql_id", "mql", "mql_id"),
    ("closed_deals", "seller_id", "sellers", "seller_id"),
)
# Child columns where a blank value is not a reference at all.
NON_BLANK_ONLY = {("products", "product_category_name")}


def orphan_references(raws: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows, rows whose value has no parent row, and distinct such values.

    Child values are first counted per distinct value, so each relation joins
    one row per distinct key against the distinct parent keys.
    """
    parts = []
    for child, col, parent, key in RELATIONS:
        values = raws[child].select(F.col(col).alias("v"))
        if (child, col) in NON_BLANK_ONLY:
            values = values.where(F.col("v") != "")
        per_value = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        parents = raws[parent].select(F.col(key).alias("v")).distinct().withColumn("found", F.lit(1))
        flagged = per_value.join(parents, "v", "left")
        orphan = F.col("found").isNull()
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("orphan_rows"),
                F.sum(F.when(orphan, 1).otherwise(0)).cast("long").alias("orphan_keys"),
            ).select(F.lit(f"{child}.{col}").alias("relation"), "child_rows", "orphan_rows", F.coalesce("orphan_keys", F.lit(0)).cast("long").alias("orphan_keys"))
        )
    return reduce(DataFrame.unionByName, parts)


def blank_value_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, values exactly '' and distinct non-blank values.

    Each table is unpivoted to (column, digest of the value) pairs and counted
    per pair with map-side combining, so distinct counts never hold a column's
    values in one task's memory and long texts are not shuffled.
    """
    parts = []
    for t in schemas.EXPORT_TABLES:
        if t.name not in raws:
            continue
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) == "").alias("blank"), F.unhex(F.sha2(F.col(c), 256)).alias("digest")) for c in t.staging_columns])
        )
        pairs = raws[t.name].select(cells.alias("cell")).groupBy("cell.column_name", "cell.blank", "cell.digest").agg(
            F.count(F.lit(1)).alias("n")
        )
        per_column = pairs.groupBy("column_name").agg(
            F.sum("n").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).cast("long").alias("blanks"),
            F.sum(F.when(~F.col("blank"), 1).otherwise(0)).cast("long").alias("distinct_values"),
        )
        parts.append(per_column.select(F.lit(t.name).alias("table_name"), "column_name", "rows", "blanks", "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def _raws(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    s = Snapshot(spark, folder)
    return {t.name: s.raw(t.name) for t in schemas.EXPORT_TABLES}


def run_orphan_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_references(_raws(spark, folder))


def run_typed_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_values_all(_raws(spark, folder))


def run_blank_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return blank_value_profile(_raws(spark, folder))
