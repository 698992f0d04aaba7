"""Publishes the warehouse's tables in Spark's catalog, under the names that SQL and dashboards use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.session import scratch_dir
from marketlens.sources.tables import Snapshot
from marketlens.warehouse import refresh
from marketlens.warehouse.store import TableStore

#: Published names of tables whose stored name differs.
PUBLISHED_NAMES = {
    "shop_orders": "orders",
    "mart_review_sentiment": "mart_customer_experience_sentiment",
    "mart_delivery_impact": "mart_cx_delivery_impact",
    "mart_seller_quality": "mart_cx_product_and_seller_quality",
    "mart_regional_gaps": "mart_cx_regional_logistics_gaps",
}


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def publish_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """Makes every table of the store readable as ``<layer>.<name>``; returns database_name, table_name and the path behind it.

    Databases are created where absent. Each name is a view of the table's current version and changes over to a
    new one in a single step: a query sees either the old content or the new. Publishing again after a
    refresh renews all names; ``store.remove_replaced`` may run from then on.
    """
    published = []
    for row in store.current().orderBy("layer", "table_name").collect():
        name = PUBLISHED_NAMES.get(row["table_name"], row["table_name"])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(row['layer'])}")
        spark.sql(f"CREATE OR REPLACE VIEW {_quoted(row['layer'])}.{_quoted(name)} AS SELECT * FROM parquet.{_quoted(row['path'])}")
        published.append((row["layer"], name, row["path"]))
    return spark.createDataFrame(published, "database_name string, table_name string, path string")


def describe_published(spark: SparkSession, published: DataFrame) -> DataFrame:
    """Rows and columns of each published table, found by reading it under its name."""
    found = []
    for row in published.collect():
        table = spark.table(f"{_quoted(row['database_name'])}.{_quoted(row['table_name'])}")
        found.append((row["database_name"], row["table_name"], table.count(), table.columns))
    return spark.createDataFrame(found, "database_name string, table_name string, rows long, column_names array<string>")


def fill_warehouse(spark: SparkSession, store: TableStore, staging: dict[str, DataFrame]) -> None:
    """Writes the given staging tables and builds the core tables and marts from them."""
    for table in schemas.EXPORT_TABLES:
        store.write("staging", table.name, staging[table.name])
    refresh.core_refresh(spark, store)
    refresh.mart_refresh(spark, store)


def run_queryable_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fills a warehouse from the snapshot, publishes its tables and describes them as read by name."""
    store = TableStore(spark, scratch_dir(spark, "warehouse"))
    snapshot = Snapshot(spark, folder)
    fill_warehouse(spark, store, {t.name: snapshot.raw(t.name) for t in schemas.EXPORT_TABLES})
    return describe_published(spark, publish_tables(spark, store))


def _written_mart(name: str):
    """A job that types the snapshot's tables, writes the mart and returns the table as stored."""

    def run(spark: SparkSession, folder: str) -> DataFrame:
        store = TableStore(spark, scratch_dir(spark, "marts"))
        store.write("analytics", name, refresh.MART_BUILDERS[name](Snapshot(spark, folder).core), sort_within=refresh.MART_SORT[name])
        return store.read("analytics", name)

    return run


write_review_sentiment_mart = _written_mart("mart_review_sentiment")
write_delivery_impact_mart = _written_mart("mart_delivery_impact")
write_seller_quality_mart = _written_mart("mart_seller_quality")
write_regional_gaps_mart = _written_mart("mart_regional_gaps")
