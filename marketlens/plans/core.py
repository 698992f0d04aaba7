"""Core typing of each export table, one narrow projection per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import Snapshot


def core_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The core form of raw table ``name``: one row per raw row, typed as declared."""
    return Snapshot(spark, folder).core(name)


def run_core_customers(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "customers")


def run_core_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "sellers")


def run_core_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "category_translation")


def run_core_orders(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "shop_orders")


def run_core_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "order_items")


def run_core_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "order_reviews")


def run_core_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "order_payments")


def run_core_products(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "products")


def run_core_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "geolocation")


def run_core_mql(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "mql")


def run_core_closed_deals(spark: SparkSession, folder: str) -> DataFrame:
    return core_table(spark, folder, "closed_deals")
