"""Sales-lead funnel reports: conversion by origin and by landing page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import safe_ratio
from marketlens.functions.timestamps import seconds_between
from marketlens.sources.tables import Snapshot


def _with_deal(leads: DataFrame, deals: DataFrame, extra: list[str]) -> DataFrame:
    """Leads with a 0/1 deal flag; closed deals are reduced to distinct mql_id first."""
    won = deals.groupBy("mql_id").agg(F.lit(1).alias("won"), *[F.max(c).alias(c) for c in extra])
    return leads.join(won, "mql_id", "left").withColumn("won", F.coalesce("won", F.lit(0)))


def lead_conversion_by_origin(mql: DataFrame, deals: DataFrame) -> DataFrame:
    """Per lead origin (NULL its own row): leads, deals, conversion and mean days to close."""
    per_lead = (
        _with_deal(mql.select("mql_id", "origin", "first_contact_date"), deals.select("mql_id", "won_date"), ["won_date"])
        .groupBy("origin", "mql_id")
        .agg(
            F.max("won").alias("won"),
            F.max(
                F.when(
                    F.col("won") == 1,
                    seconds_between(F.col("first_contact_date"), F.col("won_date")) / F.lit(86400.0),
                )
            ).alias("days"),
        )
    )
    out = per_lead.groupBy("origin").agg(
        F.count(F.lit(1)).alias("leads"), F.sum("won").alias("deals"), F.avg("days").alias("avg_days_to_close")
    )
    return out.select(
        "origin",
        F.col("leads").cast("long"),
        F.col("deals").cast("long"),
        safe_ratio(F.col("deals"), F.col("leads")).alias("conversion"),
        "avg_days_to_close",
    )


def landing_page_conversion(mql: DataFrame, deals: DataFrame) -> DataFrame:
    """Per landing page: leads, closed deals and conversion rate."""
    per_lead = (
        _with_deal(mql.select("mql_id", "landing_page_id"), deals.select("mql_id"), [])
        .groupBy("landing_page_id", "mql_id")
        .agg(F.max("won").alias("won"))
    )
    out = per_lead.groupBy("landing_page_id").agg(F.count(F.lit(1)).alias("leads"), F.sum("won").alias("deals"))
    return out.select(
        "landing_page_id",
        F.col("leads").cast("long"),
        F.col("deals").cast("long"),
        safe_ratio(F.col("deals"), F.col("leads")).alias("conversion"),
    )


def run_lead_conversion_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return lead_conversion_by_origin(s.core_distinct("mql"), s.core_distinct("closed_deals"))


def run_landing_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return landing_page_conversion(s.raw_distinct("mql"), s.raw_distinct("closed_deals"))
