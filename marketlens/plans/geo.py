"""Geography reports: ZIP-prefix centroids, coverage, distances, state flows and shopper reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import safe_ratio
from marketlens.functions.text import canonical_text
from marketlens.plans.marts import is_late
from marketlens.sources.tables import Snapshot

EARTH_RADIUS_KM = 6371.0
# Plausible coordinate box for the marketplace's country, in degrees.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def zip_prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """One mean position per ZIP prefix over its distinct plausible points."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    kept = geolocation.where(lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE))
    points = kept.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng").distinct()
    return points.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.avg("geolocation_lat").alias("avg_lat"),
        F.avg("geolocation_lng").alias("avg_lng"),
    )


def customer_geo_coverage(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per customer state: customers, and those whose ZIP prefix has no centroid."""
    covered = centroids.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"), F.lit(1).alias("covered")
    )
    flagged = customers.select("customer_state", "customer_id", "customer_zip_code_prefix").join(
        covered, "customer_zip_code_prefix", "left"
    )
    per_customer = flagged.groupBy("customer_state", "customer_id").agg(
        F.max(F.coalesce("covered", F.lit(0))).alias("covered")
    )
    out = per_customer.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(1 - F.col("covered")).alias("uncovered")
    )
    return out.select(
        "customer_state",
        F.col("customers").cast("long"),
        F.col("uncovered").cast("long"),
        safe_ratio(F.col("uncovered"), F.col("customers")).alias("uncovered_share"),
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _positioned(df: DataFrame, prefix_col: str, centroids: DataFrame, tag: str) -> DataFrame:
    c = centroids.select(
        F.col("geolocation_zip_code_prefix").alias(prefix_col),
        F.col("avg_lat").alias(f"{tag}_lat"),
        F.col("avg_lng").alias(f"{tag}_lng"),
    )
    return df.join(c, prefix_col, "inner")


def seller_customer_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Per customer state: lines with both positions, mean seller-customer distance, mean freight."""
    seller_pos = _positioned(
        sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_prefix")),
        "seller_prefix",
        centroids,
        "s",
    )
    customer_pos = _positioned(
        customers.select(
            "customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("customer_prefix")
        ),
        "customer_prefix",
        centroids,
        "c",
    )
    order_pos = orders.select("order_id", "customer_id").join(customer_pos, "customer_id", "inner")
    lines = (
        items.select("order_id", "seller_id", "freight_value")
        .join(seller_pos, "seller_id", "inner")
        .join(order_pos, "order_id", "inner")
    )
    dist = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    out = lines.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.avg(dist).alias("avg_distance_km"),
        F.avg("freight_value").alias("avg_freight"),
        F.avg(F.when(F.col("seller_prefix") == F.col("customer_prefix"), 1.0).otherwise(0.0)).alias(
            "same_prefix_share"
        ),
    )
    return out


def interstate_flow_matrix(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Order-line flows from seller state to customer state with mean freight and late share."""
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    order_facts = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id",
        "customer_state",
        F.when(delivered, 1).otherwise(0).alias("delivered"),
        F.when(delivered, is_late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")))
        .otherwise(0)
        .alias("late"),
    )
    lines = (
        items.select("order_id", "seller_id", "freight_value")
        .join(order_facts, "order_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select(
            F.coalesce("seller_state", F.lit("")).alias("seller_state"),
            F.coalesce("customer_state", F.lit("")).alias("customer_state"),
            "order_id",
            "freight_value",
            F.coalesce("delivered", F.lit(0)).alias("delivered"),
            F.coalesce("late", F.lit(0)).alias("late"),
        )
    )
    per_order = lines.groupBy("seller_state", "customer_state", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").alias("freight"),
        F.sum("delivered").alias("delivered_lines"),
        F.sum("late").alias("late_lines"),
    )
    out = per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("freight").alias("freight"),
        F.sum("delivered_lines").alias("delivered_lines"),
        F.sum("late_lines").alias("late_lines"),
    )
    return out.select(
        "seller_state",
        "customer_state",
        F.col("lines").cast("long"),
        F.col("orders").cast("long"),
        (F.col("freight") / F.col("lines")).alias("avg_freight"),
        safe_ratio(F.col("late_lines"), F.col("delivered_lines")).alias("late_share"),
    )


def city_name_cleanup(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every raw city spelling with its canonical form and how many rows carry it.

    Rows are counted per spelling first; the canonical form (a Python helper
    for Unicode decomposition) then runs once per distinct spelling only.
    """
    spellings = (
        customers.select(F.col("customer_city").alias("raw_city"))
        .unionByName(sellers.select(F.col("seller_city").alias("raw_city")))
        .unionByName(geolocation.select(F.col("geolocation_city").alias("raw_city")))
    )
    counts = spellings.groupBy("raw_city").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.select("raw_city", canonical_text(F.col("raw_city")).alias("canonical_city"), "rows")


def _shopper_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city"),
        "customer_id",
        "inner",
    )


def repeat_customer_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: distinct shoppers and the share with two or more orders there."""
    per_shopper = (
        _shopper_orders(orders, customers)
        .groupBy("customer_state", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    out = per_shopper.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.sum(F.when(F.col("orders") >= 2, 1).otherwise(0)).alias("repeat_shoppers"),
    )
    return out.select(
        "customer_state",
        F.col("shoppers").cast("long"),
        F.col("repeat_shoppers").cast("long"),
        (F.col("repeat_shoppers") / F.col("shoppers")).alias("repeat_share"),
    )


def approx_distinct_shoppers_by_city(orders: DataFrame, customers: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct shoppers per (customer_state, customer_city).

    One theta sketch of up to ``2**log_entries`` entries per city, merged
    map-side. It is exact until it is full, and about 1% off beyond that.
    """
    shoppers = _shopper_orders(orders, customers).select("customer_state", "customer_city", "customer_unique_id")
    sketch = F.theta_sketch_agg("customer_unique_id", log_entries)
    return shoppers.groupBy("customer_state", "customer_city").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("est_shoppers")
    )


# --------------------------------------------------------------------------
# Runs against a snapshot folder
# --------------------------------------------------------------------------


def run_zip_prefix_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return zip_prefix_centroids(Snapshot(spark, folder).core_distinct("geolocation"))


def run_customer_geo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return customer_geo_coverage(
        s.raw_distinct("customers"), zip_prefix_centroids(s.core_distinct("geolocation"))
    )


def run_seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return seller_customer_distance(
        s.core_distinct("order_items"),
        s.core_distinct("shop_orders"),
        s.core_distinct("customers"),
        s.core_distinct("sellers"),
        zip_prefix_centroids(s.core_distinct("geolocation")),
    )


def run_interstate_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return interstate_flow_matrix(
        s.core_distinct("order_items"),
        s.core_distinct("shop_orders"),
        s.core_distinct("customers"),
        s.core_distinct("sellers"),
    )


def run_city_name_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return city_name_cleanup(s.raw("customers"), s.raw("sellers"), s.raw("geolocation"))


def run_repeat_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return repeat_customer_share(s.raw_distinct("shop_orders"), s.raw_distinct("customers"))


def run_approx_distinct_shoppers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return approx_distinct_shoppers_by_city(s.raw("shop_orders"), s.raw("customers"))
