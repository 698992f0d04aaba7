"""Seller, product and category reports built on order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import safe_ratio
from marketlens.functions.timestamps import year_month
from marketlens.plans.marts import is_late, review_totals, seller_scores
from marketlens.sources.tables import Snapshot


def top_sellers_by_rating(
    items: DataFrame,
    reviews: DataFrame,
    orders: DataFrame,
    sellers: DataFrame,
    min_orders: int = 30,
    top: int = 20,
) -> DataFrame:
    """The ``top`` sellers by smoothed rating among those with at least ``min_orders`` orders.

    The ranking is a distributed top-k (``orderBy().limit()`` plans a
    take-ordered), so only ``top`` rows per partition ever reach one task.
    """
    scores = seller_scores(items, orders, reviews).where(
        (F.col("total_seller_orders") >= min_orders) & F.col("seller_bayesian_rating").isNotNull()
    )
    order = [F.col("seller_bayesian_rating").desc(), F.col("total_seller_orders").desc(), F.col("seller_id").asc()]
    best = scores.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        F.col("rank").cast("int"),
        "seller_id",
        F.coalesce("seller_state", F.lit("")).alias("seller_state"),
        "total_seller_orders",
        "seller_bayesian_rating",
    )


def seller_late_handoff_by_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and month of the shipping deadline: lines, lines handed over late, late share."""
    lines = items.select("order_id", "seller_id", "shipping_limit_date").join(
        orders.select("order_id", "order_delivered_carrier_date"), "order_id", "left"
    )
    late = F.when(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"), 1).otherwise(0)
    out = lines.groupBy("seller_id", year_month(F.col("shipping_limit_date")).alias("limit_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(late).alias("late_lines")
    )
    return out.select(
        "seller_id",
        "limit_month",
        F.col("lines").cast("long"),
        F.col("late_lines").cast("long"),
        safe_ratio(F.col("late_lines"), F.col("lines")).alias("late_share"),
    )


def item_categories(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Order lines with the English category of their product ('' when unknown)."""
    return (
        items.join(products.select("product_id", "product_category_name", "product_photos_qty"), "product_id", "left")
        .join(
            translation.select("product_category_name", "product_category_name_english"),
            "product_category_name",
            "left",
        )
        .withColumn("category", F.coalesce("product_category_name_english", F.lit("")))
    )


def category_scores(
    items: DataFrame, products: DataFrame, translation: DataFrame, reviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Per English category: lines, orders, mean review score and late-delivery share."""
    per_order = (
        item_categories(items, products, translation)
        .groupBy("category", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    order_facts = orders.select(
        "order_id",
        F.when(delivered, 1).otherwise(0).alias("delivered"),
        F.when(delivered, is_late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")))
        .otherwise(0)
        .alias("late"),
    )
    joined = per_order.join(review_totals(reviews), "order_id", "left").join(order_facts, "order_id", "left")
    out = joined.groupBy("category").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("lines") * F.col("review_rows")).alias("review_rows"),
        F.sum(F.col("lines") * F.col("score_sum")).alias("score_sum"),
        F.sum(F.coalesce("delivered", F.lit(0))).alias("delivered"),
        F.sum(F.coalesce("late", F.lit(0))).alias("late"),
    )
    return out.select(
        "category",
        F.col("lines").cast("long"),
        F.col("orders").cast("long"),
        safe_ratio(F.col("score_sum"), F.col("review_rows")).alias("avg_score"),
        safe_ratio(F.col("late"), F.col("delivered")).alias("late_share"),
    )


def product_photo_score_bands(items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product photo count (NULL its own band): reviewed lines, review rows and mean score."""
    lines = items.select("order_id", "product_id").join(review_totals(reviews), "order_id", "inner").join(
        products.select("product_id", "product_photos_qty"), "product_id", "left"
    )
    out = lines.groupBy(F.col("product_photos_qty").cast("int").alias("photos")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("review_rows").alias("reviews"),
        F.sum("score_sum").alias("score_sum"),
    )
    return out.select(
        "photos",
        F.col("lines").cast("long"),
        F.col("reviews").cast("long"),
        (F.col("score_sum") / F.col("reviews")).alias("avg_score"),
    )


def closed_deal_seller_performance(deals: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per business segment of won sellers: deals, active sellers, their lines, sales and mean score.

    Item lines are first reduced to per-seller totals (lines, sales, review
    rows, score sum), then attached to distinct (segment, seller) pairs, so a
    seller with many lines never multiplies against deal rows.
    """
    per_seller = (
        items.select("order_id", "seller_id", "price")
        .join(review_totals(reviews), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("sales"),
            F.sum(F.coalesce("review_rows", F.lit(0))).alias("review_rows"),
            F.sum(F.coalesce("score_sum", F.lit(0))).alias("score_sum"),
        )
    )
    pairs = deals.groupBy("business_segment", "seller_id").agg(F.count(F.lit(1)).alias("deals"))
    joined = pairs.join(per_seller, "seller_id", "left")
    out = joined.groupBy("business_segment").agg(
        F.sum("deals").alias("deals"),
        F.count("lines").alias("active_sellers"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
        F.sum("review_rows").alias("review_rows"),
        F.sum("score_sum").alias("score_sum"),
    )
    return out.select(
        "business_segment",
        F.col("deals").cast("long"),
        F.col("active_sellers").cast("long"),
        F.col("lines").cast("long"),
        F.col("sales").cast("double"),
        safe_ratio(F.col("score_sum"), F.col("review_rows")).alias("avg_score"),
    )


# --------------------------------------------------------------------------
# Runs against a snapshot folder
# --------------------------------------------------------------------------


def run_top_sellers_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return top_sellers_by_rating(
        s.core("order_items"), s.core("order_reviews"), s.core("shop_orders"), s.core("sellers")
    )


def run_seller_late_handoff_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return seller_late_handoff_by_month(s.core_distinct("order_items"), s.core_distinct("shop_orders"))


def run_category_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return category_scores(
        s.core_distinct("order_items"),
        s.core_distinct("products"),
        s.core_distinct("category_translation"),
        s.core_distinct("order_reviews"),
        s.core_distinct("shop_orders"),
    )


def run_product_photo_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return product_photo_score_bands(
        s.core_distinct("order_items"), s.core_distinct("products"), s.core_distinct("order_reviews")
    )


def run_closed_deal_seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return closed_deal_seller_performance(
        s.core_distinct("closed_deals"), s.core_distinct("order_items"), s.core_distinct("order_reviews")
    )
