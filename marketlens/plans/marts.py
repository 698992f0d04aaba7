"""The four analytics marts, their corrected variants and the yearly rating report.

All functions take core-typed DataFrames and return a DataFrame. Unmatched
left-join rows are filled the way the marts define them: '' for text, 0 for a
review score or freight, NULL for times and for nullable product attributes.
Join keys stay NULL through the join chain and only output columns are filled,
so a fill can never create a false match.

Shuffle layout: everything that meets on ``order_id`` (reviews, items, order
headers) shares one hash partitioning, and the per-order pre-aggregates are
computed before they are joined, never after a fan-out. Per-seller and
per-region figures aggregate in two levels (first per order, then per group),
so a seller or city holding a large share of the rows is combined map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import round2
from marketlens.functions.timestamps import calendar_days
from marketlens.operators.sentiment import DEFAULT_LEXICON, Lexicon, label_reviews, message_length
from marketlens.sources.tables import Snapshot

BAYES_PRIOR_WEIGHT = 15


# --------------------------------------------------------------------------
# Per-order building blocks
# --------------------------------------------------------------------------


def first_category(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """(order_id, category_english) of each order's lowest-numbered item line.

    The English category is filled with '' before the pick, so a missing
    product, category or translation on the first line gives '' even when a
    later line has a category. Ties on the line number take the smallest
    value. ``min`` over a (line, value) struct is a partial aggregate, so the
    pick is combined map-side.
    """
    named = (
        items.select("order_id", "order_item_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .join(
            translation.select("product_category_name", "product_category_name_english"),
            "product_category_name",
            "left",
        )
        .select(
            "order_id",
            F.struct(
                F.col("order_item_id").alias("line"),
                F.coalesce(F.col("product_category_name_english"), F.lit("")).alias("value"),
            ).alias("pick"),
        )
    )
    return named.groupBy("order_id").agg(F.min("pick").alias("pick")).select(
        "order_id", F.col("pick.value").alias("category_english")
    )


def freight_share(items: DataFrame) -> DataFrame:
    """Per order: total price, total freight and freight as a rounded share of price."""
    agg = items.groupBy("order_id").agg(
        F.sum("price").alias("total_price"), F.sum("freight_value").alias("total_freight")
    )
    return agg.withColumn(
        "freight_value_pct",
        round2(F.col("total_freight") / (F.col("total_price") + F.lit(0.0001)) * F.lit(100)),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per order_id: number of review rows and the sum of their scores."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"), F.sum("review_score").alias("score_sum")
    )


def is_late(delivered: Column, estimated: Column) -> Column:
    """1 when the delivery came after the estimate on full timestamps, else 0 (also when undelivered)."""
    return F.when(delivered.isNotNull() & (delivered > estimated), F.lit(1)).otherwise(F.lit(0))


# --------------------------------------------------------------------------
# Review sentiment mart
# --------------------------------------------------------------------------


def review_sentiment_mart(
    reviews: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    fold: str = "ascii",
    lexicon: Lexicon = DEFAULT_LEXICON,
) -> DataFrame:
    """One row per review row x matching order rows x matching customer rows.

    ``fold='ascii'`` reproduces the byte-oriented text rules (ASCII-only
    lower-casing, length in UTF-8 bytes); ``fold='unicode'`` is the corrected
    option with full case mapping and lengths in code points.
    """
    order_place = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_city", "customer_state"), "customer_id", "left"
    ).select("order_id", F.lit(True).alias("_order_found"), "customer_city", "customer_state")
    labelled = label_reviews(
        reviews.select("review_id", "order_id", "review_score", "review_comment_message"),
        fold=fold,
        lexicon=lexicon,
    )
    joined = labelled.join(order_place, "order_id", "left").join(
        first_category(items, products, translation), "order_id", "left"
    )
    return joined.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_message",
        message_length(F.col("review_comment_message"), fold).alias("comment_length"),
        "sentiment_category",
        "customer_feedback_topic",
        F.coalesce("customer_city", F.lit("")).alias("customer_city"),
        F.coalesce("customer_state", F.lit("")).alias("customer_state"),
        F.when(F.col("_order_found"), F.coalesce("category_english", F.lit(""))).otherwise(F.lit("")).alias(
            "category_english"
        ),
    )


# --------------------------------------------------------------------------
# Delivery impact mart
# --------------------------------------------------------------------------


def delivery_impact_mart(
    orders: DataFrame, reviews: DataFrame, items: DataFrame, unmatched: str = "zero"
) -> DataFrame:
    """One row per delivered order row x its review rows (one row when it has none).

    ``unmatched='zero'`` fills a missing review score, freight share and day
    count with 0; ``unmatched='null'`` keeps them NULL. ``is_late`` is 0/1 in
    both. The status filter is pushed into the orders scan.
    """
    if unmatched not in ("zero", "null"):
        raise ValueError("unmatched must be 'zero' or 'null'")
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    freight = freight_share(items).select("order_id", "freight_value_pct")
    joined = delivered.join(reviews.select("order_id", "review_score"), "order_id", "left").join(
        freight, "order_id", "left"
    )
    purchase = F.col("order_purchase_timestamp")
    carrier = F.col("order_delivered_carrier_date")
    customer = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    zero = unmatched == "zero"

    def fill(c: Column, value) -> Column:
        return F.coalesce(c, F.lit(value)) if zero else c

    return joined.select(
        "order_id",
        "customer_id",
        fill(F.col("review_score"), 0).cast("int").alias("review_score"),
        purchase.alias("purchase_date"),
        estimate.alias("estimated_delivery_date"),
        customer.alias("actual_delivery_date"),
        is_late(customer, estimate).alias("is_late"),
        fill(calendar_days(customer, estimate), 0).cast("long").alias("days_delay"),
        fill(calendar_days(carrier, purchase), 0).cast("long").alias("seller_handling_days"),
        fill(calendar_days(customer, carrier), 0).cast("long").alias("carrier_transit_days"),
        fill(F.col("freight_value_pct"), 0.0).cast("double").alias("freight_value_pct"),
    )


# --------------------------------------------------------------------------
# Seller quality
# --------------------------------------------------------------------------


def _global_mean_score(reviews: DataFrame) -> Column:
    """Mean review_score over all review rows, as an uncorrelated scalar subquery."""
    return reviews.agg(F.avg(F.col("review_score").cast("double"))).scalar()


def seller_scores(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller_id of order_items: rows, distinct orders, smoothed rating, late hand-off rate.

    The figures are over S = item rows x matching order rows x review rows
    (left joins, repeats multiply, score 0 without a review, no carrier time
    without an order). Reviews are first reduced to (rows, score sum) per
    order, so S is never materialised row by row; each (item, order row)
    pair carries the number of S rows it stands for.
    """
    per_pair = (
        items.select("order_id", "seller_id", "shipping_limit_date")
        .join(orders.select("order_id", "order_delivered_carrier_date"), "order_id", "left")
        .join(review_totals(reviews), "order_id", "left")
        .select(
            "order_id",
            "seller_id",
            F.coalesce("review_rows", F.lit(1)).alias("rows"),
            F.coalesce("score_sum", F.lit(0)).alias("score_sum"),
            F.when(
                F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"),
                F.coalesce("review_rows", F.lit(1)),
            )
            .otherwise(F.lit(0))
            .alias("late_rows"),
        )
    )
    # Level 1 groups on (order_id, seller_id): the rows are already hash
    # partitioned on order_id by the joins, so this needs no exchange.
    per_order = per_pair.groupBy("order_id", "seller_id").agg(
        F.sum("rows").alias("rows"), F.sum("score_sum").alias("score_sum"), F.sum("late_rows").alias("late_rows")
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("rows").alias("item_review_rows"),
        F.count(F.lit(1)).alias("total_seller_orders"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("late_rows").alias("late_rows"),
    )
    n = F.col("total_seller_orders")
    mean_score = F.col("score_sum") / F.col("item_review_rows")
    prior = _global_mean_score(reviews)
    return per_seller.select(
        "seller_id",
        F.col("item_review_rows").cast("long").alias("item_review_rows"),
        n.cast("long").alias("total_seller_orders"),
        round2((n * mean_score + F.lit(BAYES_PRIOR_WEIGHT) * prior) / (n + F.lit(BAYES_PRIOR_WEIGHT))).alias(
            "seller_bayesian_rating"
        ),
        round2(F.col("late_rows") / F.col("item_review_rows") * F.lit(100)).alias("seller_late_shipping_rate"),
    )


def seller_quality_mart(
    items: DataFrame, reviews: DataFrame, products: DataFrame, translation: DataFrame, orders: DataFrame
) -> DataFrame:
    """One row per item row x its order's review rows, with product attributes and seller scores."""
    scores = seller_scores(items, orders, reviews).drop("item_review_rows")
    rows = (
        items.select("order_id", "product_id", "seller_id")
        .join(reviews.select("order_id", "review_score"), "order_id", "left")
        .join(
            products.select(
                "product_id",
                "product_category_name",
                "product_photos_qty",
                "product_weight_g",
                "product_description_lenght",
            ),
            "product_id",
            "left",
        )
        .join(
            translation.select("product_category_name", "product_category_name_english"),
            "product_category_name",
            "left",
        )
        .join(scores, "seller_id", "left")
    )
    return rows.select(
        "order_id",
        "product_id",
        "seller_id",
        F.coalesce("review_score", F.lit(0)).cast("int").alias("review_score"),
        F.coalesce("product_category_name_english", F.lit("")).alias("product_category"),
        F.col("product_photos_qty").cast("int"),
        F.col("product_weight_g").cast("long"),
        F.col("product_description_lenght").cast("int").alias("product_description_length"),
        "total_seller_orders",
        "seller_bayesian_rating",
        "seller_late_shipping_rate",
    )


# --------------------------------------------------------------------------
# Regional logistics gaps
# --------------------------------------------------------------------------


def regional_gaps_mart(
    orders: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    late_share: str = "rows",
) -> DataFrame:
    """Per (customer_state, customer_city): orders, mean score, late share, mean freight, interstate share.

    The figures are over J = order rows x customer rows x review rows x item
    rows x seller rows (left joins, '' / 0 fills). J is never built row by
    row: reviews reduce to (rows, score sum) per order and items to (rows,
    freight) per (order, seller state); each joined row carries the number of
    J rows it stands for. ``late_share='rows'`` divides late J rows by distinct
    orders (can exceed 100); ``late_share='orders'`` counts late and interstate
    orders once each.
    """
    if late_share not in ("rows", "orders"):
        raise ValueError("late_share must be 'rows' or 'orders'")
    order_place = (
        orders.select(
            "order_id",
            "customer_id",
            is_late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("late"),
        )
        .join(customers.select("customer_id", "customer_state", "customer_city"), "customer_id", "left")
        .select(
            "order_id",
            F.coalesce("customer_state", F.lit("")).alias("customer_state"),
            F.coalesce("customer_city", F.lit("")).alias("customer_city"),
            "late",
        )
    )
    item_states = (
        items.select("order_id", "seller_id", "freight_value")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        # Spread by order alone, the groups already lie where the join below needs them.
        .repartition("order_id")
        .groupBy("order_id", F.coalesce("seller_state", F.lit("")).alias("seller_state"))
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            # Decimal sums are exact, so the mean and its half-even rounding
            # do not depend on the order rows are added in.
            F.sum(F.col("freight_value").cast("decimal(18,6)")).alias("freight_sum"),
        )
    )
    joined = order_place.join(review_totals(reviews), "order_id", "left").join(item_states, "order_id", "left")
    review_rows = F.coalesce("review_rows", F.lit(1))
    item_rows = F.coalesce("item_rows", F.lit(1))
    weight = review_rows * item_rows
    seller_state = F.coalesce("seller_state", F.lit(""))
    interstate = F.when(F.col("customer_state") != seller_state, weight).otherwise(F.lit(0))
    per_order = joined.groupBy("customer_state", "customer_city", "order_id").agg(
        F.sum(weight).alias("rows"),
        F.sum(F.coalesce("score_sum", F.lit(0)) * item_rows).alias("score_sum"),
        F.sum((review_rows.cast("decimal(10,0)") * F.coalesce("freight_sum", F.lit(0))).cast("decimal(38,6)")).alias("freight_sum"),
        F.sum(F.col("late") * weight).alias("late_rows"),
        F.sum(interstate).alias("interstate_rows"),
        F.max("late").alias("late_order"),
    )
    per_group = per_order.groupBy("customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("rows").alias("rows"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("freight_sum").alias("freight_sum"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("interstate_rows").alias("interstate_rows"),
        F.sum("late_order").alias("late_orders"),
        F.sum(F.when(F.col("interstate_rows") > 0, 1).otherwise(0)).alias("interstate_orders"),
    )
    total = F.col("total_orders")
    if late_share == "rows":
        late_pct = round2(F.col("late_rows") / total * F.lit(100))
        inter_pct = round2(F.col("interstate_rows") / F.col("rows") * F.lit(100))
    else:
        late_pct = round2(F.col("late_orders") / total * F.lit(100))
        inter_pct = round2(F.col("interstate_orders") / total * F.lit(100))
    return per_group.select(
        "customer_state",
        "customer_city",
        total.cast("long").alias("total_orders"),
        round2(F.col("score_sum") / F.col("rows")).alias("avg_review_score"),
        late_pct.alias("pct_orders_late"),
        round2(F.col("freight_sum").cast("double") / F.col("rows")).alias("avg_freight_value"),
        inter_pct.alias("pct_interstate_shipments"),
    )


# --------------------------------------------------------------------------
# Yearly orders and rating
# --------------------------------------------------------------------------


def yearly_order_rating(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per purchase year: distinct orders and the rounded mean score of their review rows.

    Each review row counts once even when its order row repeats: orders are
    reduced to distinct (order_id, year) before the reviews are attached.
    """
    order_years = orders.select("order_id", F.year("order_purchase_timestamp").alias("purchase_year")).distinct()
    counts = order_years.groupBy("purchase_year").agg(F.count(F.lit(1)).alias("total_orders"))
    ratings = (
        reviews.select("order_id", "review_score")
        .join(order_years, "order_id", "inner")
        .groupBy("purchase_year")
        .agg(F.avg(F.col("review_score").cast("double")).alias("avg_score"))
    )
    return (
        counts.join(ratings, "purchase_year", "left")
        .select(
            F.col("purchase_year").cast("int"),
            F.col("total_orders").cast("long"),
            round2(F.col("avg_score")).alias("avg_overall_rating"),
        )
        .orderBy("purchase_year")
    )


# --------------------------------------------------------------------------
# Runs against a snapshot folder
# --------------------------------------------------------------------------


def run_review_sentiment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment and topic of every review row of the snapshot."""
    reviews = Snapshot(spark, folder).core("order_reviews")
    return label_reviews(reviews).select(
        "review_id", "order_id", "review_score", "sentiment_category", "customer_feedback_topic"
    )


def run_mart_review_sentiment(spark: SparkSession, folder: str, fold: str = "ascii") -> DataFrame:
    s = Snapshot(spark, folder)
    return review_sentiment_mart(
        s.core("order_reviews"),
        s.core("shop_orders"),
        s.core("customers"),
        s.core("order_items"),
        s.core("products"),
        s.core("category_translation"),
        fold=fold,
    )


def run_mart_review_sentiment_unicode(spark: SparkSession, folder: str) -> DataFrame:
    return run_mart_review_sentiment(spark, folder, fold="unicode")


def run_mart_delivery_impact(spark: SparkSession, folder: str, unmatched: str = "zero") -> DataFrame:
    s = Snapshot(spark, folder)
    return delivery_impact_mart(s.core("shop_orders"), s.core("order_reviews"), s.core("order_items"), unmatched)


def run_mart_delivery_impact_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return run_mart_delivery_impact(spark, folder, unmatched="null")


def run_mart_seller_quality(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return seller_quality_mart(
        s.core("order_items"),
        s.core("order_reviews"),
        s.core("products"),
        s.core("category_translation"),
        s.core("shop_orders"),
    )


def run_mart_regional_gaps(spark: SparkSession, folder: str, late_share: str = "rows") -> DataFrame:
    s = Snapshot(spark, folder)
    return regional_gaps_mart(
        s.core("shop_orders"),
        s.core("customers"),
        s.core("order_reviews"),
        s.core("order_items"),
        s.core("sellers"),
        late_share=late_share,
    )


def run_mart_regional_gaps_order_share(spark: SparkSession, folder: str) -> DataFrame:
    return run_mart_regional_gaps(spark, folder, late_share="orders")


def run_seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return seller_scores(s.core("order_items"), s.core("shop_orders"), s.core("order_reviews"))


def run_order_first_category(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return first_category(s.core("order_items"), s.core("products"), s.core("category_translation"))


def run_order_freight_share(spark: SparkSession, folder: str) -> DataFrame:
    return freight_share(Snapshot(spark, folder).core("order_items"))


def run_yearly_order_rating(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return yearly_order_rating(s.core("shop_orders"), s.core("order_reviews"))


# --------------------------------------------------------------------------
# The same figures stated as SQL over the raw tables, for cross-checking
# with another engine (DuckDB dialect; raw tables registered under their names).
# --------------------------------------------------------------------------

DELIVERY_IMPACT_SQL = """
WITH o AS (
  SELECT order_id, customer_id, order_status,
         CAST(replace(replace(order_purchase_timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) AS p,
         CAST(replace(replace(NULLIF(order_delivered_carrier_date, ''), 'T', ' '), 'Z', '') AS TIMESTAMP) AS c,
         CAST(replace(replace(NULLIF(order_delivered_customer_date, ''), 'T', ' '), 'Z', '') AS TIMESTAMP) AS d,
         CAST(replace(replace(order_estimated_delivery_date, 'T', ' '), 'Z', '') AS TIMESTAMP) AS e
  FROM shop_orders),
f AS (
  SELECT order_id,
         round_even(sum(CAST(freight_value AS DOUBLE)) / (sum(CAST(price AS DOUBLE)) + 0.0001) * 100 * 100, 0) / 100 AS pct
  FROM order_items GROUP BY order_id)
SELECT o.order_id, o.customer_id, CAST(coalesce(CAST(r.review_score AS INTEGER), 0) AS INTEGER) AS review_score,
       o.p AS purchase_date, o.e AS estimated_delivery_date, o.d AS actual_delivery_date,
       CAST(CASE WHEN o.d IS NOT NULL AND o.d > o.e THEN 1 ELSE 0 END AS INTEGER) AS is_late,
       CAST(coalesce(date_diff('day', CAST(o.e AS DATE), CAST(o.d AS DATE)), 0) AS BIGINT) AS days_delay,
       CAST(coalesce(date_diff('day', CAST(o.p AS DATE), CAST(o.c AS DATE)), 0) AS BIGINT) AS seller_handling_days,
       CAST(coalesce(date_diff('day', CAST(o.c AS DATE), CAST(o.d AS DATE)), 0) AS BIGINT) AS carrier_transit_days,
       coalesce(f.pct, 0.0) AS freight_value_pct
FROM o LEFT JOIN order_reviews r ON o.order_id = r.order_id
       LEFT JOIN f ON o.order_id = f.order_id
WHERE o.order_status = 'delivered'
"""

REGIONAL_GAPS_SQL = """
WITH o AS (
  SELECT order_id, customer_id,
         CAST(replace(replace(NULLIF(order_delivered_customer_date, ''), 'T', ' '), 'Z', '') AS TIMESTAMP) AS d,
         CAST(replace(replace(order_estimated_delivery_date, 'T', ' '), 'Z', '') AS TIMESTAMP) AS e
  FROM shop_orders),
j AS (
  SELECT o.order_id, coalesce(c.customer_state, '') AS cs, coalesce(c.customer_city, '') AS cc,
         coalesce(CAST(r.review_score AS DOUBLE), 0) AS score, coalesce(CAST(i.freight_value AS DOUBLE), 0) AS freight,
         CASE WHEN o.d IS NOT NULL AND o.d > o.e THEN 1 ELSE 0 END AS late,
         CASE WHEN coalesce(c.customer_state, '') <> coalesce(s.seller_state, '') THEN 1 ELSE 0 END AS inter
  FROM o LEFT JOIN customers c ON o.customer_id = c.customer_id
         LEFT JOIN order_reviews r ON o.order_id = r.order_id
         LEFT JOIN order_items i ON o.order_id = i.order_id
         LEFT JOIN sellers s ON i.seller_id = s.seller_id)
SELECT cs AS customer_state, cc AS customer_city, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       round_even(avg(score) * 100, 0) / 100 AS avg_review_score,
       round_even(sum(late) / count(DISTINCT order_id) * 100 * 100, 0) / 100 AS pct_orders_late,
       round_even(CAST(sum(CAST(freight AS DECIMAL(18, 6))) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_freight_value,
       round_even(sum(inter) / count(*) * 100 * 100, 0) / 100 AS pct_interstate_shipments
FROM j GROUP BY cs, cc
"""

SELLER_SCORECARD_SQL = """
WITH s AS (
  SELECT i.seller_id, i.order_id, coalesce(CAST(r.review_score AS DOUBLE), 0) AS score,
         CASE WHEN CAST(replace(replace(NULLIF(o.order_delivered_carrier_date, ''), 'T', ' '), 'Z', '') AS TIMESTAMP)
                   > CAST(replace(replace(i.shipping_limit_date, 'T', ' '), 'Z', '') AS TIMESTAMP) THEN 1 ELSE 0 END AS late
  FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
                     LEFT JOIN order_reviews r ON i.order_id = r.order_id),
prior AS (SELECT avg(CAST(review_score AS DOUBLE)) AS c FROM order_reviews)
SELECT seller_id, CAST(count(*) AS BIGINT) AS item_review_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS total_seller_orders,
       round_even((count(DISTINCT order_id) * avg(score) + 15 * (SELECT c FROM prior)) / (count(DISTINCT order_id) + 15) * 100, 0) / 100
         AS seller_bayesian_rating,
       round_even(sum(late) / count(*) * 100 * 100, 0) / 100 AS seller_late_shipping_rate
FROM s GROUP BY seller_id
"""

FREIGHT_SHARE_SQL = """
SELECT order_id, sum(CAST(price AS DOUBLE)) AS total_price, sum(CAST(freight_value AS DOUBLE)) AS total_freight,
       round_even(sum(CAST(freight_value AS DOUBLE)) / (sum(CAST(price AS DOUBLE)) + 0.0001) * 100 * 100, 0) / 100
         AS freight_value_pct
FROM order_items GROUP BY order_id
"""

YEARLY_ORDER_RATING_SQL = """
WITH oy AS (
  SELECT DISTINCT order_id,
         CAST(year(CAST(replace(replace(order_purchase_timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP)) AS INTEGER) AS y
  FROM shop_orders),
n AS (SELECT y, count(*) AS total_orders FROM oy GROUP BY y),
a AS (SELECT oy.y, avg(CAST(r.review_score AS DOUBLE)) AS s FROM order_reviews r JOIN oy ON r.order_id = oy.order_id GROUP BY oy.y)
SELECT n.y AS purchase_year, CAST(n.total_orders AS BIGINT) AS total_orders, round_even(a.s * 100, 0) / 100 AS avg_overall_rating
FROM n LEFT JOIN a ON n.y = a.y ORDER BY n.y
"""
