"""Review text reports: complaint topics over time, category and region, lexicon tuning, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.text import ascii_lower, contains_any, normalise_spaces
from marketlens.functions.timestamps import parse_uint, seconds_between, year_month
from marketlens.operators.sentiment import DEFAULT_LEXICON, Lexicon, folded_message, label_reviews
from marketlens.plans.marts import first_category
from marketlens.sources.tables import Snapshot


def _share_within(df: DataFrame, count_col: str, group_cols: list[str], out: str) -> DataFrame:
    # The window runs over the already aggregated counts (a handful of rows per
    # group), never over review rows.
    w = Window.partitionBy(*group_cols)
    return df.withColumn(out, F.col(count_col) / F.sum(count_col).over(w))


def complaint_topic_by_month(reviews: DataFrame) -> DataFrame:
    """Per review month, sentiment and topic: review rows and their share of the month."""
    labelled = label_reviews(reviews).withColumn("review_month", year_month(F.col("review_creation_date")))
    counts = labelled.groupBy("review_month", "sentiment_category", "customer_feedback_topic").agg(
        F.count(F.lit(1)).cast("long").alias("reviews")
    )
    return _share_within(counts, "reviews", ["review_month"], "share")


def complaint_topic_by_category(
    reviews: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Negative-review root causes per order category, with their share of the category's complaints."""
    negative = label_reviews(reviews).where(F.col("sentiment_category") == "Negative")
    with_cat = negative.join(first_category(items, products, translation), "order_id", "left").withColumn(
        "category_english", F.coalesce("category_english", F.lit(""))
    )
    counts = with_cat.groupBy("category_english", "customer_feedback_topic").agg(
        F.count(F.lit(1)).cast("long").alias("complaints")
    )
    return _share_within(counts, "complaints", ["category_english"], "share")


def complaint_topic_by_state(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Negative-review root causes per customer state, with their share of the state's complaints."""
    negative = label_reviews(reviews).where(F.col("sentiment_category") == "Negative")
    place = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    with_state = negative.join(place, "order_id", "left").withColumn(
        "customer_state", F.coalesce("customer_state", F.lit(""))
    )
    counts = with_state.groupBy("customer_state", "customer_feedback_topic").agg(
        F.count(F.lit(1)).cast("long").alias("complaints")
    )
    return _share_within(counts, "complaints", ["customer_state"], "share")


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, mean answer delay in hours, share answered within a day, longest delay."""
    hours = seconds_between(F.col("review_creation_date"), F.col("review_answer_timestamp")) / F.lit(3600.0)
    timed = reviews.select("review_score", hours.alias("hours"))
    within = F.when((F.col("hours") >= 0) & (F.col("hours") <= 24), 1).otherwise(0)
    return timed.groupBy("review_score").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.avg("hours").alias("avg_hours"),
        F.avg(within).alias("within_day_share"),
        F.max("hours").alias("max_hours"),
    )


def lexicon_term_hits(reviews: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """For every lexicon term: non-blank messages containing it, and those with a score of at most 2.

    One pass over the reviews computes every (term, count) pair as a
    conditional sum, so the scan is shared by all terms and aggregates
    partially; the one-row result is then unpivoted.
    """
    msg = F.nullif(F.col("review_comment_message"), F.lit(""))
    base = reviews.where(msg.isNotNull()).select(
        folded_message(msg).alias("m"), (F.col("review_score") <= 2).alias("low")
    )
    terms = sorted({t for _, ts in lexicon.named_lists() for t in ts})
    aggs = []
    for i, term in enumerate(terms):
        hit = contains_any(F.col("m"), [term])
        aggs.append(F.sum(F.when(hit, 1).otherwise(0)).alias(f"m{i}"))
        aggs.append(F.sum(F.when(hit & F.col("low"), 1).otherwise(0)).alias(f"l{i}"))
    totals = base.agg(*aggs)
    index = {t: i for i, t in enumerate(terms)}
    rows = [
        F.struct(
            F.lit(name).alias("list_name"),
            F.lit(term).alias("term"),
            F.coalesce(F.col(f"m{index[term]}"), F.lit(0)).cast("long").alias("messages"),
            F.coalesce(F.col(f"l{index[term]}"), F.lit(0)).cast("long").alias("reviews_low"),
        )
        for name, ts in lexicon.named_lists()
        for term in ts
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def text_score_conflicts(reviews: DataFrame) -> DataFrame:
    """Reviews whose keyword sentiment contradicts their star score."""
    labelled = label_reviews(reviews.where(F.nullif(F.col("review_comment_message"), F.lit("")).isNotNull()))
    score_sentiment = (
        F.when(F.col("review_score").between(1, 2), F.lit("Negative"))
        .when(F.col("review_score") == 3, F.lit("Neutral"))
        .when(F.col("review_score").between(4, 5), F.lit("Positive"))
    )
    conflict = ((F.col("sentiment_category") == "Negative") & (score_sentiment == "Positive")) | (
        (F.col("sentiment_category") == "Positive") & (score_sentiment == "Negative")
    )
    return labelled.where(conflict).select(
        "review_id", "order_id", "review_score", "sentiment_category", "review_comment_message"
    )


def duplicate_review_audit(raw_reviews: DataFrame) -> DataFrame:
    """Review ids on several orders and orders with several review ids.

    Two-level aggregation: distinct rows are first counted per (review, order)
    pair, then per key, so a key held by many rows is combined map-side.
    """
    pairs = raw_reviews.groupBy("review_id", "order_id").agg(F.count(F.lit(1)).alias("rows"))

    def offenders(key: str, partner: str) -> DataFrame:
        per_key = pairs.groupBy(key).agg(
            F.count(F.lit(1)).alias("distinct_partners"), F.sum("rows").alias("rows")
        )
        return per_key.where(F.col("distinct_partners") >= 2).select(
            F.lit(key).alias("kind"),
            F.col(key).alias("key_value"),
            F.col("distinct_partners").cast("long"),
            F.col("rows").cast("long"),
        )

    return offenders("review_id", "order_id").unionByName(offenders("order_id", "review_id"))


def frequent_review_messages(raw_reviews: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` most frequent normalised messages among negative reviews, ranked.

    Counting is a partial aggregate per normalised message; the ranking is a
    distributed top-k, so only ``top`` rows per partition reach the last task.
    """
    typed = raw_reviews.select(
        F.nullif(F.col("review_comment_message"), F.lit("")).alias("review_comment_message"),
        parse_uint(F.col("review_score"), 255).cast("int").alias("review_score"),
    )
    negative = label_reviews(typed.where(F.col("review_comment_message").isNotNull())).where(
        F.col("sentiment_category") == "Negative"
    )
    normalised = negative.select(normalise_spaces(ascii_lower(F.col("review_comment_message"))).alias("message"))
    counts = normalised.where(F.col("message") != "").groupBy("message").agg(
        F.count(F.lit(1)).cast("long").alias("reviews")
    )
    order = [F.col("reviews").desc(), F.col("message").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "message", "reviews")


# --------------------------------------------------------------------------
# Runs against a snapshot folder
# --------------------------------------------------------------------------


def run_complaint_topic_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return complaint_topic_by_month(Snapshot(spark, folder).core_distinct("order_reviews"))


def run_complaint_topic_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return complaint_topic_by_category(
        s.core_distinct("order_reviews"),
        s.core_distinct("order_items"),
        s.core_distinct("products"),
        s.core_distinct("category_translation"),
    )


def run_complaint_topic_by_state(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return complaint_topic_by_state(
        s.core_distinct("order_reviews"), s.core_distinct("shop_orders"), s.core_distinct("customers")
    )


def run_review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    return review_response_time(Snapshot(spark, folder).core_distinct("order_reviews"))


def run_lexicon_term_hits(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon_term_hits(Snapshot(spark, folder).core_distinct("order_reviews"))


def run_text_score_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return text_score_conflicts(Snapshot(spark, folder).core_distinct("order_reviews"))


def run_duplicate_review_audit(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_review_audit(Snapshot(spark, folder).raw_distinct("order_reviews"))


def run_frequent_review_messages(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_review_messages(Snapshot(spark, folder).raw_distinct("order_reviews"))
