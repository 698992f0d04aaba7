"""Structured Streaming versions of the review labelling, daily delivery status and seller scorecard.

Each job takes streaming DataFrames of raw export rows (any source: files,
Kafka, a table), a sink folder and a checkpoint folder, and returns the
started ``StreamingQuery``. Exactly-once results across restarts come from
Spark's checkpointed offsets and state plus sinks that are idempotent per
micro-batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.operators.sentiment import label_reviews
from marketlens.operators.typing import type_table
from marketlens.plans.marts import is_late, seller_scores


def _start(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def review_sentiment_stream(raw_reviews: DataFrame) -> DataFrame:
    """Label each arriving review row on its own; stateless, so batch boundaries never matter."""
    typed = type_table(raw_reviews, schemas.ORDER_REVIEWS)
    return label_reviews(typed).select(
        "review_id", "order_id", "review_score", "sentiment_category", "customer_feedback_topic"
    )


def start_review_sentiment(
    raw_reviews: DataFrame, sink: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Append labelled reviews to a Parquet sink; the file sink's commit log makes it exactly-once."""
    writer = (
        review_sentiment_stream(raw_reviews)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger_once)


def daily_delivery_status_stream(raw_orders: DataFrame) -> DataFrame:
    """Per purchase day: distinct orders, delivered orders and late ones, updated as rows arrive.

    Repeated rows of an order are dropped by a keyed de-duplication whose
    state keeps every order id seen; there is deliberately no watermark, so a
    row arriving long after younger ones is still counted.
    """
    typed = type_table(raw_orders, schemas.ORDERS).dropDuplicates(["order_id"])
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    return typed.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_day")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum(F.when(delivered, 1).otherwise(0)).cast("long").alias("delivered"),
        F.sum(
            F.when(delivered, is_late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")))
            .otherwise(0)
        )
        .cast("long")
        .alias("late"),
    )


def _overwrite_snapshot(sink: str):
    """foreachBatch writer: the full current result replaces the sink, keyed by batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")

    return write


def start_daily_delivery_status(
    raw_orders: DataFrame, sink: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Keep the per-day table current; each micro-batch writes the complete result under its batch id."""
    writer = (
        daily_delivery_status_stream(raw_orders)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_snapshot(sink))
    )
    return _start(writer, trigger_once)


def latest_result(spark, sink: str) -> DataFrame:
    """The newest complete result written by a snapshot-style streaming job."""
    batches = spark.read.parquet(sink)
    newest = batches.agg(F.max("batch")).scalar()
    return batches.where(F.col("batch") == newest).drop("batch")


# ---------------------------------------------------------------------------
# Seller scorecard over three streams
# ---------------------------------------------------------------------------

_TAGGED = {
    "items": schemas.ORDER_ITEMS,
    "orders": schemas.ORDERS,
    "reviews": schemas.ORDER_REVIEWS,
}


def tagged_union(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """The three raw streams as one stream of (source, row as a JSON string)."""
    parts = [
        df.select(F.lit(tag).alias("source"), F.to_json(F.struct(*_TAGGED[tag].staging_columns)).alias("row"))
        for tag, df in (("items", items), ("orders", orders), ("reviews", reviews))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _accumulate_and_score(store_root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Land the micro-batch under its batch id: a replayed batch overwrites
        # the same folder, so nothing is counted twice after a restart.
        batch.write.mode("overwrite").partitionBy("source").parquet(f"{store_root}/rows/batch={batch_id:012d}")
        rows = spark.read.parquet(f"{store_root}/rows")
        tables = {}
        for tag, table in _TAGGED.items():
            schema = table.staging_schema
            raw = rows.where(F.col("source") == tag).select(F.from_json("row", schema).alias("r")).select("r.*")
            tables[tag] = type_table(raw, table)
        scores = seller_scores(tables["items"], tables["orders"], tables["reviews"])
        scores.write.mode("overwrite").parquet(f"{store_root}/result/batch={batch_id:012d}")

    return run


def start_seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, sink: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Maintain the seller scorecard while items, orders and reviews arrive in any order.

    Matching rows may arrive on different streams at any distance in time, so
    instead of a stream-stream join with a bounded wait, every micro-batch is
    appended (idempotently, by batch id) to the accumulated rows and the
    scorecard is recomputed from them with the batch plan. The final result is
    the batch scorecard over everything received.
    """
    writer = (
        tagged_union(items, orders, reviews)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_accumulate_and_score(sink))
    )
    return _start(writer, trigger_once)


def latest_scorecard(spark, sink: str) -> DataFrame:
    return latest_result(spark, f"{sink}/result")
