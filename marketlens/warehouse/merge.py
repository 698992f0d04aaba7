"""Incremental merge of a new daily snapshot into bucketed core tables.

A core table is stored as ``buckets`` hash buckets of its key. Each bucket's
content has a fingerprint (row count and an order-independent sum of row
hashes) kept in a small manifest. Merging a new snapshot computes the new
fingerprints in one aggregation and rewrites only the buckets whose
fingerprint changed; unchanged buckets keep their files. All rewritten buckets
become current together, through one manifest append, so a stop part-way
leaves the previous table intact. The merged table equals, as a multiset, a
full rebuild from the new snapshot.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.operators.typing import type_table

BUCKET_MANIFEST = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("bucket", T.IntegerType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), True),
        T.StructField("rows", T.LongType(), False),
        T.StructField("fingerprint", T.StringType(), False),
    ]
)


def _bucket_of(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def _row_hash(columns: list[str]) -> Column:
    # xxhash64 skips NULLs, so the flags tell which column holds a value.
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")


class BucketedTable:
    def __init__(self, spark: SparkSession, root: str, table: schemas.Table, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table
        self.buckets = buckets
        self.key = list(table.copies_share or table.key or (table.staging_columns[0],))
        self.columns = [c.core_name for c in table.core_columns]

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_bucket_manifest"

    def _manifest(self) -> DataFrame:
        try:
            m = self.spark.read.schema(BUCKET_MANIFEST).parquet(self.manifest_path)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], BUCKET_MANIFEST)
            raise
        return m.where(F.col("table_name") == self.table.name)

    def current(self) -> DataFrame:
        latest = self._manifest().groupBy("bucket").agg(F.max(F.struct("version", "path", "rows", "fingerprint")).alias("v"))
        return latest.select("bucket", "v.version", "v.path", "v.rows", "v.fingerprint")

    def read(self) -> DataFrame:
        paths = [r["path"] for r in self.current().where(F.col("path").isNotNull()).collect()]
        schema = type_table(self.spark.createDataFrame([], self.table.staging_schema), self.table).schema
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _fingerprints(self, typed: DataFrame) -> DataFrame:
        return (
            typed.withColumn("bucket_id", _bucket_of(self.key, self.buckets))
            .groupBy("bucket_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_hash(self.columns)).cast("string").alias("fp"))
            .select(F.col("bucket_id").alias("bucket"), "rows", F.concat_ws(":", "rows", "fp").alias("fingerprint"))
        )

    def merge(self, raw_snapshot: DataFrame) -> DataFrame:
        """Bring the table to ``raw_snapshot``'s typed content; returns per-bucket rows and whether rewritten."""
        typed = type_table(raw_snapshot, self.table)
        new_fp = self._fingerprints(typed)
        old_fp = self.current().select("bucket", F.col("fingerprint").alias("old_fp"))
        compared = new_fp.join(old_fp, "bucket", "full_outer").select(
            "bucket",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("fingerprint", F.lit("0:0")).alias("fingerprint"),
            (~F.coalesce(F.col("fingerprint") == F.col("old_fp"), F.lit(False))).alias("rewrite"),
        ).collect()  # at most ``buckets`` rows
        changed = [r for r in compared if r["rewrite"]]
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
        base = f"{self.root}/{self.table.name}/v={version}"
        present = [r["bucket"] for r in changed if r["rows"] > 0]
        if present:
            (
                typed.withColumn("bucket_id", _bucket_of(self.key, self.buckets))
                .where(F.col("bucket_id").isin(present))
                .repartition("bucket_id")
                .write.option("compression", "zstd")
                .partitionBy("bucket_id")
                .parquet(base)
            )
        entries = [
            (self.table.name, r["bucket"], version, f"{base}/bucket_id={r['bucket']}" if r["rows"] > 0 else None,
             r["rows"], r["fingerprint"])
            for r in changed
        ]
        if entries:
            self.spark.createDataFrame(entries, BUCKET_MANIFEST).coalesce(1).write.mode("append").parquet(
                self.manifest_path
            )
        return self.spark.createDataFrame(
            [(r["bucket"], r["rows"], r["rewrite"]) for r in compared], "bucket int, rows bigint, rewritten boolean"
        )


def merge_snapshot(spark: SparkSession, root: str, raws: dict[str, DataFrame], buckets: int = 64) -> DataFrame:
    """Merge every export table in ``raws`` into its bucketed core table.

    Returns per table: table_name, rows, buckets rewritten and buckets total.
    """
    out = []
    for t in schemas.EXPORT_TABLES:
        if t.name not in raws:
            continue
        result = BucketedTable(spark, root, t, buckets).merge(raws[t.name]).collect()
        out.append((t.name, sum(r["rows"] for r in result), sum(1 for r in result if r["rewritten"]), len(result)))
    return spark.createDataFrame(
        out, "table_name string, rows bigint, buckets_rewritten bigint, buckets_total bigint"
    )
