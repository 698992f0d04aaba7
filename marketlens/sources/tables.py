"""Access to one snapshot of the export tables.

A ``Snapshot`` reads each raw table from ``<folder>/<table>.parquet`` and hands
out three views of it: the raw text, the core-typed table, and the core table
with exact repeated rows counted once. Reads are lazy, so Catalyst prunes
columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.operators.typing import type_table


class Snapshot:
    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def raw(self, name: str) -> DataFrame:
        """The table as exported: every column text (drop_listing keeps its own types)."""
        df = self.spark.read.format(self.fmt).load(self.path(name))
        if name in schemas.BY_NAME:
            return df.select(*schemas.table(name).staging_columns)
        return df

    def raw_distinct(self, name: str) -> DataFrame:
        """Raw rows with exact repeats counted once."""
        return dedupe(self.raw(name), schemas.table(name))

    def core(self, name: str) -> DataFrame:
        """The table typed by its core rules; one row per raw row."""
        return type_table(self.raw(name), schemas.table(name))

    def core_distinct(self, name: str) -> DataFrame:
        """Core rows with exact repeated raw rows counted once."""
        return type_table(self.raw_distinct(name), schemas.table(name))


def dedupe(raw: DataFrame, table: schemas.Table) -> DataFrame:
    """Drop exact repeated rows.

    Where the export promises that rows sharing a key are copies, the
    de-duplication hashes on that key only; the resulting hash partitioning on
    ``order_id`` is then reused by the joins on ``order_id`` that follow, so the
    de-duplication costs no extra exchange. Tables whose first column is unique
    have no repeats to drop; the rest are de-duplicated on the whole row.
    """
    if table.copies_share:
        return raw.dropDuplicates(list(table.copies_share))
    if table.name in ("customers", "sellers", "products", "category_translation", "mql", "closed_deals"):
        return raw
    return raw.distinct()
