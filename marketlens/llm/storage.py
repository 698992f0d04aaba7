"""Intermediate tables in the shared checkpoint folder, so that lost executors cost no earlier work."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: later steps start from the files."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
