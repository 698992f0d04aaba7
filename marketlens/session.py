"""Session settings the library expects, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow.fs
from pyspark.sql import SparkSession

# Settings applied by ``build_session``. Adaptive execution re-plans joins at
# runtime: it broadcasts a side only once its measured size is under the
# threshold, splits skewed shuffle partitions, and coalesces small ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "marketlens", **conf: str) -> SparkSession:
    """A session with the library's settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage by the deployment. Only
    when it is unset (a local session, as in tests) is a fresh folder made.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="marketlens-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for a job's intermediate files."""
    base = checkpoint_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex}"
    files, inner = pyarrow.fs.FileSystem.from_uri(path)
    files.create_dir(inner, recursive=True)
    return path
