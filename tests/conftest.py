from __future__ import annotations

import os
import tempfile

import pytest

from marketlens import schemas
from marketlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="marketlens-tests", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 snapshots."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="marketlens-test-")


def write_snapshot(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write small raw tables (all text, '' for blank) as ``<folder>/<table>.parquet``.

    Tables not given are written empty, so every export table exists.
    """
    for t in schemas.EXPORT_TABLES:
        rows = tables.get(t.name, [])
        data = [tuple(r.get(c, "") for c in t.staging_columns) for r in rows]
        spark.createDataFrame(data, t.staging_schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{t.name}.parquet"
        )
    return folder
