"""Queries compared with independent SQL statements of the same figures, run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from marketlens import schemas
from marketlens.plans import marts

CASES = [
    ("mart_delivery_impact", marts.run_mart_delivery_impact, marts.DELIVERY_IMPACT_SQL),
    ("mart_regional_gaps", marts.run_mart_regional_gaps, marts.REGIONAL_GAPS_SQL),
    ("seller_scorecard", marts.run_seller_scorecard, marts.SELLER_SCORECARD_SQL),
    ("order_freight_share", marts.run_order_freight_share, marts.FREIGHT_SHARE_SQL),
    ("yearly_order_rating", marts.run_yearly_order_rating, marts.YEARLY_ORDER_RATING_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, snapshot, name, run, sql):
    folder = os.path.join(data_dir, snapshot)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), snapshot)
    con = duckdb.connect()
    for t in schemas.EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t.name} AS SELECT * FROM read_parquet('{folder}/{t.name}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(run(spark, folder).collect())
    assert len(got) == len(expected)
    assert got == expected
