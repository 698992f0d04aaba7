from __future__ import annotations

import math
import random

from marketlens.llm import top_k


def brute_force(rows: list[tuple], k: int = 10) -> set:
    usable = {(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, q in usable:
        if i % 100 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), j) for j, v in usable if j != i and len(v) == len(q))
            out |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scored[:k], 1)}
    return out


def test_results_equal_brute_force(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(900)]
    rows += [(i, rows[5][1]) for i in range(900, 1200)]  # many equal vectors, so many ties
    rows += [(2000, None), (2001, [None] * 12), (2100, [math.inf] * 12), (2101, [math.nan] * 12), (None, [0.1] * 12), (2200, [0.5, 0.5]), (2201, [0.1, -0.5]), (2300, [0.0] * 12), rows[0], rows[1], (2400, [1e11] * 12 + [1.0]), (2401, [1.0] * 13)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {tuple(r) for r in top_k.run_top_k_search(spark, str(tmp_path)).collect()} == brute_force(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert top_k.run_top_k_search(spark, str(tmp_path)).count() == 0


def test_reading_stops_early_on_skewed_lists():
    rng = top_k.np.random.default_rng(2)
    data = top_k.np.floor(rng.pareto(1.5, (4000, 4)) * 100).astype(top_k.np.int64)
    lists = top_k.SortedLists(top_k.np.arange(4000), data)
    left = lists._left(top_k.np.ones(4), top_k.np.ones(4000, bool), 10)
    assert len(left) < 400 and set(top_k.np.argsort(-data.sum(axis=1))[:10]) <= set(left.tolist())


def test_queries_are_never_broadcast(spark, capsys):
    vectors = spark.range(300).selectExpr("id AS vec_id", "array(id % 7, id % 11) AS embedding")
    top_k.search(vectors, vectors.vec_id % 100 == 0).explain()
    assert "Broadcast" not in capsys.readouterr().out
