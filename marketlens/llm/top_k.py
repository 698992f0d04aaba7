"""Exact top-k inner-product search that reads sorted lists only in order.

Every component of the vectors is a list sorted by its contribution to the
query's score. The lists are read from the top in growing steps. What a
candidate has shown so far gives a lower bound (its unread components are at their
list's worst value) and an upper bound (they are at the value read last). Reading
stops once no candidate outside the best can reach them; the scores of those left
are then completed.

The candidates lie in blocks of bounded size. Each belongs to one group of blocks, and every group
gets a copy of the queries, which are few; the best of each group are then merged.

Defined results: rows with a null id, a null vector, or a null or non-finite
component take no part; fully repeated rows count once; a query meets vectors of
its own length only; ties go to the smaller id; scores have to fit a 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import storage

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
#: Candidate blocks that share one copy of the queries, once there are enough groups to occupy all cores.
BLOCKS_PER_GROUP = 16
#: Shares of the lists that are read before each look at the bounds.
DEPTHS = (0.25, 0.5, 0.75, 1.0)
#: Sums of whole numbers below this are exact in double precision.
EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Usable rows as ``id`` and whole-number components: the floor of ``scale`` times each."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.col(vector_col).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    chosen = vectors.where(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False)))
    return chosen.select(F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector")).distinct()


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Packs vectors of equal length into rows of at most ``rows`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column("id").to_numpy(), batch.column("vector")
            lengths = column.value_lengths().to_numpy()
            values, starts = column.flatten().to_numpy(), np.cumsum(lengths) - lengths
            for length in np.unique(lengths).tolist():
                which = np.flatnonzero(lengths == length)
                for a in range(0, len(which), rows):
                    part = which[a : a + rows]
                    data = values[starts[part][:, None] + np.arange(length)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([length], pa.int32()), pa.array([ids[part].tobytes()], pa.binary()), pa.array([data.astype(np.int64).tobytes()], pa.binary())],
                        ["length", "ids", "data"],
                    )

    return vectors.mapInArrow(pack, "length int, ids binary, data binary")


class SortedLists:
    """The component lists of a block of candidates."""

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.data = ids[by_id], data[by_id]
        self.order = np.argsort(self.data, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.data, self.order, axis=0).astype(float)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates, by score and then id."""
        n, width = self.data.shape
        other = self.ids != query_id
        if not width or np.abs(query.astype(float)).max() * np.abs(self.sorted).max(initial=0) * width >= EXACT:
            left = np.flatnonzero(other)
        else:
            left = self._left(query.astype(float), other, min(k, int(other.sum())))
        scores = self.data[left] @ query
        first = np.lexsort((self.ids[left], -scores))[:k]
        return self.ids[left][first], scores[first]

    def _left(self, query: np.ndarray, other: np.ndarray, k: int) -> np.ndarray:
        """Candidates that may be among the k best when reading stops."""
        n, width = self.data.shape
        if n <= 4 * k or k == 0:
            return np.flatnonzero(other)
        falling = query > 0
        order = np.where(falling, self.order[::-1], self.order)
        worth = np.where(falling, self.sorted[::-1], self.sorted) * query
        shown, unread, done = np.zeros(n), np.ones((n, width)), 0
        for share in DEPTHS:
            depth = max(done + 1, int(n * share))
            rows = order[done:depth]
            shown += np.bincount(rows.reshape(-1), worth[done:depth].reshape(-1), n)
            unread[rows, np.arange(width)] = 0
            done = depth
            lower, upper = shown + unread @ worth[-1], shown + unread @ worth[done - 1]
            bar = np.partition(lower[other], -k)[-k]
            left = np.flatnonzero(other & (upper >= bar))
            if len(left) <= 4 * k or done >= n:
                break
        return left


def search(
    vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, scale: int = 1024
) -> DataFrame:
    """The ``k`` best other vectors of each row that ``is_query`` picks: query_id, rank, id, score."""
    usable = storage.written(whole_vectors(vectors, id_col, vector_col, scale), "vectors")
    wanted = vectors.where(is_query).select(F.col(id_col).cast("long").alias("id")).distinct()
    candidates = storage.written(_blocks(usable, CANDIDATES_PER_BLOCK).withColumn("c", F.monotonically_increasing_id()), "candidates")
    queries = storage.written(_blocks(usable.join(wanted, "id"), QUERIES_PER_BLOCK), "queries")
    n_candidates = candidates.count()
    groups = max(1, -(-n_candidates // BLOCKS_PER_GROUP), min(n_candidates, 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    left = candidates.select("length", "ids", "data", F.pmod(F.xxhash64("c"), F.lit(groups)).cast("int").alias("group"))
    right = queries.select("length", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    # The copies of the queries grow with the candidates, so they must never be broadcast.
    left, right = (side.repartition(2 * groups, "group", "length") for side in (left, right))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                length = batch.column("length")[row].as_py()
                ids, q_ids = (np.frombuffer(batch.column(c)[row].as_py(), np.int64) for c in ("ids", "q_ids"))
                data, q_data = (np.frombuffer(batch.column(c)[row].as_py(), np.int64) for c in ("data", "q_data"))
                lists, q_data = SortedLists(ids, data.reshape(len(ids), length)), q_data.reshape(len(q_ids), length)
                found = [(q, *lists.best(int(q), v, k)) for q, v in zip(q_ids, q_data, strict=True)]
                query = np.repeat(q_ids, [len(f[1]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                    ["query_id", "id", "score"],
                )

    met = left.join(right.hint("merge"), ["group", "length"]).select("length", "ids", "data", "q_ids", "q_data")
    best = met.mapInArrow(compare, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def run_top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, by inner product of whole components."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return search(vectors, F.col("vec_id") % 100 == 0).withColumnRenamed("id", "vec_id")
