"""Finds and removes passages of evaluation benchmarks in training documents.

Benchmark items are normalised to words and cut into windows of consecutive
words. Their hashes form a set that is broadcast to the tasks, which scan all
word windows of the documents, confirm each hit on the words themselves and
mark the words it covers. The set is bounded: a benchmark with more than
``windows_per_pass`` windows is scanned for in several passes, each with its own
share of the windows, and the hits of the passes are united.

Defined results: null or word-free text has no words and no hits; an item
without words has no windows; items with equal ids count once and a null id is
never listed; repeated documents are judged one by one; other columns of the
documents are kept, except that result columns replace columns of their name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import arrays, storage

WINDOW_WORDS = 10
WINDOWS_PER_PASS = 500_000
HITS, ITEMS, N_WORDS = "hit_words", "hit_items", "n_words"
_WINDOWS = "n int, hash long, phrase binary, item string"


def _phrase(found: arrays.Words, first: int, n: int) -> bytes:
    return b" ".join(found.data[found.start[i] : found.end[i]].tobytes() for i in range(first, first + n))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """Distinct windows of the items: length, hash, words and item id. Shorter items are one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, "text"):
            found = arrays.words(*arrays.utf8(piece.column("text")), arrays.ALPHANUMERIC)
            hashes, items, rows, first = found.hashes(), piece.column("item").to_pylist(), [], 0
            for item, count in zip(items, found.counts.tolist(), strict=True):
                size = min(n, count)
                if size:
                    keys = arrays.window_hashes(hashes[first : first + count], size).view(np.int64).tolist()
                    rows += [(size, key, _phrase(found, first + i, size), item) for i, key in enumerate(keys)]
                first += count
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = (pa.int32(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n", "hash", "phrase", "item"]
            )

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    return items.mapInArrow(cut, _WINDOWS).distinct()


class WindowSet:
    """A bounded set of benchmark windows, ready to be looked up in bulk."""

    def __init__(self, rows: list):
        self.lengths = {}
        for n in sorted({r["n"] for r in rows}):
            by_hash: dict[int, dict[bytes, set]] = {}
            for r in rows:
                if r["n"] == n:
                    by_hash.setdefault(r["hash"] % (1 << 64), {}).setdefault(bytes(r["phrase"]), set()).add(r["item"])
            keys = np.array(sorted(by_hash), np.uint64)
            present = np.zeros(1 << 22, bool)
            present[keys >> np.uint64(42)] = True
            self.lengths[n] = (keys, present, by_hash)

    def hits(self, found: arrays.Words) -> Iterator[tuple[int, int, set]]:
        """Confirmed occurrences: first word, number of words, items."""
        hashes = found.hashes()
        for n, (keys, present, by_hash) in self.lengths.items():
            windows = arrays.window_hashes(hashes, n)
            maybe = np.flatnonzero(present[windows >> np.uint64(42)])
            maybe = maybe[found.row[maybe] == found.row[maybe + n - 1]]
            at = np.minimum(np.searchsorted(keys, windows[maybe]), len(keys) - 1)
            for i in maybe[keys[at] == windows[maybe]].tolist():
                items = by_hash[int(windows[i])].get(_phrase(found, i, n))
                if items is not None:
                    yield i, n, items


def _united(ranges: list[tuple[int, int]]) -> list[int]:
    """Sorted, merged ranges as one flat list: start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (flat start/end word ranges) and ``hit_items`` (sorted ids)."""
    spark = docs.sparkSession
    windows = storage.written(benchmark_windows(benchmark, item_id_col, item_text_col, window_words), "windows")
    passes = max(1, math.ceil(windows.count() / windows_per_pass))
    out = docs.drop(N_WORDS, HITS, ITEMS).withColumns(
        {
            N_WORDS: F.lit(0).cast("long"),
            HITS: F.array().cast("array<long>"),
            ITEMS: F.array().cast("array<string>"),
        }
    )
    for k in range(passes):
        share = windows.where(F.pmod("hash", F.lit(passes)) == k).collect()
        out = _scan(spark, out, text_col, WindowSet(share))
        if k + 1 < passes:
            out = storage.written(out, "scanned")
    return out


def _scan(spark: SparkSession, docs: DataFrame, text_col: str, windows: WindowSet) -> DataFrame:
    shared = spark.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, text_col):
            found = arrays.words(*arrays.utf8(piece.column(text_col)), arrays.ALPHANUMERIC)
            first = np.concatenate([[0], np.cumsum(found.counts)])
            ranges: dict[int, list] = {}
            items: dict[int, set] = {}
            for i, n, names in shared.value.hits(found):
                row = int(found.row[i])
                ranges.setdefault(row, []).append((i - int(first[row]), i - int(first[row]) + n))
                items.setdefault(row, set()).update(x for x in names if x is not None)
            old_ranges, old_items = (piece.column(c).to_pylist() for c in (HITS, ITEMS))
            for row, new in ranges.items():
                old = old_ranges[row]
                old_ranges[row] = _united(new + list(zip(old[::2], old[1::2], strict=True)))
                old_items[row] = sorted(items[row].union(old_items[row]))
            new = {
                N_WORDS: pa.array(found.counts, pa.int64()),
                HITS: pa.array(old_ranges, pa.list_(pa.int64())),
                ITEMS: pa.array(old_items, pa.list_(pa.string())),
            }
            names = piece.schema.names
            yield pa.RecordBatch.from_arrays([new.get(c, piece.column(c)) for c in names], names)

    return docs.mapInArrow(scan, T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema]))


def remove_contamination(found: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Cuts the hit passages out of the texts found by ``find_contamination``; other texts stay as they are.

    A passage reaches from the first to the last of its words. The result has
    the documents' own columns only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            for row, hits in enumerate(batch.column(HITS).to_pylist()):
                if not hits:
                    continue
                data, offsets = arrays.utf8(pa.array([texts[row]], pa.string()))
                found, kept, at = arrays.words(data, offsets, arrays.ALPHANUMERIC), [], 0
                for start, end in zip(hits[::2], hits[1::2], strict=True):
                    kept.append(data[at : found.start[start]].tobytes())
                    at = int(found.end[end - 1])
                texts[row] = b"".join([*kept, data[at:].tobytes()]).decode("utf-8", "replace")
            names = [c for c in batch.schema.names if c not in (N_WORDS, HITS, ITEMS)]
            cleaned = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([cleaned if c == text_col else batch.column(c) for c in names], names)

    schema = found.drop(N_WORDS, HITS, ITEMS).schema
    return found.mapInArrow(cut, schema)


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark overlap of every document: hit words, number and digest of the items found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate(
        F.sequence(F.lit(0), F.size(HITS) - 1),
        F.lit(0).cast("long"),
        lambda total, i: total + F.when(i % 2 == 1, F.get(HITS, i)).otherwise(-F.get(HITS, i)),
    )
    return found.select(
        "doc_id",
        N_WORDS,
        F.when(F.size(HITS) > 0, n_hit).otherwise(F.lit(0).cast("long")).alias("n_hit"),
        F.size(ITEMS).cast("long").alias("n_items"),
        F.sha2(F.array_join(ITEMS, ","), 256).alias("items_sha256"),
        (F.size(HITS) > 0).alias("contaminated"),
    )
