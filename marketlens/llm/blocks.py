"""Documents in blocks: tables with one row for some megabytes of text.

An operator that needs facts about the whole corpus for each word of a document asks for
them once per block: ``exchange`` takes the sorted distinct keys of every block with local
counts and brings back their totals over all blocks. Rows are packed arrays, so a shuffle
moves a few bytes per distinct key of a block, and a frequent key costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import arrays, storage

BLOCK_BYTES = 8 << 20
#: Blocks whose keys share a bucket of the exchange; keeps each bucket's size alike at any scale.
BLOCKS_PER_BUCKET = 8


def block_number(partition: int, position: int) -> int:
    """A number of 63 bits, different for each block and the same in every run; blocks spread evenly over the range."""
    mask, number = (1 << 63) - 1, partition << 24 | position
    for factor in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):
        number = number * factor & mask
        number ^= number >> 32
    return number


def packed(docs: DataFrame, *, text_col: str = "text", limit: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` written with one row per block: a ``block`` number and every column as an array."""
    names = docs.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, done = [], 0, 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            columns = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
            number = pa.array([block_number(TaskContext.get().partitionId(), done)], pa.int64())
            return pa.RecordBatch.from_arrays([number, *lists], ["block", *names])

        for piece in arrays.pieces(batches, text_col, limit // 8):
            held.append(piece)
            size += piece.column(text_col).nbytes
            if size >= limit:
                yield block()
                held, size, done = [], 0, done + 1
        if held:
            yield block()

    schema = T.StructType([T.StructField("block", T.LongType()), *(T.StructField(f.name, T.ArrayType(f.dataType)) for f in docs.schema)])
    return storage.written(docs.mapInArrow(pack, schema), "blocks")


def distinct_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs; sorts ``keys`` in place."""
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.diff(first, append=len(keys))


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts and ends in sorted 64-bit keys."""
    edges = [(b << 64) // buckets for b in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]]).astype(np.int64)


def bucketed_rows(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The non-empty buckets of a block's sorted keys, as rows for ``totals``."""
    bounds = bucket_bounds(keys, buckets)
    full = np.flatnonzero(np.diff(bounds))
    cut = lambda x: pa.array([x[bounds[b] : bounds[b + 1]].tobytes() for b in full], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array(np.full(len(full), block), pa.int64()), cut(keys), cut(counts.astype(np.int32))], ["bucket", "block", "keys", "counts"]
    )


BUCKETED = "bucket int, block long, keys binary, counts binary"


def totals(bucketed: DataFrame, *, keep_keys: bool = True, mark_first: bool = False, repeats_only: bool = False) -> DataFrame:
    """Total counts of each bucket: for each block in it ``totals`` in the order of the block's keys.

    With ``keep_keys``, a row without a block has the bucket's distinct ``keys`` and their totals. With
    ``mark_first``, a total is negative for all blocks that hold the key but one. With ``repeats_only``, a block gets
    a single bit for each key instead: whether its total exceeds one.
    """
    packed_answer = _packed_flags if repeats_only else np.ndarray.tobytes

    def merge(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.int32) for c in table.column("counts").to_pylist()])
        distinct, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(which, counts, len(distinct)).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])
        answer = total[which]
        if mark_first:
            holders = np.full(len(answer), -1)
            holders[first] = 1
            answer = answer * holders
        if repeats_only:
            answer = answer > 1
        answers = [packed_answer(answer[e - len(k) : e]) for k, e in zip(keys, ends, strict=True)]
        bucket = table.column("bucket")[0].as_py()
        out = pa.table(
            {
                "bucket": pa.array([bucket] * (len(keys) + 1), pa.int32()),
                "block": pa.array([None, *table.column("block").to_pylist()], pa.int64()),
                "keys": pa.array([distinct.tobytes(), *[None] * len(keys)], pa.binary()),
                "totals": pa.array([total.tobytes(), *answers], pa.binary()),
            }
        )
        return out if keep_keys else out.slice(1)

    return storage.written(bucketed.groupBy("bucket").applyInArrow(merge, "bucket int, block long, keys binary, totals binary"), "totals")


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """``blocks`` with ``answers``: the block's parts of ``totals`` in the order of their buckets; null without keys."""
    own = answers.where("block is not null").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "totals"))).alias("answers"))
    return blocks.join(own.select("block", F.col("answers.totals").alias("answers")), "block", "left")


def joined(parts: list[bytes] | None) -> np.ndarray:
    """The totals of a block's answers end to end."""
    return np.frombuffer(b"".join(parts or []), np.int64)


def _packed_flags(flags: np.ndarray) -> bytes:
    """Eight flags a byte, after a byte that tells how many bits at the end are unused."""
    return bytes([-len(flags) % 8]) + np.packbits(flags).tobytes()


def joined_flags(parts: list[bytes] | None) -> np.ndarray:
    """The flags of a block's answers end to end."""
    flags = [np.unpackbits(np.frombuffer(p, np.uint8, offset=1), count=8 * (len(p) - 1) - p[0]) for p in parts or []]
    return np.concatenate([np.zeros(0, np.uint8), *flags]).view(bool)


def looked_up(keys: np.ndarray, parts: list[bytes] | None, *, repeats_only: bool = False) -> np.ndarray:
    """The total (or flag) of each of a block's keys, one range of keys after the other to bound the memory for sorting."""
    totals, done = joined_flags(parts) if repeats_only else joined(parts), 0
    out = np.zeros(len(keys), totals.dtype)
    group = (keys >> np.uint64(60)).astype(np.uint8)
    for k in range(16):
        which = np.flatnonzero(group == k)
        distinct, place = np.unique(keys[which], return_inverse=True)
        out[which] = totals[done : done + len(distinct)][place] if len(which) else 0
        done += len(distinct)
    return out
