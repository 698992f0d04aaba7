"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and union-find.

A document is the set of its distinct word shingles. Each shingle gives every
signature slot a rank, in an order of its own that visits all slots, plus a random
fraction; a slot keeps its smallest value. All shingles proceed rank by rank, and a
document stops once every slot is filled, as later ranks can't win any more.

Documents with equal sets form one class and go on as one. Classes that agree in a
band of slots are candidates. They are confirmed on their full sets in three
rounds: each class with the smallest one of every band it is in; then, where bands
still join several components, with a leader chosen anew for each band; then all
pairs left between components, in blocks of bounded size; there, an odd sketch (the
parity of the number of shingles in each of many cells) first gives a lower bound of how
many shingles two sets don't share, which rules out most pairs just below the wanted
similarity and never one that reaches it. Confirmed links are grouped by union-find. Two sets with similarity of just 0.8 agree in no band with a
chance of about 6e-8.

Defined results: a text without words, or null, has an empty set and is linked
with nothing; shorter texts than a shingle are one shingle; repeated documents
are exact copies; the component's id is its smallest non-null document id.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import arrays, storage
from marketlens.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 42, 5
#: A prime, so that any step through the slots visits all of them.
SLOTS = 421
#: A pair is confirmed on its full sets unless its estimate lies so many standard deviations too low.
DEVIATIONS = 5.3
#: 64-bit words of an odd sketch. Its bound is sharp for sets of up to about half as many shingles as it has bits.
SKETCH_WORDS = 64
#: Members of a band compared at once.
BLOCK = 1500
HASH_BITS = np.uint64(48)


def shingle_sets(found: arrays.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all rows, 48 bits each, end to end, and the size of each row's set."""
    hashes, firsts = found.hashes(), np.cumsum(found.counts) - found.counts
    windows = arrays.window_hashes(hashes, n)
    whole = np.flatnonzero(found.row[: len(windows)] == found.row[n - 1 : n - 1 + len(windows)])
    keys, rows = [windows[whole]], [found.row[whole]]
    for size in range(1, n):
        short = np.flatnonzero(found.counts == size)
        if len(short):
            keys.append(arrays.window_hashes(hashes, size)[firsts[short]])
            rows.append(short)
    packed = (np.concatenate(rows).astype(np.uint64) << HASH_BITS) | (np.concatenate(keys) >> np.uint64(16))
    packed = np.unique(packed)
    counts = np.bincount((packed >> HASH_BITS).astype(np.int64), minlength=len(found.counts))
    return packed & np.uint64((1 << 48) - 1), counts


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SuperMinHash of each set: [set, slot]; rank in the upper and random fraction in the lower 32 bits."""
    empty = np.uint64(2**64 - 1)
    out = np.full((len(counts), SLOTS), empty)
    row = np.repeat(np.arange(len(counts)), counts)
    seed = arrays.mix(shingles)
    slot = (seed % np.uint64(SLOTS)).astype(np.int64)
    step = (1 + (seed >> np.uint64(20)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for rank in range(SLOTS):
        fraction = arrays.mix(seed + np.uint64(rank)) >> np.uint64(32)
        np.minimum.at(out.reshape(-1), row * SLOTS + slot, (np.uint64(rank) << np.uint64(32)) | fraction)
        going = (out == empty).any(axis=1)[row]
        if not going.any():
            break
        row, seed, slot, step = row[going], seed[going], slot[going], step[going]
        slot = (slot + step) % SLOTS
    return out


def odd_sketches(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """[set, word]: each bit is the parity of the number of shingles that fall into its cell.

    Shared shingles cancel out, so two sets differ in at least as many shingles as their sketches in bits.
    """
    out = np.zeros((len(counts), SKETCH_WORDS), np.uint64)
    cell = arrays.mix(shingles) % np.uint64(64 * SKETCH_WORDS)
    word = np.repeat(np.arange(len(counts)), counts) * SKETCH_WORDS + (cell >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(out.reshape(-1), word, np.uint64(1) << (cell & np.uint64(63)))
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of slots: [set, band]."""
    bands = signature[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_ROWS):
        key = arrays.mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return key


def _split(values: bytes, sizes: np.ndarray) -> list[bytes]:
    ends = np.cumsum(sizes)
    return [values[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]


def _packed(shingles: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Each set as bytes, six per shingle."""
    return _split(shingles.view(np.uint8).reshape(-1, 8)[:, :6].tobytes(), counts * 6)


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).reshape(-1)


def _described(docs: DataFrame, n: int) -> DataFrame:
    """Set size, class (digest of the set), bands, short signature and odd sketch of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, "text"):
            found = arrays.words(*arrays.utf8(piece.column("text")), arrays.SPACED)
            shingles, counts = shingle_sets(found, n)
            signature = signatures(shingles, counts)
            full = counts > 0
            digests = [hashlib.blake2b(s, digest_size=16).digest() if s else None for s in _packed(shingles, counts)]
            bands = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(signature).view(np.int64).reshape(-1)), BANDS)
            short = _split((signature & np.uint64(255)).astype(np.uint8).tobytes(), np.full(len(piece), SLOTS))
            keep = pa.array(full)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("id"),
                    piece.column("row_key"),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pc.if_else(keep, bands.cast(pa.list_(pa.int64())), pa.scalar(None, pa.list_(pa.int64()))),
                    pa.array(short, pa.binary()),
                    pa.array(_split(odd_sketches(shingles, counts).tobytes(), np.full(len(piece), 8 * SKETCH_WORDS)), pa.binary()),
                ],
                ["id", "row_key", "n_shingles", "node", "bands", "signature", "sketch"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {id_type}, row_key long, n_shingles long, node binary, bands array<long>, signature binary, sketch binary")


def _sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """Full shingle sets of the wanted classes, each from one of its documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, "text"):
            shingles, counts = shingle_sets(arrays.words(*arrays.utf8(piece.column("text")), arrays.SPACED), n)
            yield pa.RecordBatch.from_arrays([piece.column("node"), pa.array(_packed(shingles, counts), pa.binary())], ["node", "shingles"])

    return docs.select("row_key", "text").join(wanted, "row_key").select("node", "text").mapInArrow(cut, "node binary, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (columns a, b) whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            last, right = None, None
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = x.as_py(), y.as_py()
                small, large = sorted((len(x), len(y)))
                if 100 * small < percent * large:
                    continue
                if y != last:
                    last, right = y, _unpacked(y)
                left = _unpacked(x)
                at = np.minimum(np.searchsorted(right, left), len(right) - 1)
                common = int((right[at] == left).sum())
                keep[i] = 100 * common >= percent * (len(left) + len(right) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    left = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    both = left.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(check, "a binary, b binary")


def _led(entries: DataFrame, *priority: Column) -> DataFrame:
    """Each entry of a band paired with the band's leader, the entry of the smallest priority, if in another component."""
    leaders = entries.groupBy("band").agg(F.min(F.struct(*priority, "node", "root")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    paired = entries.join(leaders.select("band", "leader.node", "leader.root").toDF("band", "b", "b_root"), "band").where("root <> b_root")
    return paired.select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct()


def _divided(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Entries, with their component, of the bands that hold members of several components."""
    named = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = named.groupBy("band").agg(F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high"))
    return named.join(several.where("low <> high").select("band", "members"), "band")


def _compared(entries: DataFrame, similarity: float) -> DataFrame:
    """Pairs between components within each band whose signatures and sketches allow the wanted similarity.

    A pair that agrees in several bands is given in the first of them only, found by the same keys that form the bands.
    A band with many members is dealt out in blocks; every two blocks meet in a group of their own.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = entries.select("band", "bands", "position", "node", "root", "signature", "sketch", "size", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    grouped = dealt.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in itertools.chain(batches, [None]):
            table = pa.Table.from_batches([batch]) if batch is not None else None
            if rest is not None:
                table = pa.concat_tables([rest, table]) if table is not None else rest
            if table is None or not len(table):
                continue
            keys = np.stack([table.column(c).to_numpy() for c in ("band", "low", "high")])
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
            ends = np.append(starts[1:], len(table))
            if batch is not None:  # the last group may go on in the next batch
                rest, starts, ends = table.slice(int(starts[-1])), starts[:-1], ends[:-1]
            found = list(_similar(table, starts, ends, keys, similarity))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found, strict=True)], ["a", "b"])

    return grouped.mapInArrow(compare, "a binary, b binary").distinct()


def _similar(table: pa.Table, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray, similarity: float) -> Iterator[tuple[bytes, bytes]]:
    nodes, roots = table.column("node").to_pylist(), table.column("root").to_pylist()
    signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SLOTS)
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
    bands = pc.list_flatten(table.column("bands")).to_numpy().reshape(-1, BANDS)
    own, position, sizes = (table.column(c).to_numpy() for c in ("own", "position", "size"))
    _, root_codes = np.unique(np.array(roots, object), return_inverse=True)
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        apart = keys[1, start] != keys[2, start]
        for i in range(start, end - 1):
            others = np.flatnonzero(root_codes[i + 1 : end] != root_codes[i]) + i + 1
            if apart:
                others = others[own[others] != own[i]]
            unshared = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            others = others[unshared <= (sizes[others] + sizes[i]) * (1 - similarity) / (1 + similarity) + 1e-6]
            if not len(others):
                continue
            equal = signature[others] == signature[i]
            # Small sets are estimated better than by independent slots: their shingles fill several each.
            larger, smaller = np.maximum(sizes[others], sizes[i]), np.minimum(sizes[others], sizes[i])
            spread = np.clip(0.55 + 0.1 * (larger / SLOTS - 1), 0.55, 1)
            allowed = similarity - DEVIATIONS * np.sqrt(similarity * (1 - similarity) / SLOTS * spread)
            likely = np.flatnonzero((equal.mean(axis=1) >= allowed) & (smaller >= similarity * larger - 1e-9))
            likely = others[likely]
            first = (bands[likely] == bands[i]).argmax(axis=1)
            for j in likely[first == position[i]].tolist():
                yield max(nodes[i], nodes[j]), min(nodes[i], nodes[j])


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """One row per document: ``id``, ``row_key`` (hash of id and text), ``n_shingles``, ``component_id``, ``chosen``.

    ``chosen`` marks the row that stands for its component (any of several fully equal rows).
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("id", "text"))
    described = storage.written(_described(docs, shingle_words), "signatures")
    full = described.where("node is not null")
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key")
    classes = full.groupBy("node").agg(F.min(rank).alias("first"), F.first("bands").alias("bands"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("size"))
    classes = storage.written(classes.withColumn("row_key", F.col("first.row_key")), "classes")
    entries = classes.select("node", F.posexplode("bands").alias("position", "band"))
    shared = entries.groupBy("band").count().where("count > 1").select("band")
    entries = storage.written(entries.join(shared, "band"), "bands")
    members = entries.select("node").distinct()
    sets = storage.written(_sets(docs, classes.select("node", "row_key").join(members, "node"), shingle_words), "sets").dropDuplicates(["node"])

    links = storage.written(_confirmed(_led(entries.withColumn("root", F.col("node"))), sets, similarity_percent), "links")
    roots = connected_components(links)
    entries = storage.written(_divided(entries, roots).select("band", "position", "node", "root"), "bands")
    again = _confirmed(_led(entries, F.xxhash64("band", "node")), sets, similarity_percent)
    links = links.union(storage.written(again, "links"))
    roots = connected_components(links)
    described_entries = _divided(entries.drop("root"), roots).join(classes.select("node", "bands", "signature", "sketch", "size"), "node")
    left = _compared(described_entries, similarity_percent / 100)
    links = links.union(storage.written(_confirmed(left, sets, similarity_percent), "links"))
    roots = connected_components(links)

    named = classes.select("node", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("first").alias("chosen"))
    labels = named.join(smallest, "root").select("node", "chosen")
    found = described.select("id", "row_key", "n_shingles", "node").join(labels, "node", "left")
    return found.select(
        "id",
        "row_key",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("chosen.id")).alias("component_id"),
        F.coalesce(F.col("row_key") == F.col("chosen.row_key"), F.lit(True)).alias("chosen"),
    )


def remove_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each component: that of the smallest id. Repeated rows stay once."""
    found = find_near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    kept = found.where("chosen").groupBy(F.col("row_key").alias("__key")).agg((F.count("*") > 1).alias("__repeated"))
    joined = docs.withColumn("__key", F.xxhash64(id_col, F.col(text_col).cast("string"))).join(kept, "__key")
    once = joined.where(~F.col("__repeated")).unionByName(joined.where("__repeated").dropDuplicates(["__key"]))
    return once.select(*docs.columns)


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of near-identical texts of every document, by pairs of neighbouring words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_near_duplicates(docs, shingle_words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
