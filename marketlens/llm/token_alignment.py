"""Aligns the tokens that two tokenizers make of the same text, and counts linked tokens over the corpus.

Each token covers a range of bytes. As sparse 0/1 matrices, tokens by bytes, the product A·Bᵀ holds
the bytes that each pair of tokens shares: its entries are the links. Bytes where tokens of both sides end
cut the text into groups; the product of the matrices of tokens by groups links all tokens of a group.
Both products go row by row over matrices in compressed rows.

A text is taken apart at single spaces, which both tokenizers always start a token with, and each distinct
part is encoded and aligned once per task. Texts where white space runs across a cut are taken whole.
The number of documents that link a pair of tokens is summed up per block of texts before it is exchanged.

Defined results: null and empty texts have no tokens, nor have texts that either tokenizer changes; repeated
rows count as documents of their own; special tokens' strings inside a text are plain text; results don't keep other
columns of ``docs``, so clashing names do no harm.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import arrays, bpe, storage

#: Text bytes in a block.
BLOCK_BYTES = 2 << 20
#: So many distinct parts of text are aligned at once.
ALIGNED_PARTS = 20_000
#: A task keeps the alignment of so many parts, or so many links, before it starts afresh.
KEPT_PARTS, KEPT_LINKS = 100_000, 2_000_000
#: Up to so many distinct pairs of linked ids, their counts go to all tasks; more are joined to the blocks.
SENT_PAIRS = 2_000_000
#: White space beside a space, where cuts at spaces would change tokens.
_RUNS = re.compile(r"\s\s|\s$")


@dataclass
class Rows:
    """A sparse matrix in compressed rows: row i holds ``columns[starts[i]:starts[i + 1]]`` and their values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, sizes: np.ndarray, columns: np.ndarray, width: int) -> Rows:
        """A 0/1 matrix from the number of entries of each row, and their columns."""
        return cls(np.concatenate([[0], np.cumsum(sizes)]), columns, np.ones(len(columns), np.int64), width)

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(starts, row[order], self.values[order], len(self.starts) - 1)

    def products(self, other: Rows) -> np.ndarray:
        """How many products of entries make up each row of the matrix product."""
        sizes = np.concatenate([[0], np.cumsum(np.diff(other.starts)[self.columns])])
        return np.diff(sizes[self.starts])

    def times(self, other: Rows) -> Rows:
        """The matrix product: for each row, the rows of ``other`` that its columns name, weighted and added up."""
        sizes = np.diff(other.starts)[self.columns]
        at = arrays.gather(other.starts[self.columns], sizes)
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        key, value = row * other.width + other.columns[at], np.repeat(self.values, sizes) * other.values[at]
        if (key[1:] < key[:-1]).any():
            order = np.argsort(key, kind="stable")
            key, value = key[order], value[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        sums = np.add.reduceat(value, first) if len(first) else value
        counts = np.bincount(key[first] // max(other.width, 1), minlength=len(self.starts) - 1)
        return Rows(np.concatenate([[0], np.cumsum(counts)]), key[first] % max(other.width, 1), sums, other.width)


@dataclass
class Side:
    """Tokens of one tokenizer for several parts of text, end to end."""

    ids: np.ndarray
    #: Tokens of each part.
    counts: np.ndarray
    #: Bytes of each token.
    sizes: np.ndarray


@dataclass
class Alignment:
    a: Side
    b: Side
    #: Number of the group of each token, and of the part of text of each group.
    group_a: np.ndarray
    group_b: np.ndarray
    part: np.ndarray

    @classmethod
    def of(cls, a: Side, b: Side) -> Alignment:
        """Aligns parts whose tokens cover the same bytes on both sides."""
        ends_a, ends_b = np.cumsum(a.sizes), np.cumsum(b.sizes)
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        last = np.searchsorted(ends_a, common)
        return cls(a, b, group_a, group_b, np.repeat(np.arange(len(a.counts)), a.counts)[last])

    def overlaps(self) -> Rows:
        """Links between tokens that share bytes; the values are the numbers of these."""
        size = int(self.a.sizes.sum())
        by_byte = lambda side: Rows.of(side.sizes, np.arange(size), size)
        return by_byte(self.a).times(by_byte(self.b).transposed())

    def _by_group(self) -> tuple[Rows, Rows]:
        single = lambda groups: Rows.of(np.ones(len(groups), np.int64), groups, len(self.part))
        return single(self.group_a), single(self.group_b).transposed()

    def shared_groups(self) -> Rows:
        """Links between all tokens of a group."""
        a, b = self._by_group()
        return a.times(b)

    def shared_group_counts(self) -> np.ndarray:
        """Number of these links for each A token, without making them."""
        a, b = self._by_group()
        return a.products(b)

    def described(self) -> list[str]:
        """Groups of each part as text: A ids, a bar and B ids, with a semicolon after each group."""
        n_a, n_b = (np.bincount(g, minlength=len(self.part)) for g in (self.group_a, self.group_b))
        before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        at_a = np.arange(len(self.group_a)) + before_b[self.group_a]
        at_b = np.arange(len(self.group_b)) + (before_a + n_a)[self.group_b]
        words = np.empty(len(at_a) + len(at_b), object)
        for at, ids, groups, mark in ((at_a, self.a.ids, self.group_a, "|"), (at_b, self.b.ids, self.group_b, ";")):
            closes = np.concatenate([groups[1:] != groups[:-1], [True]])[: len(groups)]
            words[at] = [f"{i}{mark if c else ','}" for i, c in zip(ids.tolist(), closes.tolist(), strict=True)]
        ends = np.cumsum(self.a.counts + self.b.counts).tolist()
        words = words.tolist()
        return ["".join(words[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def _piece_bytes(piece: str) -> bytes:
    code = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode()


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a piece tokenizer (B), each with the bytes of its tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        spec = json.loads(byte_vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        to_byte = {c: b for b, c in enumerate(bpe.byte_alphabet())}
        ranks = {bytes(to_byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        pattern = bpe.PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
        self.a = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]

    def align(self, parts: list[str]) -> tuple[Alignment, np.ndarray]:
        """Alignment of texts that stand behind a space each, and which of them both tokenizers keep as they are.

        The others take part without tokens.
        """
        texts = [" " + p for p in parts]
        ids_a = [self.a.encode_ordinary(t) for t in texts]
        ids_b = self.b.encode(parts, num_threads=1) if parts else []
        same = np.ones(len(parts), bool)
        for i, (text, a, b) in enumerate(zip(texts, ids_a, ids_b, strict=True)):
            whole = text.encode()
            if b"".join(map(self.bytes_b.__getitem__, b)) != whole or b"".join(map(self.bytes_a.__getitem__, a)) != whole:
                same[i], ids_a[i], ids_b[i] = False, [], []
        sides = []
        for ids, tokens in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            flat = list(itertools.chain.from_iterable(ids))
            sizes = np.array([len(tokens[i]) for i in flat], np.int64)
            sides.append(Side(np.array(flat, np.int64), np.array([len(x) for x in ids], np.int64), sizes))
        return Alignment.of(*sides), same


class _Numbered(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class _Parts:
    """Alignment figures of distinct parts of text."""

    COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links", "changed")

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbered()
        self.groups: list[str] = []
        self.counts = np.zeros((len(self.COUNTS), 0), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def learn(self) -> None:
        """Aligns the parts that got a number since the last call."""
        new = list(itertools.islice(self.numbers, len(self.groups), None))
        learned = [self._aligned(new[i : i + ALIGNED_PARTS]) for i in range(0, len(new), ALIGNED_PARTS)]
        self.counts = np.concatenate([self.counts, *(counts for counts, _ in learned)], axis=1)
        self.pairs = np.concatenate([self.pairs, *(pairs for _, pairs in learned)])

    def _aligned(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Figures of some parts, and the pairs of ids that their links join."""
        found, same = self.tokenizers.align(new)
        links = found.overlaps()
        a = np.repeat(np.arange(len(links.starts) - 1), np.diff(links.starts))
        part = np.repeat(np.arange(len(new)), found.a.counts)
        summed = lambda x, of: np.bincount(of, x, len(new)).astype(np.int64)
        counts = (found.a.counts, found.b.counts, np.bincount(found.part, minlength=len(new)), summed(None, part[a]), summed(found.shared_group_counts(), part), ~same)
        self.groups += found.described()
        return np.stack(counts), found.a.ids[a] << 32 | found.b.ids[links.columns]

    def cut(self, text: str) -> list[str]:
        """Parts of a text, each without the space before it."""
        return [text] if _RUNS.search(" " + text) else text.split(" ")

    def block(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Counts and groups digest of every text, the pair of each link, and where the links of each text end."""
        if len(self.groups) > KEPT_PARTS or len(self.pairs) > KEPT_LINKS:
            self.forget()
        number = self.numbers.__getitem__
        codes = [np.fromiter(map(number, self.cut(t)), np.int64) if t else np.zeros(0, np.int64) for t in texts]
        self.learn()
        ends = np.cumsum([len(c) for c in codes], dtype=np.int64)
        row, flat = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)), np.concatenate([np.zeros(0, np.int64), *codes])
        kept = (np.bincount(row, self.counts[-1][flat], len(texts)) == 0)[row]
        row, flat = row[kept], flat[kept]
        sums = {name: np.bincount(row, self.counts[i][flat], len(texts)).astype(np.int64) for i, name in enumerate(self.COUNTS[:-1])}
        digests = [
            hashlib.sha256("".join([self.groups[i] for i in c.tolist()])[:-1].encode()).hexdigest() if n else ""
            for c, n in zip(codes, sums["n_a"].tolist(), strict=True)
        ]
        links = self.counts[3]
        pairs = self.pairs[arrays.gather((np.cumsum(links) - links)[flat], links[flat])]
        return sums, digests, pairs, np.cumsum(sums["n_links"])


def _content(path: str) -> bytes:
    files, inner = pyarrow.fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    with files.open_input_stream(inner) as f:
        return f.read()


def align_tokenizers(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    byte_vocabulary: str | None = None,
    piece_model: str | None = None,
    sent_pairs: int = SENT_PAIRS,
) -> DataFrame:
    """One row per document: ``id``, numbers of tokens, groups and links, how common its links are, and its groups' digest.

    A pair of token ids counts once for every document that links it. ``n_best`` is the number of links
    whose pair is the most common one of its A token, and ``count_sum`` adds up the counts of all links.
    ``n_group_links`` is the number of pairs of tokens within groups. Vocabularies default to files in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    piece_model = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = spark.sparkContext.broadcast((bpe.load_vocabulary(byte_vocabulary), _content(piece_model)))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = _Parts.COUNTS[:-1]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = None
        for piece in arrays.pieces(batches, "text", BLOCK_BYTES):
            parts = parts or _Parts(Tokenizers(*shared.value))
            sums, digests, pairs, ends = parts.block(piece.column("text").to_pylist())
            distinct, which = np.unique(pairs, return_inverse=True)
            row = np.repeat(np.arange(len(piece)), np.diff(ends, prepend=0))
            holders = np.bincount(np.unique(row * max(len(distinct), 1) + which) % max(len(distinct), 1), minlength=len(distinct))
            number = int.from_bytes(os.urandom(8), "little") >> 1
            columns = {"id": piece.column("id"), **{c: pa.array(sums[c]) for c in counts}, "groups_sha256": pa.array(digests, pa.string())}
            columns |= {"ends": pa.array(ends), "pairs": pa.array(distinct), "documents": pa.array(holders, pa.int64())}
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()]
            links = pa.array([which.astype(_position_type(len(distinct))).tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([number]), *lists, links], ["block", *columns, "links"])

    id_type = docs.schema["id"].dataType.simpleString()
    plain = f"id array<{id_type}>, {', '.join(f'{c} array<long>' for c in counts)}, groups_sha256 array<string>"
    blocks = storage.written(docs.mapInArrow(align, f"block long, {plain}, ends array<long>, pairs array<long>, documents array<long>, links binary"), "alignments")

    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("position", "held")).select("block", "position", "held.*")
    totals = held.groupBy("pairs").agg(F.sum("documents").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    # One row for each token of the vocabulary at most.
    highest = F.broadcast(totals.groupBy("a").agg(F.max("count").alias("highest")))
    totals = storage.written(totals.join(highest, "a").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")
    out = f"{plain.replace('array<', '').replace('>', '')}, n_best long, count_sum long"
    if totals.count() <= sent_pairs:
        table = totals.toArrow().sort_by("pairs")
        sent = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pairs", "count", "best")])

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrays.release_memory()
            known, count, best = sent.value
            for batch in batches:
                for values in _lists(batch):
                    at = np.searchsorted(known, values.pop("pairs").to_numpy())
                    yield _rated(values, count[at], best[at])

        return blocks.drop("block", "documents").mapInArrow(look_up, out)

    answers = held.join(totals, "pairs").groupBy("block").agg(F.collect_list(F.struct("position", "count", "best")).alias("answers"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.release_memory()
        for batch in batches:
            for values in _lists(batch):
                found = values.pop("answers")
                figures = np.zeros((2, len(found)), np.int64)
                figures[:, found.field("position").to_numpy()] = found.field("count").to_numpy(), found.field("best").to_numpy(zero_copy_only=False)
                yield _rated(values, *figures)

    empty = F.array().cast("array<struct<position: int, count: long, best: boolean>>")
    answered = blocks.drop("pairs", "documents").join(answers, "block", "left").drop("block").withColumn("answers", F.coalesce("answers", empty))
    return answered.mapInArrow(rate, out)


def _position_type(pairs: int) -> type:
    """Of the positions by which a block's links name their pairs."""
    return np.uint16 if pairs <= 1 << 16 else np.uint32


def _lists(batch: pa.RecordBatch) -> Iterator[dict[str, pa.Array | bytes]]:
    """The arrays of each row by column, and its links."""
    for i in range(len(batch)):
        yield {name: column[i].as_py() if name == "links" else column[i].values for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _rated(values: dict[str, pa.Array], count: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
    """The documents of a block with the sums over their links, given the figures of the block's distinct pairs."""
    links = np.frombuffer(values.pop("links"), _position_type(len(count)))
    bounds = np.concatenate([[0], values.pop("ends").to_numpy()])
    sums = [np.diff(np.concatenate([[0], np.cumsum(x[links], dtype=np.int64)])[bounds]) for x in (best, count)]
    return pa.RecordBatch.from_arrays([*values.values(), *map(pa.array, sums)], [*values, "n_best", "count_sum"])


def run_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how common its links are."""
    found = align_tokenizers(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    order = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"]
    return found.withColumnRenamed("id", "doc_id").withColumn("doc_id", F.col("doc_id").cast("long")).select(order)
