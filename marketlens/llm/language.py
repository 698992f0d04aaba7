"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, which
a forward pass over its bytes gives in one sweep; a text's log-likelihood is the
sum over its words, and the posterior (all languages alike beforehand) picks the
language. The piece probabilities come from expectation maximisation over the
words of labelled texts: up to about ``docs_per_language`` texts of each
language, chosen by a hash of their key, are read in full.

Defined results: a null text or one without a letter is ``und`` with score 0, as
is every text when no labels exist; ties go to the first language by name;
repeated documents are judged alike; rows with a null label teach nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import arrays, storage

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 1500
EM_STEPS = 3
#: Longest piece in bytes, the space before a word included.
PIECE_LENGTH = 8
#: Longer words are learned and scored in parts of so many bytes, so that products stay in range.
WORD_PART = 40
SMOOTHING = 0.05
#: Letters a-z and all non-ASCII characters.
LETTERS = arrays.ALPHANUMERIC & ((np.arange(256) < 48) | (np.arange(256) > 57))


def load_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file (base64 piece and rank per line); default: the many-language one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    files, inner = pyarrow.fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    with files.open_input_stream(inner) as f:
        found = (base64.b64decode(line.split()[0]) for line in f.read().splitlines() if line.strip())
        return sorted({p for p in found if len(p) <= PIECE_LENGTH} | {bytes([b]) for b in range(256)})


class Pieces:
    """Looks up byte ranges in the vocabulary, many at a time."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = arrays.hash_ranges(data, ends - [len(p) for p in pieces], ends)
        self.keys = np.sort(hashes)
        self.present = np.zeros(1 << 22, bool)
        self.present[self.keys >> np.uint64(42)] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the numbers of those."""
        which = np.flatnonzero(self.present[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.keys, hashes[which]), len(self.keys) - 1)
        real = self.keys[at] == hashes[which]
        return which[real], at[real]


@dataclass
class Lattice:
    """All cuts of some words into pieces. ``arcs[i]`` ends at byte i: piece length, words, piece numbers."""

    order: np.ndarray
    lengths: np.ndarray
    arcs: list[list[tuple[int, np.ndarray, np.ndarray]]]


def lattice(pieces: Pieces, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Lattice:
    """The lattice of words given as byte ranges; each gets a space before it, as the vocabulary writes words."""
    order = np.argsort(start - end, kind="stable")
    lengths = (end - start)[order] + 1
    offsets = np.cumsum(lengths) - lengths
    spaced = np.full(int(lengths.sum()), 32, np.uint8)
    inner = np.ones(len(spaced), bool)
    inner[offsets] = False
    ends = np.cumsum(lengths - 1)
    spaced[inner] = data[np.arange(len(spaced) - len(lengths)) + np.repeat(start[order] - ends + lengths - 1, lengths - 1)]
    sums = arrays.prefix_hashes(spaced)
    arcs = [[]]
    for i in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
        active = int(np.searchsorted(-lengths, -i, side="right"))
        at = offsets[:active] + i
        arcs.append([(size, *pieces.find(arrays.range_hashes(sums, at - size, at))) for size in range(1, min(i, PIECE_LENGTH) + 1)])
    return Lattice(order, lengths, arcs)


def forward(cuts: Lattice, chance: np.ndarray) -> np.ndarray:
    """Summed probability of every prefix: [byte, word (in lattice order), language]."""
    alpha = np.zeros((len(cuts.arcs), len(cuts.order), chance.shape[1]))
    alpha[0] = 1
    for i, arcs in enumerate(cuts.arcs):
        for size, which, piece in arcs:
            alpha[i, which] += alpha[i - size, which] * chance[piece]
    return alpha


def word_parts(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of at most ``WORD_PART`` bytes of words given as byte ranges: number of the word, start and end."""
    parts = np.maximum(1, -(-(end - start) // WORD_PART))
    word = np.repeat(np.arange(len(start)), parts)
    begin = start[word] + WORD_PART * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    return word, begin, np.minimum(begin + WORD_PART, end[word])


def word_scores(pieces: Pieces, chance: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Natural log probability of each word in each language."""
    word, begin, stop = word_parts(start, end)
    out = np.zeros((len(start), chance.shape[1]))
    for a in range(0, len(word), 20_000):
        b = slice(a, a + 20_000)
        cuts = lattice(pieces, data, begin[b], stop[b])
        alpha = forward(cuts, chance)
        np.add.at(out, word[b][cuts.order], np.log(alpha[cuts.lengths, np.arange(len(cuts.order))]))
    return out


def expected_counts(pieces: Pieces, chance: np.ndarray, words: list[bytes], weight: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in the words of one language, by a forward and a backward pass."""
    counts = np.zeros(len(pieces))
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    for a in range(0, len(words), 20_000):
        cuts = lattice(pieces, data, ends[a : a + 20_000] - sizes[a : a + 20_000], ends[a : a + 20_000])
        alpha = forward(cuts, chance)[:, :, 0]
        beta = np.zeros_like(alpha)
        rows = np.arange(len(cuts.order))
        beta[cuts.lengths, rows] = weight[a : a + 20_000][cuts.order] / alpha[cuts.lengths, rows]
        for i in range(len(cuts.arcs) - 1, 0, -1):
            for size, which, piece in cuts.arcs[i]:
                back = chance[piece, 0] * beta[i, which]
                beta[i - size, which] += back
                counts += np.bincount(piece, alpha[i - size, which] * back, len(counts))
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[bytes]
    chance: np.ndarray


def _labelled_words(docs: DataFrame, key: Column, per_language: int) -> DataFrame:
    """Counts of words, long ones in parts, by language over a bounded number of whole labelled texts."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = {r["lang"]: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return docs.sparkSession.createDataFrame([], "lang string, word binary, n long")
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    chosen = labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.try_element_at(shares, F.col("lang")) * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, "text"):
            found = arrays.words(*arrays.utf8(piece.column("text")), LETTERS)
            word, start, end = word_parts(found.start, found.end)
            row = found.row[word]
            names = piece.column("lang").to_pylist()
            numbers = {name: i for i, name in enumerate(dict.fromkeys(names))}
            language = np.array([numbers[n] for n in names], np.uint64)[row]
            keys = arrays.mix(arrays.hash_ranges(found.data, start, end) + language * np.uint64(0x9E3779B97F4A7C15))
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            words = [found.data[a:b].tobytes() for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
            langs = [names[r] for r in row[first].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["lang", "word", "n"])

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, word binary, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit(
    docs: DataFrame,
    *,
    key_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
    vocabulary: str | None = None,
) -> LanguageModel:
    """Learns the piece probabilities of each label in ``docs``."""
    pieces = load_pieces(vocabulary)
    docs = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    words = storage.written(_labelled_words(docs, F.col("key"), docs_per_language), "language-words")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    chance = np.full((len(pieces), len(languages)), 1 / len(pieces))
    context = docs.sparkSession.sparkContext
    for _ in range(EM_STEPS if languages else 0):
        shared = context.broadcast((pieces, languages, chance))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            pieces, languages, chance = shared.value
            table, counts = None, np.zeros((len(pieces), len(languages)))
            for batch in batches:
                table = table or Pieces(pieces)
                names, weight = np.array(batch.column("lang").to_pylist()), batch.column("n").to_numpy().astype(float)
                texts = batch.column("word").to_pylist()
                for k, name in enumerate(languages):
                    which = np.flatnonzero(names == name)
                    if len(which):
                        counts[:, k] += expected_counts(table, chance[:, k : k + 1], [texts[i] for i in which], weight[which])
            piece, k = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(k, pa.int32()), pa.array(counts[piece, k])], ["piece", "k", "n"])

        # At most one row for each piece and language of the fixed vocabulary comes back.
        rows = words.mapInArrow(expect, "piece int, k int, n double").groupBy("piece", "k").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(chance.shape, SMOOTHING)
        counts[rows["piece"], rows["k"]] += rows["n"]
        chance = counts / counts.sum(axis=0)
    return LanguageModel(languages, pieces, chance)


def identify(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior of that language."""
    docs = docs.drop("lang_pred", "score")
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value, None
        for piece in arrays.pieces(batches, text_col):
            table = table or Pieces(model.pieces)
            found = arrays.words(*arrays.utf8(piece.column(text_col)), LETTERS)
            _, first, code = np.unique(found.hashes(), return_index=True, return_inverse=True)
            per_word = word_scores(table, model.chance, found.data, found.start[first], found.end[first])
            total = np.zeros((len(piece), len(model.languages)))
            full = np.flatnonzero(found.counts)
            if len(full):
                firsts = (np.cumsum(found.counts) - found.counts)[full]
                total[full] = np.add.reduceat(per_word[code], firsts, axis=0)
            best = total.argmax(axis=1)
            posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = pa.array(model.languages, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([*piece.columns, names, pa.array(posterior)], [*piece.schema.names, "lang_pred", "score"])

    fields = [*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    flag = "__has_letter"
    with_flag = docs.withColumn(flag, has_letter)
    out = with_flag.mapInArrow(score, T.StructType([*with_flag.schema, *fields[-2:]]))
    return out.withColumns(
        {
            "lang_pred": F.when(F.col(flag), F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(F.col(flag), F.col("score")).otherwise(0.0),
        }
    ).drop(flag)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that learning leaves out, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def run_language_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is kept from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    unseen = held_out(F.col("doc_id"), 5, 0)
    model = fit(docs.where(~unseen))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", unseen.alias("held_out"), "lang_pred", "score")
