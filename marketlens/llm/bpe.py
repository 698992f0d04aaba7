"""Byte-level BPE encoding and decoding of whole documents with a public tokenizer file.

Texts are split into words by the vocabulary's pattern; each distinct word of a
piece of text is merged once. Short words sit together in one array of parts
with, beside it, the rank of every adjacent pair. Each step finds the lowest
rank of every word, deletes that boundary and refreshes the two neighbouring
ranks, until no pair of the vocabulary is left. Long words (for which repeated
scans would take quadratic time) take the same merges from a heap.

Defined results: null text counts as empty and has no tokens; strings of added
tokens (such as an end-of-text mark) inside a text become their own id, and
decoding gives them back; ids outside the vocabulary fail.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import arrays

#: Split rule of byte-level vocabularies: contractions, letters, numbers, other marks, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Words of up to so many bytes are merged together in arrays.
SHORT_WORD = 64
NO_RANK = np.int32(2**31 - 1)
#: A task keeps the tokens of so many distinct chunks of text before it starts afresh.
KEPT_CHUNKS = 200_000
#: Stands between chunks, and before those without a space; a lone surrogate, which no stored text can hold.
MARK = "\udfff"
MARKED_PATTERN = (
    PATTERN.replace(r"[^\p{White_Space}\p{L}\p{N}]", rf"[^\p{{White_Space}}\p{{L}}\p{{N}}{MARK}]")
    .replace(r"(?!\P{White_Space})", rf"(?![^\p{{White_Space}}{MARK}])")
    + f"|{MARK}"
)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Numbered(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


def _gather(starts: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``starts``, end to end."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class Vocabulary:
    """Merge ranks and token bytes of a byte-level BPE file in the ``tokenizers`` JSON format."""

    def __init__(self, content: str):
        spec = json.loads(content)
        kinds = (spec["model"]["type"], (spec["pre_tokenizer"] or {}).get("type"), spec["normalizer"])
        if kinds != ("BPE", "ByteLevel", None) or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"not a plain byte-level BPE vocabulary: {kinds}")
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = {c: b for b, c in enumerate(alphabet)}
        self.size = 1 + max(max(ids.values()), *self.special.values(), 0)
        token_bytes = [b""] * self.size
        for token, i in ids.items():
            token_bytes[i] = bytes(to_byte[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            token_bytes[i] = token.encode()
        self.token_sizes = np.array([len(t) for t in token_bytes], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_data = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.byte_ids = np.array([ids[c] for c in alphabet], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.pair_ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pattern = regex.compile(PATTERN)
        self.marked_pattern = regex.compile(MARKED_PATTERN)
        self._forget()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts; ``NO_RANK`` where the vocabulary has none."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def words(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return self.pattern.findall(text)
        out = []
        for part in self.split_special.split(text):
            out += [part] if part in self.special else self.pattern.findall(part)
        return out

    def merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merges words of equal room (rows of part ids, -1 after the end) to the end."""
        out = np.full_like(parts, -1)
        rows = np.arange(len(parts))
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        columns = np.arange(parts.shape[1])
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == NO_RANK
            if done.any():
                out[rows[done], : parts.shape[1]] = parts[done]
                rows, parts, ranks, at, lowest = (x[~done] for x in (rows, parts, ranks, at, lowest))
                if not len(rows):
                    break
            here = np.arange(len(rows))
            parts[here, at] = self.merged[lowest]
            left = columns[None, : parts.shape[1] - 1]
            shifted = left + (left > at[:, None])
            parts = np.take_along_axis(parts, shifted, axis=1)
            # Deleting the boundary drops one rank; those beside the new part are looked up anew.
            ranks = np.take_along_axis(ranks, shifted[:, :-1], axis=1)
            if not ranks.shape[1]:
                out[rows, : parts.shape[1]] = parts
                break
            inner = at < ranks.shape[1]
            r, c = here[inner], at[inner]
            ranks[r, c] = self.ranks(parts[r, c], parts[r, c + 1])
            inner = at > 0
            r, c = here[inner], at[inner]
            ranks[r, c - 1] = self.ranks(parts[r, c - 1], parts[r, c])
        return out

    def merge_long(self, data: np.ndarray) -> list[int]:
        """Merges one long word with a heap of ranked pairs."""
        parts = self.byte_ids[data].tolist()
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        known: dict[int, int] = {}

        def rank(i: int, j: int) -> int:
            key = parts[i] * self.size + parts[j]
            if key not in known:
                known[key] = int(self.ranks(np.array([parts[i]]), np.array([parts[j]]))[0])
            return known[key]

        heap = [(r, i, i + 1) for i in range(len(parts) - 1) if (r := rank(i, i + 1)) != NO_RANK]
        heapq.heapify(heap)
        while heap:
            r, i, j = heapq.heappop(heap)
            if parts[i] < 0 or parts[j] < 0 or after[i] != j or rank(i, j) != r:
                continue
            parts[i], parts[j] = int(self.merged[r]), -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
                if (n := rank(i, after[i])) != NO_RANK:
                    heapq.heappush(heap, (n, i, after[i]))
            if before[i] >= 0 and (n := rank(before[i], i)) != NO_RANK:
                heapq.heappush(heap, (n, before[i], i))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words end to end, and the number of tokens of each."""
        data, offsets = arrays.utf8(pa.array(words, pa.string()))
        lengths = np.diff(offsets)
        chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        low = 0
        for room in (2, 4, 6, 8, 10, 12, 16, 24, 32, 48, SHORT_WORD):
            which = np.flatnonzero((lengths > low) & (lengths <= room))
            low = room
            if not len(which):
                continue
            at = offsets[which][:, None] + np.arange(room)[None, :]
            inside = np.arange(room)[None, :] < lengths[which][:, None]
            parts = np.where(inside, self.byte_ids[data[np.minimum(at, len(data) - 1)]], np.int32(-1))
            merged = self.merge_short(parts)
            chunks.append((which, (merged >= 0).sum(axis=1), merged[merged >= 0]))
        for i in np.flatnonzero(lengths > SHORT_WORD).tolist():
            ids = self.merge_long(data[offsets[i] : offsets[i + 1]])
            chunks.append((np.array([i]), np.array([len(ids)]), np.array(ids, np.int32)))
        if not chunks:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        which, sizes, tokens = (np.concatenate(x) for x in zip(*chunks, strict=True))
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(which, kind="stable")
        per_word = np.zeros(len(words), np.int64)
        per_word[which] = sizes
        return _gather(starts[order], sizes[order], tokens), per_word

    def _learn_new(self, known: int) -> None:
        """Stores the tokens of the chunks numbered from ``known`` on."""
        new = list(itertools.islice(self.numbers, known, None))
        if not new:
            return
        chunks = [c[1:] if c[:1] == MARK else " " + c for c in new]
        special = [i for i, c in enumerate(chunks) if c in self.special]
        numbers = _Numbered()
        mark = numbers[MARK]
        found = self.marked_pattern.findall(MARK.join(chunks) + MARK)
        codes = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
        tokens, sizes = self.encode_words(["", *itertools.islice(numbers, 1, None)])
        starts = np.cumsum(sizes) - sizes
        ends = np.cumsum(sizes[codes])[codes == mark]
        counts = np.diff(ends, prepend=0)
        found_tokens = _gather(starts[codes], sizes[codes], tokens)
        for i in special:
            first = int(ends[i] - counts[i])
            found_tokens[first] = self.special[chunks[i]]
            found_tokens[first + 1 : int(ends[i])] = -1
            counts[i] = 1
        self.chunk_tokens = np.concatenate([self.chunk_tokens, found_tokens[found_tokens >= 0]])
        self.chunk_sizes = np.concatenate([self.chunk_sizes, counts])
        space = str.isspace
        self.opens = np.concatenate([self.opens, np.array([space((c + " ")[0]) for c in new], bool)])
        self.closes = np.concatenate([self.closes, np.array([space((" " + c)[-1]) for c in new], bool)])

    def _forget(self) -> None:
        self.numbers = _Numbered()
        self.opens = self.closes = np.zeros(0, bool)
        self.chunk_tokens, self.chunk_sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and each text's offsets in them.

        A space before other text always starts a word, so texts are cut there
        and each distinct chunk is encoded once. Where white space runs across
        a cut, the text is split as a whole instead.
        """
        if len(self.numbers) > KEPT_CHUNKS:
            self._forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        codes = []
        for text in texts:
            if any(s in text for s in self.special):
                codes.append(None)
                continue
            chunks = text.split(" ")
            # The first chunk has no space before it; the mark keeps it apart from its spaced twin.
            chunks[0] = MARK + chunks[0]
            codes.append(np.fromiter(map(number, chunks), np.int64, len(chunks)))
        self._learn_new(known)
        known = len(self.numbers)
        for i, text in enumerate(texts):
            c = codes[i]
            if c is None or (self.closes[c[:-1]] & self.opens[c[1:]]).any():
                words = [MARK + w for w in self.words(text)]
                codes[i] = np.fromiter(map(number, words), np.int64, len(words))
        self._learn_new(known)
        bounds = np.concatenate([[0], np.cumsum([len(c) for c in codes], dtype=np.int64)])
        flat = np.concatenate([np.zeros(0, np.int64), *codes])
        starts, sizes = np.cumsum(self.chunk_sizes) - self.chunk_sizes, self.chunk_sizes[flat]
        return _gather(starts[flat], sizes, self.chunk_tokens), np.concatenate([[0], np.cumsum(sizes)])[bounds]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of token ids; byte sequences that are not UTF-8 become replacement characters."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError("token id outside the vocabulary")
        sizes = self.token_sizes[ids]
        data = _gather(self.token_starts[ids], sizes, self.token_data).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def load_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file (local or any store that pyarrow reads); default: in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files, inner = pyarrow.fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    with files.open_input_stream(inner) as f:
        return f.read().decode("utf-8")


def encode(docs: DataFrame, *, text_col: str = "text", out_col: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with an array of token ids of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary))
    docs = docs.drop(out_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Vocabulary(shared.value)
        for piece in arrays.pieces(batches, text_col):
            ids, offsets = model.encode([t or "" for t in piece.column(text_col).to_pylist()])
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*piece.columns, tokens], [*piece.schema.names, out_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(out_col, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, *, ids_col: str = "token_ids", out_col: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the text that its token ids stand for, in place of the ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary))
    fields = [f for f in encoded.schema if f.name not in (ids_col, out_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.release_memory()
        model = Vocabulary(shared.value)
        names = [f.name for f in fields]
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = part.column(ids_col)
                sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                texts = model.decode(ids.flatten().to_numpy(zero_copy_only=False), offsets)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(texts, pa.string())], [*names, out_col])

    return encoded.mapInArrow(run, T.StructType([*fields, T.StructField(out_col, T.StringType())]))


def run_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
