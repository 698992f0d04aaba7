"""Vectorised text handling over Arrow batches: words, 64-bit word hashes and word windows.

All functions work on the UTF-8 bytes of a whole column at once, so a batch of
documents costs a few numpy passes instead of a Python loop per word.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; longer documents form a piece of their own.
PIECE_BYTES = 2 << 20
#: Words longer than this are hashed by blake2b, as the polynomial hash is weak on very long inputs.
LONG_WORD = 512

_BYTES = np.arange(256)
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that any ASCII white space ends.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words made of digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


_LIBC = ctypes.CDLL(None)


def release_memory() -> None:
    """Gives free memory back to the system: a Python worker lives on and would keep it through later stages."""
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with at most ``limit`` bytes of text each, or a single longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            release_memory()
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


@dataclass
class Words:
    """Words of a piece in order: byte range, row, and (if asked for) 64-bit hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.start, self.end)


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the ranges that begin at ``starts``, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def words(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray, *, lower: bool = True) -> Words:
    """Maximal runs of ``alphabet`` bytes within each row of text, lower-cased unless asked otherwise."""
    data = LOWER[data] if lower else data
    inside = alphabet[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    begins[bounds] = inside[bounds]
    ends[bounds - 1] = inside[bounds - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    firsts = np.searchsorted(start, offsets)
    counts = np.diff(firsts)
    return Words(data, start, end, np.repeat(np.arange(len(offsets) - 1), counts), counts)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _BASE_INVERSE):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash (modulo 2**64) of every prefix of ``data``, the empty one first."""
    size = max(PIECE_BYTES, 1 << int(len(data)).bit_length()) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(size)[0][: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges from the prefix hashes of their text: equal bytes, equal hash."""
    size = max(PIECE_BYTES, 1 << int(len(sums) - 1).bit_length()) + 1
    return mix((sums[end] - sums[start]) * _powers(size)[1][start] + (end - start).astype(np.uint64))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = range_hashes(prefix_hashes(data), start, end)
    for i in np.flatnonzero(end - start > LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring values (rows are not told apart here)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    out = np.full(last, n, np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[k : k + last]
    return mix(out)
