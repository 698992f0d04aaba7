"""Finds stretches of text that repeat a sequence of words again and again, and cuts the repeats.

A run is a stretch of words that equals itself when moved by its period, and that no neighbouring
word extends. The words of each text are appended one by one. The suffix automaton of the text links each
of its states to the longest suffix that occurs in other places too, and every state keeps where it
occurred last. An appended word makes itself the last occurrence of all its suffixes: it recolours the
path from its state to the root, segment by segment, each with one earlier last end. If that end is not
further away than the segment's longest string, the text has a square there; as this string is all that both
places have in common, it also tells where the run begins.

The automaton is complete before the first word is appended, so its links are a fixed tree: it comes from
sorting the prefixes by their reversed words, which needs no transitions. The tree is cut into heavy paths,
whose coloured segments lie on stacks; as in link-cut trees, access takes logarithmic time on average.

In a run of at least four periods, each three neighbouring words occur at least three times. Texts are cut where
that doesn't hold, and only stretches that pass are searched.

Defined results: words are separated by ASCII white space and compared byte by byte; null and empty texts
have no words; repeated rows are judged alike; results replace columns of their names, all others stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import arrays

MIN_WORDS, MIN_PERIODS = 6, 4
#: Words in a row whose number of occurrences tells where no run can be, and the least number within one.
PROBE, PROBE_TIMES = 3, 3
RUNS = "array<struct<start: long, length: long, period: long>>"


def candidates(codes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which words may lie in a run: those in a sequence of ``PROBE`` words that is frequent enough in its stretch.

    Stretches get shorter as words drop out, and are judged again until all words of each stay.
    """
    left, stretch = np.arange(len(codes)), row
    while True:
        inside = np.zeros(len(left), bool)
        n = len(left) - PROBE + 1
        if n > 0:
            key = arrays.window_hashes(arrays.mix(codes[left].astype(np.uint64) + arrays.mix(stretch.astype(np.uint64))), PROBE)
            _, which, times = np.unique(key, return_inverse=True, return_counts=True)
            frequent = (times[which] >= PROBE_TIMES) & (stretch[:n] == stretch[PROBE - 1 :])
            for k in range(PROBE):
                inside[k : k + n] |= frequent
        if inside.all():
            return left
        left, before = left[inside], stretch[inside]
        breaks = np.concatenate([[False], (np.diff(left) > 1) | (before[1:] != before[:-1])])[: len(left)]
        stretch = np.cumsum(breaks)


class SuffixLinks:
    """States of the suffix automata of several stretches of words, linked to the states of their longest repeated suffixes.

    ``leaf[i]`` is the state of the prefix that ends with word i, ``parent`` the links (-1: none), and
    ``length`` the number of words of each state's longest string.
    """

    def __init__(self, codes: np.ndarray, stretch: np.ndarray):
        n = len(codes)
        first = np.searchsorted(stretch, stretch)
        self.size = np.arange(n) - first + 1
        # Ranks of the strings of 1, 2, 4, ... words that end at each word; shorter prefixes rank lower.
        rank = np.unique(stretch * (int(codes.max(initial=0)) + 1) + codes, return_inverse=True)[1].astype(np.int64)
        levels, width, longest = [rank], 1, int(self.size.max(initial=0))
        while width < longest and len(rank) and int(rank.max()) < n - 1:
            behind = np.where(self.size > width, rank[np.maximum(np.arange(n) - width, 0)] + 1, 0)
            rank = np.unique(rank * (n + 1) + behind, return_inverse=True)[1].astype(np.int64)
            levels.append(rank)
            width *= 2
        order = np.argsort(rank, kind="stable")
        self._link(order, self._common(order, levels))

    def _common(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Number of last words that each prefix shares with the one before it in sorted order."""
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        room = np.minimum(self.size[a], self.size[b])
        for k in range(len(levels) - 1, -1, -1):
            fits = common + (1 << k) <= room
            same = fits & (levels[k][np.maximum(a, 0)] == levels[k][np.maximum(b, 0)])
            common[same] += 1 << k
            a[same] -= 1 << k
            b[same] -= 1 << k
        return common

    def _link(self, order: np.ndarray, common: np.ndarray) -> None:
        """Builds the tree from left to right; the stack holds the states above the last prefix."""
        n = len(order)
        parent, length, leaf = [], [], [0] * n
        stack: list[int] = []
        sizes = self.size[order].tolist()
        for at, shared, size in zip(order.tolist(), [0, *common.tolist()][: len(order)], sizes, strict=True):
            last = -1
            while stack and length[stack[-1]] > shared:
                last = stack.pop()
            if shared and (not stack or length[stack[-1]] < shared):
                parent.append(stack[-1] if stack else -1)
                length.append(shared)
                stack.append(len(parent) - 1)
                parent[last] = len(parent) - 1
            if not stack or length[stack[-1]] < size:
                parent.append(stack[-1] if stack else -1)
                length.append(size)
                stack.append(len(parent) - 1)
            leaf[at] = stack[-1]
        self.parent, self.length, self.leaf = parent, length, leaf


def _heavy_paths(parent: list[int], length: list[int]) -> list[int]:
    """The top state of every state's heavy path. Children have longer strings than their parents."""
    order = np.argsort(length, kind="stable").tolist()
    weight, heavy = [1] * len(parent), [-1] * len(parent)
    for v in reversed(order):
        p = parent[v]
        if p >= 0:
            weight[p] += weight[v]
            if heavy[p] < 0 or weight[v] > weight[heavy[p]]:
                heavy[p] = v
    top = list(range(len(parent)))
    for v in order:
        p = parent[v]
        if p >= 0 and heavy[p] == v:
            top[v] = top[p]
    return top


def find_runs(codes: np.ndarray, stretch: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs within stretches of words."""
    links = SuffixLinks(codes, stretch)
    parent, length = links.parent, links.length
    top = _heavy_paths(parent, length)
    # Segments of a heavy path, that at its top last: (length of the segment's lowest state, last end).
    paths: dict[int, list[tuple[int, int]]] = {}
    words, runs, n = codes.tolist(), [], len(codes)
    edges = [*(stretch[1:] != stretch[:-1]).tolist(), True][:n]
    for end in range(n):
        state, below = links.leaf[end], -1
        while state >= 0:
            head, depth = top[state], length[state]
            segments = paths.setdefault(head, [])
            highest = segments[-1][1] if segments else -1
            while segments:
                low, last = segments[-1]
                period = end - last
                size = min(low, depth) + period
                # What both places share, moved by the period, is the run up to this word. A segment may
                # go on from the path below, where its longest string was met.
                if last != below and size >= MIN_PERIODS * period and size >= MIN_WORDS and (edges[end] or words[end + 1] != words[end + 1 - period]):
                    runs.append((end - size + 1, size, period))
                if low > depth:
                    break
                segments.pop()
                if low == depth:
                    break
            segments.append((depth, end))
            state, below = parent[head], highest
    return runs


def _searched(piece: pa.RecordBatch, text_col: str) -> tuple[list[pa.Array], list[str]]:
    """Runs of every text, and the texts without repeats."""
    found = arrays.words(*arrays.utf8(piece.column(text_col)), arrays.SPACED, lower=False)
    codes = np.unique(found.hashes(), return_inverse=True)[1]
    first = np.cumsum(found.counts) - found.counts
    left = candidates(codes, found.row)
    breaks = np.concatenate([[False], (np.diff(left) > 1) | (np.diff(found.row[left]) > 0)])[: len(left)]
    runs = np.array(find_runs(codes[left], np.cumsum(breaks)), np.int64).reshape(-1, 3)
    runs[:, 0] = left[runs[:, 0]] if len(runs) else runs[:, 0]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    start, length, period = runs.T
    row = found.row[start]
    dropped = np.zeros(len(codes) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.flatnonzero(np.cumsum(dropped)[: len(codes)] == 0)
    fields = [pa.array(start - first[row]), pa.array(length), pa.array(period)]
    bounds = np.searchsorted(row, np.arange(len(piece) + 1))
    spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    # Kept words with the byte behind them, which becomes the space; that of a text's last word is left out again.
    sizes = found.end[kept] - found.start[kept] + 1
    data = np.append(found.data, np.uint8(32))[arrays.gather(found.start[kept], sizes)]
    ends = np.cumsum(sizes)
    data[ends - 1] = 32
    joined = data.tobytes()
    cuts = np.concatenate([[0], ends])[np.searchsorted(found.row[kept], np.arange(len(piece) + 1))].tolist()
    return spans, [joined[a : max(b - 1, a)].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def find_periodic_runs(docs: DataFrame, *, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of at least four periods and six words, by start and period, and the collapsed text.

    That is the text's words, joined by single spaces, without those that any run holds after its first period.
    """
    docs = docs.drop(runs_col, collapsed_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, text_col):
            runs, collapsed = _searched(piece, text_col)
            yield pa.RecordBatch.from_arrays([*piece.columns, runs, pa.array(collapsed, pa.string())], [*piece.schema.names, runs_col, collapsed_col])

    return docs.mapInArrow(search, T.StructType([*docs.schema, *T.StructType.fromDDL(f"`{runs_col}` {RUNS}, `{collapsed_col}` string")]))


def strongest(runs: Column) -> Column:
    """The run of the most periods; the first of several. Fractions are compared by cross products."""
    better = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, r: F.when(better(best, r), r).otherwise(best))


def summarise_periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: number of runs, the run of the most periods, and digests of all runs and of the collapsed text."""
    found = find_periodic_runs(docs.select(F.col(id_col), F.col(text_col).alias("text")))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    best = found.withColumn("best", strongest(F.col("runs")))
    return best.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
