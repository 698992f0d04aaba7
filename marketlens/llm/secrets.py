"""Finds passwords, keys and tokens left in texts, with one automaton for all rules.

A rule names what may be a secret by a pattern, and by a second one which of the found spans count.
All patterns are compiled into a single automaton that reads the texts from the end and so tells,
in one pass over the bytes, where a match of which rule begins. From the leftmost beginning of a
rule a second automaton follows the longest match; the next one starts behind it, even if the span
itself doesn't count.

Defined results: null and empty texts hold no secrets; repeated rows are judged alike; positions count
characters from 0, with the end exclusive; spans of different kinds may overlap; a column of ``docs`` with
the name of the result gives way to it, and all others stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import arrays, automaton


@dataclass(frozen=True)
class Rule:
    kind: str
    #: What is found and passed over. Without long counted repeats, the automaton stays small.
    pattern: str
    #: What the whole span has to match as well to count.
    wanted: str | None = None


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]"""
#: Secrets by assignment, cloud access keys and long hexadecimal keys.
GENERAL_RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Tokens whose issuers mark them by a fixed beginning.
ISSUED_RULES = (
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]+", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", "AIza[A-Za-z0-9_-]+", "AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", "[rs]k_live_[A-Za-z0-9]+", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----[A-Za-z0-9+/=\n\r\x20]*"),
    Rule("url_login", r"://[^\x00-\x20/:@]+:[^\x00-\x20/@]+@"),
)
RULES = GENERAL_RULES + ISSUED_RULES

SPANS = "array<struct<kind: string, start: int, end: int>>"
MASK = "[SECRET]"


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        patterns = [r.pattern for r in rules]
        self.begins = automaton.compile_patterns(patterns, anywhere=True, backwards=True)
        self.whole = automaton.compile_patterns(patterns + [r.wanted or r.pattern for r in rules], anywhere=False)
        dead = (self.whole.table == np.arange(len(self.whole.table))[:, None]).all(axis=1) & (self.whole.accepted == 0)
        self.moves = [None if d else row for d, row in zip(dead.tolist(), self.whole.table.tolist(), strict=True)]
        self.accepted = self.whole.accepted.tolist()

    def _longest(self, codes: bytes, start: int, rule: int) -> tuple[int, bool]:
        """End of the longest match from ``start``, and whether it counts."""
        bit, end, last, moves = 1 << rule, start, 0, self.moves[0]
        for at in range(start, len(codes)):
            state = moves[codes[at]]
            moves = self.moves[state]
            if moves is None:
                break
            if self.accepted[state] & bit:
                end, last = at + 1, state
        return end, bool(self.accepted[last] >> len(self.rules) & bit)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, start, number of the rule and end of every secret, in this order; positions in characters."""
        rows = len(offsets) - 1
        joined = np.full(len(data) + rows, automaton.SEPARATOR, np.uint8)
        joined[np.arange(len(data)) + np.repeat(np.arange(rows), np.diff(offsets))] = data
        begins = self.begins.accepted[self.begins.states(joined[::-1])][::-1]
        codes = self.whole.class_of.astype(np.uint8)[joined].tobytes()
        some = np.flatnonzero(begins)
        found = []
        for rule in range(len(self.rules)):
            starts, at = some[begins[some] >> rule & 1 > 0], 0
            while at < len(starts):
                start = int(starts[at])
                end, counts = self._longest(codes, start, rule)
                if counts:
                    found.append((start, rule, end))
                at = int(np.searchsorted(starts, end))
        start, rule, end = np.array(sorted(found), np.int64).reshape(-1, 3).T
        first = offsets[:-1] + np.arange(rows)
        row = np.searchsorted(first, start, side="right") - 1
        before = np.concatenate([[0], np.cumsum((joined & 0xC0) != 0x80)])
        return row, before[start] - before[first[row]], rule, before[end] - before[first[row]]


def _scanned(docs: DataFrame, text_col: str, out_col: str, rules: tuple[Rule, ...], masked: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    docs = docs.drop(out_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = shared.value
        kinds = pa.array([r.kind for r in rules], pa.string())
        for piece in arrays.pieces(batches, text_col):
            row, start, rule, end = scanner.spans(*arrays.utf8(piece.column(text_col)))
            fields = [kinds.take(pa.array(rule)), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
            bounds = np.searchsorted(row, np.arange(len(piece) + 1))
            spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["kind", "start", "end"]))
            columns = dict(zip(piece.schema.names, piece.columns, strict=True)) | {out_col: spans}
            if masked:
                texts = columns[text_col].to_pylist()
                for r in np.unique(row).tolist():
                    here = slice(bounds[r], bounds[r + 1])
                    texts[r] = _masked(texts[r], start[here].tolist(), end[here].tolist())
                columns[text_col] = pa.array(texts, piece.schema.field(text_col).type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(scan, T.StructType([*docs.schema, *T.StructType.fromDDL(f"`{out_col}` {SPANS}")]))


def _masked(text: str, starts: list[int], ends: list[int]) -> str:
    parts, done = [], 0
    for start, end in zip(starts, ends, strict=True):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(docs: DataFrame, *, text_col: str = "text", out_col: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the kind, start and end of every secret, by start and then in the order of the rules."""
    return _scanned(docs, text_col, out_col, rules, masked=False)


def mask_secrets(docs: DataFrame, *, text_col: str = "text", out_col: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each stretch of secrets replaced by a mark; the spans are those of the text as it was."""
    return _scanned(docs, text_col, out_col, rules, masked=True)


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by general kind, a digest of those spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    general = [r.kind for r in GENERAL_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in general],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(general))), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
