"""Deterministic automata for many patterns at once, as transition arrays.

Patterns are compiled by subset construction over classes of bytes that all of them treat alike,
and minimised by refining a partition of the states. They know literals, ``[...]`` and ``[^...]``,
escapes (``\\.``, ``\\x20``), groups, ``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,}``, ``{m,n}`` and
``(?i:...)``. Classes hold ASCII characters; a negated class also matches every byte of
non-ASCII characters, but never ``SEPARATOR``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Stands between texts: no UTF-8 text holds this byte, and no pattern matches it.
SEPARATOR = 255
#: Texts are scanned in so many lanes side by side.
LANES = 8192


class _Pattern:
    """Parses one pattern into a graph whose edges are sets of bytes or empty."""

    def __init__(self, source: str, edges: list[list[tuple[frozenset[int] | None, int]]], backwards: bool):
        self.source, self.at, self.fold = source, 0, False
        self.edges, self.backwards = edges, backwards
        self.start, self.end = self._choice()
        if self.at < len(source):
            raise ValueError(f"unexpected {source[self.at]!r} at {self.at} in {source!r}")

    def _node(self) -> int:
        self.edges.append([])
        return len(self.edges) - 1

    def _peek(self) -> str:
        return self.source[self.at : self.at + 1]

    def _link(self, a: int, b: int, chars: frozenset[int] | None = None) -> None:
        self.edges[a].append((chars, b))

    def _choice(self) -> tuple[int, int]:
        options = [self._sequence()]
        while self._peek() == "|":
            self.at += 1
            options.append(self._sequence())
        start, end = self._node(), self._node()
        for first, last in options:
            self._link(start, first)
            self._link(last, end)
        return start, end

    def _sequence(self) -> tuple[int, int]:
        parts = []
        while self._peek() not in ("", "|", ")"):
            parts += self._repeated()
        start = end = self._node()
        for first, last in reversed(parts) if self.backwards else parts:
            self._link(end, first)
            end = last
        return start, end

    def _repeated(self) -> list[tuple[int, int]]:
        """An item as often as its quantifier demands, in parts that stand in a row."""
        begin, fold = self.at, self.fold
        item = self._item()
        stop, low, high = self.at, 1, 1
        if (mark := self._peek()) and mark in "?*+":
            self.at += 1
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}[mark]
        elif mark == "{":
            close = self.source.index("}", self.at)
            least, comma, most = self.source[self.at + 1 : close].partition(",")
            self.at = close + 1
            low, high = int(least), int(most) if most else None if comma else int(least)
        after, parts = self.at, [item]
        for _ in range(1, max(low, high or low, 1)):
            self.at, self.fold = begin, fold
            parts.append(self._item())
            assert self.at == stop
        self.at = after
        for first, last in parts[low:]:
            self._link(first, last)
        if high is None:
            self._link(parts[-1][1], parts[-1][0])
        return parts if high != 0 else []

    def _item(self) -> tuple[int, int]:
        char = self._peek()
        if char == "(":
            self.at += 1
            outer = self.fold
            if self.source.startswith("?i:", self.at):
                self.at, self.fold = self.at + 3, True
            inner = self._choice()
            if self._peek() != ")":
                raise ValueError(f"missing ) in {self.source!r}")
            self.at, self.fold = self.at + 1, outer
            # A node of its own at either end keeps loops of neighbours apart.
            first, last = self._node(), self._node()
            self._link(first, inner[0])
            self._link(inner[1], last)
            return first, last
        chars = self._class() if char == "[" else {self._character()}
        if self.fold:
            chars |= {ord(chr(c).swapcase()) for c in chars if c < 128 and chr(c).isalpha()}
        first, last = self._node(), self._node()
        self._link(first, last, frozenset(chars))
        return first, last

    def _character(self) -> int:
        char = self.source[self.at]
        self.at += 1
        if char == "\\":
            char = self.source[self.at]
            self.at += 1
            if char == "x":
                self.at += 2
                return int(self.source[self.at - 2 : self.at], 16)
        return ord(char)

    def _class(self) -> set[int]:
        self.at += 1
        negated = self._peek() == "^"
        self.at += negated
        chars: set[int] = set()
        while self._peek() != "]":
            low = high = self._character()
            if self._peek() == "-" and self.source[self.at + 1] != "]":
                self.at += 1
                high = self._character()
            chars |= set(range(low, high + 1))
        self.at += 1
        return set(range(SEPARATOR)) - chars if negated else chars


@dataclass
class Automaton:
    """``table[state, class_of[byte]]`` is the next state; state 0 is the start. Bit k of ``accepted`` stands for pattern k."""

    class_of: np.ndarray
    table: np.ndarray
    accepted: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """State after each byte of ``data``, in one pass over lanes that run side by side.

        All lanes start in state 0. Where the lane before ends in another state, the lane is
        run again from there until it falls in with its first run, mostly after a few bytes.
        """
        lanes = max(1, min(LANES, len(data) // 64))
        steps = -(-len(data) // lanes)
        width = self.table.shape[1]
        codes = np.full(lanes * steps, self.class_of[SEPARATOR], np.int32)
        codes[: len(data)] = self.class_of[data]
        codes = np.ascontiguousarray(codes.reshape(lanes, steps).T)
        flat = self.table.reshape(-1).astype(np.int32) * width
        out = np.empty((steps, lanes), np.int32)
        state = np.zeros(lanes, np.int32)
        for t in range(steps):
            state = np.take(flat, state + codes[t], out=out[t], mode="clip")
        begins = np.zeros(lanes, np.int32)
        while steps:
            ends = np.concatenate([[0], out[-1, :-1]])
            lane = np.flatnonzero(ends != begins)
            if not len(lane):
                break
            begins, state = ends, ends[lane]
            for t in range(steps):
                state = flat[state + codes[t, lane]]
                differs = state != out[t, lane]
                lane, state = lane[differs], state[differs]
                if not len(lane):
                    break
                out[t, lane] = state
        return (out // width).T.reshape(-1)[: len(data)]


def _minimal(table: np.ndarray, accepted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges states that no input tells apart: parts of the partition split until their members move alike."""
    _, part = np.unique(accepted, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.reshape(-1)
        if len(first) == part.max() + 1:
            break
        part = finer
    # Parts are numbered by their first state, so the start stays 0.
    _, first, part = np.unique(part, return_index=True, return_inverse=True)
    order = np.argsort(first)
    number = np.argsort(order)
    return number[part[table[first[order]]]], accepted[first[order]]


def compile_patterns(patterns: list[str], *, anywhere: bool, backwards: bool = False) -> Automaton:
    """One automaton for all patterns; ``anywhere`` lets matches start at every byte, ``backwards`` reads texts from the end."""
    edges: list[list[tuple[frozenset[int] | None, int]]] = []
    graphs = [_Pattern(p, edges, backwards) for p in patterns]
    masks = np.zeros((256, 0), bool)
    distinct = {chars for outgoing in edges for chars, _ in outgoing if chars is not None}
    if distinct:
        masks = np.stack([np.isin(np.arange(256), list(chars)) for chars in distinct], axis=1)
    _, sample, class_of = np.unique(masks, axis=0, return_index=True, return_inverse=True)
    class_of = class_of.reshape(-1)
    members = {chars: frozenset(class_of[list(chars)].tolist()) for chars in distinct}

    def closed(nodes: set[int]) -> frozenset[int]:
        found, left = set(nodes), list(nodes)
        while left:
            for chars, to in edges[left.pop()]:
                if chars is None and to not in found:
                    found.add(to)
                    left.append(to)
        return frozenset(found)

    moves = {i: [(members[chars], closed({to})) for chars, to in outgoing if chars is not None] for i, outgoing in enumerate(edges)}
    start = closed({g.start for g in graphs})
    ends = {g.end: 1 << k for k, g in enumerate(graphs)}
    numbers, order, rows = {start: 0}, [start], []
    for nodes in order:  # grows while it is read
        following: list[set[int]] = [set(start) if anywhere else set() for _ in sample]
        for node in nodes:
            for classes, to in moves[node]:
                for c in classes:
                    following[c] |= to
        row = []
        for to in map(frozenset, following):
            if to not in numbers:
                numbers[to] = len(order)
                order.append(to)
            row.append(numbers[to])
        rows.append(row)
    accepted = np.array([sum(ends.get(n, 0) for n in nodes) for nodes in order], np.int64)
    table, accepted = _minimal(np.array(rows), accepted)
    return Automaton(class_of, table, accepted)
