from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from marketlens.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by trying every period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def summary(text: str | None) -> tuple:
    words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = plain_runs(words)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    figures = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return (len(runs), *figures, sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(collapsed(words, runs)))


def made_up_texts(count: int) -> list[str]:
    """Random words with stretches repeated several times, some within others."""
    out = []
    for _ in range(count):
        words = random.choices("ab" if random.random() < 0.3 else "abcdefg", k=random.randint(0, 40))
        for _ in range(random.randint(0, 4)):
            at, size = random.randint(0, len(words)), random.randint(1, 9)
            words[at:at] = words[at : at + size] * random.randint(1, 6)
        out.append(random.choice([" ", "  ", "\n"]).join(words))
    return out


ODD = ["", None, " ", "x", "x x x x x", "x x x x x x", "\tha  ha\nha ha ha ha ", "A a A a A a A a", "é é é é é é ü", "a b " * 2000 + "a", "x " * 5000]


def test_summary_equals_trying_every_period(spark):
    random.seed(8)
    texts = ODD + made_up_texts(800) + ["a b c d " * 3 + "a b c", "a b c d " * 4]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, "", "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(tuple(r) for r in periodic_runs.summarise_periodic_runs(docs).collect())
    assert got == sorted((i, *summary(t)) for i, t, _ in rows)


@pytest.mark.parametrize("seed", range(3))
def test_links_lead_to_the_longest_repeated_suffix(seed):
    words = np.random.default_rng(seed).integers(0, 3, 60)
    links = periodic_runs.SuffixLinks(words, np.zeros(60, np.int64))
    places = lambda end, size: {i for i in range(size - 1, 60) if (words[i - size + 1 : i + 1] == words[end - size + 1 : end + 1]).all()}
    for end in range(60):
        state = links.leaf[end]
        assert links.length[state] == end + 1
        while state >= 0:
            above = links.parent[state]
            shorter = links.length[above] if above >= 0 else 0
            here = places(end, links.length[state])
            assert all(places(end, size) == here for size in range(shorter + 1, links.length[state]))
            assert not shorter or places(end, shorter) > here
            state = above


def test_other_columns_stay_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(1, "no no no no no no!", 5), (2, "go " * 7, None)], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n, r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs.find_periodic_runs(docs).collect()}
    assert got == {1: (5, "no no no no no no!", []), 2: (None, "go", [(0, 7, 1)])}
    assert periodic_runs.summarise_periodic_runs(docs.where("false")).count() == 0


def test_texts_without_a_repeated_word():
    none = np.zeros(0, np.int64)
    assert periodic_runs.find_runs(none, none) == []
