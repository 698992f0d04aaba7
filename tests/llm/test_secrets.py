from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import arrays, automaton, secrets

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q7" * 8
PLAIN = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}


def expected(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(PLAIN.values()) for m in p.finditer(text) if ok(m)]
    return sorted(found)


def spans_of(texts: list[str], rules=secrets.GENERAL_RULES) -> list[list[tuple[int, int, int]]]:
    row, start, rule, end = secrets.Scanner(rules).spans(*arrays.utf8(pa.array(texts, pa.string())))
    return [[(s, k, e) for r, s, k, e in zip(row, start, rule, end, strict=True) if r == i] for i in range(len(texts))]


ODD = [
    "", "token", "token=", "token=abc def", "token=token : abcdef", "secrettoken = 'abc.def='", 'API_KEY":"a1b2c3', "é token=éabcdef",
    KEY, "AKIA" + KEY, KEY[:19], "a" * 23 + "g" + "b" * 24, "0" * 5000, "password   =    " + "x" * 9000, "token==abcdef token=:abcdef",
    "passwd='a'b'c' secret : \"zz_zz/z+z\"", "🙂" * 40 + f" {KEY}ü",
]


def test_general_kinds_equal_regular_expressions():
    random.seed(3)
    bits = ["token", "SECRET", "pass", "word", "wd", "api", "_", "key", "AKIA", "=", ":", " ", "'", '"', "abc", "123456", "Q7Z", "é", "\n", ".", "deadbeef01"]
    texts = ODD + ["".join(random.choices(bits, k=random.randint(0, 120))) for _ in range(600)]
    assert spans_of(texts) == [expected(t) for t in texts]


def test_lanes_agree_with_a_plain_walk():
    random.seed(4)
    rules = automaton.compile_patterns(["a+b", "(ab|ba){2,3}c?"], anywhere=True)
    data = np.frombuffer("".join(random.choices("aab cd", k=50_000)).encode(), np.uint8)
    state, walked = 0, []
    for c in rules.class_of[data].tolist():
        state = int(rules.table[state, c])
        walked.append(state)
    assert rules.states(data).tolist() == walked


@pytest.mark.parametrize("pattern", ["a?b*c", "(a|bc)+", "x{2,4}y", "[^a-c]d", "(?i:aB)c", r"a\.b", "(ab?){2}", "a{0,2}b", "(a*b)*c"])
def test_patterns_match_like_the_re_module(pattern):
    whole = automaton.compile_patterns([pattern], anywhere=False)
    random.seed(pattern)
    words = {"".join(random.choices("aAbBcdxy.", k=random.randint(0, 7))) for _ in range(4000)}
    for word in words:
        state = 0
        for byte in word.encode():
            state = whole.table[state, whole.class_of[byte]]
        assert bool(whole.accepted[state]) == bool(re.fullmatch(pattern, word)), word


def test_minimal_automaton_has_no_equal_states():
    small = automaton.compile_patterns(["(a|b)(a|b)c|aac|bbc"], anywhere=False)
    assert len(small.table) == 5  # four steps and the dead state


def test_issued_tokens_need_their_full_form():
    good = ["ghp_" + "a1" * 18, "xoxb-123456789-abc", "AIza" + "Z" * 35, "sk_live_" + "a" * 16, "eyJhbGci.eyJzdWIi.c2ln", "postgres://me:pw@host"]
    near = ["ghp_" + "a1" * 17, "xoxb-12", "AIza" + "Z" * 34, "sk_live_abc", "eyJhbGci.c2ln", "http://host:80/a@b"]
    assert [len(s) for s in spans_of(good, secrets.ISSUED_RULES)] == [1] * len(good)
    assert [len(s) for s in spans_of(near, secrets.ISSUED_RULES)] == [0] * len(near)


def test_query_over_odd_rows(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None])] + [(0, "", "repeated row")]
    spark.createDataFrame(rows, "doc_id long, text string, secrets string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in secrets.run_secret_scan(spark, str(tmp_path)).collect())
    want = []
    for i, text, _ in rows:
        found = expected(text or "")
        listed = ",".join(f"{list(PLAIN)[k]}:{s}:{e}" for s, k, e in found)
        want.append((i, *(sum(k == n for _, k, _ in found) for n in range(3)), hashlib.sha256(listed.encode()).hexdigest()))
    assert got == sorted(want)


def test_masking_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, f"é {KEY} und token={'a1' * 13}!"), (2, None), (3, "clean")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()} == {1: "é [SECRET] und [SECRET]!", 2: None, 3: "clean"}
    assert secrets.find_secrets(docs.where("false")).count() == 0
