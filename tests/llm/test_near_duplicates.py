from __future__ import annotations

import random
import re

import numpy as np

from marketlens.llm import arrays, near_duplicates
from marketlens.llm.components import connected_components


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def brute_force(rows: list[tuple], n: int) -> dict:
    """doc id -> (set size, component) by comparing all pairs."""
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_documents() -> list[tuple]:
    """Invented word lists: a large group of edited copies, chains, exact copies and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5)))
    base = [word() for _ in range(120)]
    texts = []
    for _ in range(150):
        edited = list(base)
        for _ in range(rng.randint(0, 9)):
            edited[rng.randrange(len(edited))] = word()
        texts.append(" ".join(edited))
    chain = [word() for _ in range(60)]
    for _ in range(12):
        chain = [*chain[3:], word(), word(), word()]
        texts.append(" ".join(chain))
    texts += [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(60)]
    texts += [texts[0], texts[0].upper(), "", None, "  \n", "one", "ONE", "one two", "two one", "one two three " * 500]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n in (2, 5):
        found = near_duplicates.find_near_duplicates(docs, shingle_words=n).collect()
        assert {r.id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, n)
        assert len(found) == len(rows)


def test_query_on_odd_rows(spark, tmp_path):
    rows = [(5, "a b c", "x"), (5, "a b c", "x"), (None, "a b c", "x"), (7, None, None), (3, "d e", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, component_id string").write.parquet(f"{tmp_path}/documents.parquet")
    found = near_duplicates.run_near_duplicates(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (7, 0, 7, True), (3, 1, 3, True)], key=str
    )


def test_one_document_of_each_component_stays(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*rows, rows[3], rows[3]]], "doc_id long, text string, row_key string")
    kept = near_duplicates.remove_near_duplicates(docs)
    want = {i for i, (_, component) in brute_force(rows, 5).items() if i == component}
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.find_near_duplicates(docs).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    common, a, b = (rng.integers(1, 1 << 48, n).astype(np.uint64) for n in (600, 200, 200))
    sets = [np.concatenate([common, a]), np.concatenate([common, b])]
    both = near_duplicates.signatures(np.concatenate(sets), np.array([800, 800]))
    assert abs((both[0] == both[1]).mean() - 0.6) < 0.12


def test_sketches_bound_the_unshared_shingles_from_below():
    rng = np.random.default_rng(4)
    for shared, left, right in [(0, 1, 0), (170, 20, 18), (900, 150, 120), (5000, 3000, 10)]:
        common, a, b = (rng.integers(1, 1 << 48, n).astype(np.uint64) for n in (shared, left, right))
        counts = np.array([shared + left, 0, shared + right])
        x, empty, y = near_duplicates.odd_sketches(np.concatenate([common, a, common, b]), counts)
        bound = int(np.bitwise_count(x ^ y).sum())
        assert bound <= left + right and not empty.any()
        if left + right < 300:
            assert bound >= 0.85 * (left + right)


def test_a_pair_is_compared_in_the_first_band_whose_key_it_shares(spark):
    rng = np.random.default_rng(5)
    common = rng.integers(1, 1 << 48, 900).astype(np.uint64)
    counts = np.array([900, 900])
    signature = near_duplicates.signatures(np.concatenate([common, common]), counts)
    # Made up: the second set's first band differs, though not in the lowest 8 bits that the short signature keeps.
    signature[1, : near_duplicates.BAND_ROWS] += np.uint64(256)
    keys, short = near_duplicates.band_keys(signature).view(np.int64), (signature & np.uint64(255)).astype(np.uint8)
    sketch = near_duplicates.odd_sketches(np.concatenate([common, common]), counts)
    nodes = [b"a", b"b"]
    rows = [
        (keys[i, p].item(), keys[i].tolist(), p, nodes[i], nodes[i], bytearray(short[i].tobytes()), bytearray(sketch[i].tobytes()), 900, 2)
        for i in range(2)
        for p in range(1, near_duplicates.BANDS)
    ]
    schema = "band long, bands array<long>, position int, node binary, root binary, signature binary, sketch binary, size long, members long"
    found = near_duplicates._compared(spark.createDataFrame(rows, schema), 0.8).collect()
    assert [(bytes(r.a), bytes(r.b)) for r in found] == [(b"b", b"a")]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert all(roots[i] == 0 for i in range(1, 41)) and all(roots[i] == 100 for i in range(101, 160))


def test_words_match_a_regular_expression():
    rng = random.Random(2)
    texts = ["".join(rng.choice("aZ9é \n\t.,\x85\xa0") for _ in range(rng.randint(0, 30))) for _ in range(200)]
    found = arrays.words(*arrays.utf8(arrays.pa.array(texts)), arrays.ALPHANUMERIC)
    got = [found.data[a:b].tobytes().decode() for a, b in zip(found.start, found.end, strict=True)]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in texts]
    want = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t) for t in lower]
    assert got == [w for ws in want for w in ws] and found.counts.tolist() == list(map(len, want))
