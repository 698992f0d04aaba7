from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm import decontaminate, language

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    """Words, hit words and items of a text by comparing every window in plain Python."""
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if n and tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                ids |= {str(item_id)} if item_id is not None else set()
    return len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def overlap(spark) -> tuple:
    """Invented benchmark items and documents that quote them, with odd rows."""
    rng = random.Random(9)
    word = lambda: rng.choice(["é", "ab", "c1", "d", "ef", "gh", "i", "jk"])
    long_items = [" ".join(word() for _ in range(rng.randint(10, 25))) for _ in range(12)]
    items = [*enumerate(long_items), (12, "Zz, yy!"), (13, ""), (14, None), (None, "no id " * 6), (3, long_items[3]), (3, "another text " * 7), (100, "xyzzy")]
    texts = [None, "", "?!", "zz YY", "xyzzy" * 2, "XYZZY", "no id " * 12, "another text " * 9]
    for _ in range(60):
        quoted = rng.choice(long_items).split(" ")
        a = rng.randint(0, len(quoted) // 2)
        texts.append(" ".join([*(word() for _ in range(rng.randint(0, 20))), "-".join(quoted[a:]), *(word() for _ in range(5))]))
    return items, texts


@pytest.mark.parametrize("per_pass", [500_000, 40])
def test_hits_equal_brute_force(spark, overlap, per_pass):
    items, texts = overlap
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), windows_per_pass=per_pass)
    for r in found.collect():
        n_hit = sum(b - a for a, b in zip(r.hit_words[::2], r.hit_words[1::2], strict=True))
        want = brute_force(texts[r.doc_id], items)
        assert (r.n_words, n_hit, len(r.hit_items)) == want[:3], texts[r.doc_id]


def test_query_and_removal(spark, overlap, tmp_path):
    items, texts = overlap
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for r in decontaminate.run_decontamination(spark, str(tmp_path)).collect():
        assert tuple(r)[1:] == brute_force(texts[r.doc_id], items)
    cleaned = decontaminate.remove_contamination(decontaminate.find_contamination(docs, benchmark))
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        total, hit, *_ = brute_force(texts[r.doc_id], items)
        assert len(words(r.text)) == total - hit
        assert hit or r.text == texts[r.doc_id]


def test_languages_are_told_apart(spark):
    """Invented languages with word parts of their own; a third of the texts is held out."""
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "er", "ou"], "bb": ["ção", "la", "os", "mi"], "cc": ["sch", "ung", "ei", "ver"]}
    rows = [(i, lang, " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 4))) for _ in range(30))) for i in range(300) for lang in [rng.choice(list(parts))]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit(docs.where("doc_id % 3 > 0"))
    found = language.identify(docs.withColumn("score", F.lit("own column")), model).collect()
    assert all(r.lang == r.lang_pred and 0.9 < r.score <= 1 for r in found) and len(found) == 300
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 ¿? 🙂"), (4, "É"), (5, "z" * 5000)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in language.identify(odd, model).collect()} == {1: True, 2: True, 3: True, 4: False, 5: False}


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    assert [r.lang_pred for r in language.identify(docs, language.fit(docs)).collect()] == ["und"]
    assert language.identify(docs.limit(0), language.fit(docs.limit(0))).count() == 0


def test_segmentations_are_summed():
    pieces = language.Pieces([b" ", b"a", b"b", b" a", b"ab"])
    keys = {k: i for i, k in enumerate(pieces.keys.tolist())}
    chance = language.np.zeros((5, 1))
    for piece, p in ((b" ", 0.1), (b"a", 0.2), (b"b", 0.3), (b" a", 0.25), (b"ab", 0.15)):
        data = language.np.frombuffer(piece, "u1")
        chance[keys[int(language.arrays.hash_ranges(data, language.np.array([0]), language.np.array([len(data)]))[0])]] = p
    data = language.np.frombuffer(b"ab", "u1")
    got = language.np.exp(language.word_scores(pieces, chance, data, language.np.array([0]), language.np.array([2])))[0, 0]
    assert abs(got - (0.1 * 0.2 * 0.3 + 0.25 * 0.3 + 0.1 * 0.15)) < 1e-12


def test_scripts_without_spaces_are_learned(spark):
    # Made-up runs of Thai and Chinese characters, each longer than a word is scored in one go.
    rng = random.Random(4)
    letters = {"th": "กขคงจชซดตถทนบปผพฟมยรลวสหอ", "zh": "的一是在不了有和人这中大为上个国我以要他"}
    rows = [(i, "".join(rng.choice(letters[lang]) for _ in range(60)), lang) for i, lang in enumerate(["th", "zh"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 30"))
    assert model.languages == ["th", "zh"]
    assert all(r.lang_pred == r.lang for r in language.identify(docs.where("doc_id >= 30"), model).collect())
