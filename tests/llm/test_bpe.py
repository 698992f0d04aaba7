from __future__ import annotations

import hashlib
import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from marketlens.llm import bpe


@pytest.fixture(scope="module")
def reference() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def model() -> bpe.Vocabulary:
    return bpe.Vocabulary(bpe.load_vocabulary())


def ids_of(model: bpe.Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = model.encode(texts)
    return [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


# Made-up texts with the cases that split rules and merges treat specially.
ODD = [
    "", " ", "  \n\t a", "I'll we've DON'T 's", "a  b   c ", "naïve çà 中文字 🙂🙃 مرحبا", "12345 6.7 ²³", "\x1c\x1d a\x85b c",
    "x" * 5000, "=" * 700 + " " * 300 + "end", "abab" * 400, "one<|endoftext|>two  <|endoftext|>", "<|endoftext|>", "\x00\x01",
    "thhewhble " * 50,
]


def test_ids_equal_the_tokenizers_library(model, reference):
    expected = [e.ids for e in reference.encode_batch(ODD, add_special_tokens=False)]
    assert ids_of(model, ODD) == expected


def test_every_character_splits_alike(model, reference):
    points = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["a".join(points[i : i + 500]) + " ".join(points[i : i + 500]) for i in range(0, 0x3100, 500)]
    assert ids_of(model, texts) == [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]


def test_random_texts_round_trip(model, reference):
    random.seed(5)
    texts = ["".join(random.choice("abcdeé ñ\n.,0' T|") for _ in range(random.randint(0, 200))) for _ in range(300)]
    ids, offsets = model.encode(texts)
    assert ids_of(model, texts) == [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    assert model.decode(ids, offsets) == texts


def test_heap_and_array_merges_agree(model):
    words = [" thandestion", "aaaaaaaaaaaaaaaa", "ciónrauedo", "x"]
    tokens, sizes = model.encode_words(words)
    singly = [i for w in words for i in model.merge_long(bpe.np.frombuffer(w.encode(), "u1"))]
    assert tokens.tolist() == singly and sizes.sum() == len(singly)


def test_query_digests(spark, tmp_path, reference):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None])] + [(0, "", "repeated row")]
    spark.createDataFrame(rows, "doc_id long, text string, decoded string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.run_bpe_round_trip(spark, str(tmp_path)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = set()
    for i, text, _ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        want.add((i, len(ids), sha(",".join(map(str, ids))), sha(reference.decode(ids, skip_special_tokens=False))))
    assert got == want


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert bpe.run_bpe_round_trip(spark, str(tmp_path)).count() == 0
