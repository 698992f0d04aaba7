from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import bpe, token_alignment
from marketlens.llm.token_alignment import Rows


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


# Made-up texts, some of which a tokenizer changes or cuts in unusual places.
TEXTS = [
    "", " ", "one", " two  spaces ", "a\nb \n c", "naïve 中文字 🙂🙃 مرحبا", "x" * 3000, "tab\there\r\nline", "<s>one</s> <|endoftext|> <unk>", "▁held",
    "12345 6.7 ²³", "the the the", "I'll we've DON'T", "a b c", "ﬁne Å é", "<0x41> ▁", "one two", None, "\x00\x01 a",
]


def plain_alignment(texts):
    """Counts, groups and linked pairs by a plain loop over bytes."""
    a = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder(), "piece_bpe_32k.model"))
    to_byte = {c: i for i, c in enumerate(bpe.byte_alphabet())}
    out = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        tokens_a = [(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        tokens_b = [(i, token_alignment._piece_bytes(b.id_to_piece(i))) for i in b.encode(text)] if text else []
        if any(b"".join(t for _, t in side) != whole for side in (tokens_a, tokens_b)):
            tokens_a = tokens_b = []
        owner_a, owner_b = ([k for k, (_, t) in enumerate(side) for _ in t] for side in (tokens_a, tokens_b))
        links = sorted(set(zip(owner_a, owner_b)))
        groups, start, seen = [], 0, []
        for end in range(1, len(owner_a) + 1):
            if end == len(owner_a) or (owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]):
                groups.append([list(dict.fromkeys(owner[start:end])) for owner in (owner_a, owner_b)])
                start = end
        text = ";".join("|".join(",".join(str(side[k][0]) for k in g) for g, side in zip(pair, (tokens_a, tokens_b))) for pair in groups)
        seen = [(tokens_a[i][0], tokens_b[j][0]) for i, j in links]
        out.append((len(tokens_a), len(tokens_b), len(groups), sum(len(x) * len(y) for x, y in groups), seen, text))
    return out


def test_query_equals_a_plain_loop(spark, tmp_path):
    random.seed(6)
    texts = TEXTS + ["".join(random.choices(["a", "bc", "é", " ", "\n", ".", "ung", "🙂", "the", "'s"], k=random.randint(1, 60))) for _ in range(80)]
    rows = [(i % 97, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id int, text string, links string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = plain_alignment(texts)
    count = Counter(pair for *_, seen, _ in found for pair in set(seen))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    want = []
    for (i, _, _), (n_a, n_b, n_groups, n_shared, seen, groups) in zip(rows, found, strict=True):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        want.append((i, n_a, n_b, n_groups, len(seen), sum(count[p] == highest[p[0]] for p in seen), sum(count[p] for p in seen), digest, n_shared))
    assert sorted(tuple(r) for r in token_alignment.run_token_alignment(spark, str(tmp_path)).collect()) == sorted(want)
    joined = token_alignment.align_tokenizers(spark.read.parquet(f"{tmp_path}/documents.parquet"), sent_pairs=0)
    assert sorted((r.id, r.n_best, r.count_sum) for r in joined.collect()) == sorted((w[0], w[5], w[6]) for w in want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(docs).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_products_of_sparse_matrices(seed):
    random = np.random.default_rng(seed)
    left, right = ((random.random(s) < 0.3) * random.integers(1, 5, s) for s in ((7, 9), (9, 6)))
    sparse = lambda m: Rows(np.concatenate([[0], np.cumsum((m > 0).sum(axis=1))]), np.nonzero(m)[1], m[m > 0], m.shape[1])

    def dense(m):
        out = np.zeros((len(m.starts) - 1, m.width), int)
        out[np.repeat(np.arange(len(out)), np.diff(m.starts)), m.columns] = m.values
        return out

    assert (dense(sparse(left).times(sparse(right))) == left @ right).all()
    assert (dense(sparse(left).transposed()) == left.T).all()
    assert (sparse(left).products(sparse(right)) == ((left > 0).astype(int) @ (right > 0)).sum(axis=1)).all()


def test_links_within_groups():
    with open(os.path.join(folder(), "piece_bpe_32k.model"), "rb") as f:
        found, same = token_alignment.Tokenizers(bpe.load_vocabulary(), f.read()).align(["unbelievable", "naïveté"])
    links = found.shared_groups()
    assert same.all() and (np.diff(links.starts) == found.shared_group_counts()).all()
    overlaps = found.overlaps()
    pairs = lambda m: set(zip(np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts)).tolist(), m.columns.tolist()))
    assert pairs(overlaps) <= pairs(links) and overlaps.values.sum() == len(" unbelievable naïveté".encode())
