from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from marketlens.llm import personal_data

# All addresses, cards, phone numbers and accounts here are made up for the test.
TEXTS = [
    None, "", "Mail to ann.lee+x@mail.example.org, or b@c.d_e@f.gh!", "IP 10.0.0.256 and 10.0.0.25, 1.2.3.4.5.6.7.8 001.02.3.4",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "é🙂 call +1 (389) 555-5010 now, +12 3", "IBAN GB82 WEST 1234 5698 7654 32; GB83 WEST 1234 5698 7654 32",
    "a@b", "@@ a@b.c@d.e", "+49 30 1234567 4111111111111111", "1 2 3 4 5 6 7 8 9 0 1 2 3", "x" * 200_000, "a@" + "b.c" * 20_000, "9" * 100_000,
    "7.7.7.7 " * 3000, "mail " + "q@r.st " * 700,
]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def basic_spans(text: str) -> str:
    """The four basic kinds by plain Python patterns."""
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
    ]
    found = [(m.start(), k, name, m.end()) for k, (name, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))


def test_basic_spans_equal_plain_patterns(spark, tmp_path):
    rng = random.Random(4)
    made = ["".join(rng.choice(["a", "@", ".", "1", "25", "+", "-", " ", "(", "_", "é", "4111111111111111"]) for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    rows = list(enumerate([t for t in TEXTS if t is None or len(t) < 50_000] + made))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in personal_data.run_personal_data(spark, str(tmp_path)).collect():
        want = basic_spans(rows[r.doc_id][1] or "")
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (rows[r.doc_id], r.spans, want)
        assert r.n_email == want.count("email")


def test_long_runs_finish_and_bank_accounts_need_their_checksum(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, personal_data int")
    spans = {r.doc_id: [(s.kind, s.score) for s in r.personal_data] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[6] == [("iban", 1.0)] and spans[0] == [] and spans[11] == [] and len(spans[14]) == 3000


def test_masking(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS[:8])], "doc_id long, text string")
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[0] is None and masked[1] == "" and masked[2] == "Mail to <EMAIL>, or <EMAIL><EMAIL>!"
    assert masked[4] == "card <CARD> or 4111-1111-1111-1112" and masked[5] == "é🙂 call <PHONE> now, +12 3"
    assert masked[6] == "IBAN <IBAN>; GB83 WEST 1234 5698 7654 32" and masked[7] == "a@b"
    assert docs.where(F.lit(False)).transform(personal_data.mask_personal_data).count() == 0


def test_context_and_checks_decide_which_spans_count(spark):
    # All numbers, passwords and keys here are made up for the test.
    key = "AKIA" + "EXAMPLE0" * 2
    cases = {
        "She was born on 1984-02-29 in Ulm": (["birth"], "She was born on <BIRTH> in Ulm"),
        "Geburtstag: 3.12.1990.": (["birth"], "Geburtstag: <BIRTH>."),
        "The shop opened on 1984-02-29": ([], None),
        "her SSN is 219-09-9999": (["ssn"], "her SSN is <SSN>"),
        "part 219-09-9999 is sold out": ([], None),
        "her SSN is 000-09-9999 or 219-00-9999": ([], None),
        'password = "hunter42x" and on': (["password"], '<PASSWORD>" and on'),
        "Password: required for all": ([], None),
        "api_key:abc12": ([], None),
        f"id {key}, {key[:-1]}": (["key"], f"id <KEY>, {key[:-1]}"),
        "-----BEGIN RSA PRIVATE KEY-----": (["key"], "<KEY>"),
        "-----BEGIN PUBLIC KEY-----": ([], None),
        "secret " * 20_000: ([], None),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(docs.union(docs.where("doc_id = 0"))).collect()}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    for i, (text, (kinds, without)) in enumerate(cases.items()):
        assert [s.kind for s in found[i]] == kinds, (text[:80], found[i])
        assert masked[i] == (without or text), text[:80]
        assert all(s.score >= personal_data.MIN_SCORE for s in found[i])
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
