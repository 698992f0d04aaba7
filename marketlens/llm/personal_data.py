"""Finds and masks personal data with built-in column functions only.

Regular expressions propose spans: email and IP addresses, payment cards, phone
numbers, bank accounts (IBAN), social security numbers, dates of birth, passwords and
access keys. Checks confirm them: value ranges and digit counts, the Luhn sum for
cards and the remainder modulo 97 for bank accounts. Each span starts from its kind's
score, which rises if a word that usually stands near such data occurs shortly before
it. Only spans that reach ``MIN_SCORE`` count: a plain date is a date of birth only
beside a word that says so.

The patterns run in time linear in the text: a candidate starts only where a run
of its characters starts (or where the last match ended), and repeated groups never
give back what they took.

Defined results: null or empty text has no spans, and masking leaves it as it is;
spans of different kinds may overlap; failed candidates are dropped without another
try inside them; repeated documents are searched one by one. A column named like the
result is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.matches import totals_before

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2
MIN_SCORE = 0.5
SPAN_TYPE = "array<struct<start:long,order:int,kind:string,end:long,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return value.rlike(rf"\A{part}(?:\.{part}){{3}}\z")


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _iban(value: Column) -> Column:
    """The first four characters move to the end, letters count from 10 to 35, and the remainder must be 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    number = lambda c: F.conv(c, 36, 10).cast("int")
    step = lambda rest, c: (rest * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c))) == 1)


def _social_security(value: Column) -> Column:
    """Areas 000, 666 and from 900, group 00 and serial 0000 are never given out."""
    return ~value.rlike(r"\A(?:000|666|9)|-00-|-0000\z")


def _password(value: Column) -> Column:
    """What follows the last sign of assignment must mix letters with digits, as plain words there are mostly prose."""
    secret = F.regexp_extract(value, r"""[:=]\s*["']?([^:=\s"'][^\s"']*)\z""", 1)
    return (F.length(secret) >= 6) & secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    #: A text without a match of this cheap test has no candidate.
    gate: Callable[[Column], Column]
    valid: Callable[[Column], Column]
    score: float
    #: Beginnings of words that usually stand before such data.
    context: str


_HAS_DIGITS = lambda text: text.rlike("[0-9]")
_LOCAL = "A-Za-z0-9._%+-"
_ASSIGNED = r"""(?i)(?<![a-z])(?:password|passwd|pwd|secret|token|api[_-]?key)["']?\s?[:=]\s?["']?[^\s"']{6,256}"""
#: Keys that their beginning gives away, and the first line of a private key.
_KEYS = r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16,}+|gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+)|-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"
KINDS = (
    Kind("email", rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda t: t.contains("@"), lambda v: F.lit(True), 0.8, "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _HAS_DIGITS, _octets, 0.6, "ip|host|server|address|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _HAS_DIGITS, _card, 0.7, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda t: t.contains("+"), lambda v: F.length(_digits(v)).between(9, 15), 0.7, "phone|tel|call|fax|mobile|anruf|llam|appel"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _HAS_DIGITS, _iban, 0.8, "iban|account|bank|konto|cuenta|compte"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _HAS_DIGITS, _social_security, 0.4, "ssn|social|security"),
    Kind("birth", r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9/-])", _HAS_DIGITS, lambda v: F.lit(True), 0.4, "born|birth|dob|geb|nacid|naissance"),
    Kind("password", _ASSIGNED, lambda t: t.rlike("(?i)pass|pwd|secret|token|key"), _password, 0.6, "login|user|account|credential"),
    Kind("key", _KEYS, lambda t: t.rlike("AKIA|gh[pousr]_|xox[abprs]-|BEGIN"), lambda v: F.lit(True), 0.9, "key|token|secret"),
)


def _score(kind: Kind, gap: Column) -> Column:
    """Score of a match after the text ``gap``."""
    near = F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})")
    return F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)


def _counts(kind: Kind, value: Column, gap: Column) -> Column:
    """Whether a match passes its kind's check and reaches the score that counts."""
    return kind.valid(value) if kind.score >= MIN_SCORE else kind.valid(value) & (_score(kind, gap) >= MIN_SCORE)


def _lengths(found: str, gaps: str) -> Column:
    """Length of each match together with the text before it."""
    return F.transform(F.col(found), lambda v, i: F.length(v).cast("long") + F.length(F.get(F.col(gaps), i)))


def _spans(kind: Kind, order: int, text: str, found: str, gaps: str, starts: str) -> Column:
    """Confirmed spans of a kind, from its matches, the text between them and the total length before each."""

    def span(value: Column, i: Column) -> Column:
        gap = F.get(F.col(gaps), i)
        start = F.get(F.col(starts), i) + F.length(gap)
        return F.struct(
            start.cast("long").alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
            (start + F.length(value)).cast("long").alias("end"), _score(kind, gap).alias("score"), _counts(kind, value, gap).alias("valid"),
        )

    spans = F.filter(F.transform(F.col(found), span), lambda s: s["valid"])
    return F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "order", "kind", "end", "score")]))


def find_personal_data(docs: DataFrame, *, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """``docs`` with an array of spans (code points, end exclusive), by start and then kind."""
    text, none = F.col(text_col), F.array().cast("array<string>")
    out, names = docs.drop(out_col), []
    steps: list[dict[str, Column]] = [{}, {}, {}]
    for order, kind in enumerate(KINDS):
        found, gaps, starts, spans = (f"__{kind.name}_{x}" for x in ("found", "gaps", "starts", "spans"))
        gate = kind.gate(text)
        steps[0][found] = F.when(gate, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none)
        steps[1][gaps] = F.when(F.size(found) > 0, F.split(text, kind.pattern, -1)).otherwise(none)
        steps[2][starts] = F.when(F.size(found) > 0, totals_before(_lengths(found, gaps))).otherwise(F.array().cast("array<long>"))
        names += [found, gaps, starts]
        steps.append({spans: F.when(F.size(found) > 0, _spans(kind, order, text_col, found, gaps, starts)).otherwise(F.array().cast(SPAN_TYPE))})
    merged: dict[str, Column] = {}
    for step in steps[3:]:
        merged |= step
    for step in (*steps[:3], merged):
        out = out.withColumns(step)
    return out.withColumn(out_col, F.array_sort(F.concat(*merged))).drop(*names, *merged)


def _masker(kind: Kind, found: str) -> Callable[[Column, Column], Column]:
    """Joins the text before a match with the match, or with the kind's name if the match counts."""

    def put(gap: Column, i: Column) -> Column:
        # No match follows the last gap.
        match = F.get(F.col(found), i)
        return F.concat(gap, F.coalesce(F.when(match.isNotNull() & _counts(kind, match, gap), f"<{kind.name.upper()}>").otherwise(match), F.lit("")))

    return put


def mask_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with each span that counts replaced by its kind, such as ``<EMAIL>``; kinds go one after the other.

    Kinds that depend on the words before them go first, while these are still there.
    """
    order = ("birth", "ssn", "key", "password", "email", "iban", "card", "phone", "ip")
    for kind in sorted(KINDS, key=lambda k: order.index(k.name)):
        text, found, gaps = F.col(text_col), "__found", "__gaps"
        docs = docs.withColumn(found, F.when(kind.gate(text), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))))
        docs = docs.withColumn(gaps, F.when(F.size(found) > 0, F.split(text, kind.pattern, -1)))
        masked = F.array_join(F.transform(F.col(gaps), _masker(kind, found)), "")
        docs = docs.withColumn(text_col, F.when(F.size(found) > 0, masked).otherwise(text)).drop(found, gaps)
    return docs


def _written_out(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those of the four basic kinds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found, basic = find_personal_data(docs).drop("text"), ("email", "ip", "card", "phone")
    kinds = F.transform("personal_data", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in basic]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_written_out(F.filter("personal_data", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        _written_out(F.col("personal_data")).alias("spans"),
    )
