"""Text functions with the byte-oriented semantics the review marts rely on."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Lower-case only the 26 ASCII capitals; 'NÃO' becomes 'nÃo'."""
    return F.translate(c, _UPPER, _LOWER)


def utf8_length(c: Column) -> Column:
    """Length in UTF-8 bytes ('não' is 4), as a long; NULL stays NULL."""
    return F.octet_length(c).cast("long")


def contains_any(c: Column, terms: Iterable[str]) -> Column:
    """True when any literal term is a plain substring of ``c``.

    Terms are literals, never patterns: '100%' matches only a percent sign.
    A NULL input gives NULL, which a ``when`` chain treats as no match.
    """
    terms = list(terms)
    if not terms:
        return F.lit(False)
    out = c.contains(F.lit(terms[0]))
    for t in terms[1:]:
        out = out | c.contains(F.lit(t))
    return out


def normalise_spaces(c: Column) -> Column:
    """Trim white space at both ends and collapse inner white-space runs to one space."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "), F.lit(" "))


def canonical_text(c: Column) -> Column:
    """Case-, accent- and spacing-insensitive form of a name.

    Unicode NFD decomposition with combining marks removed, full Unicode lower
    case, ends trimmed and inner white space collapsed. Idempotent. The
    decomposition runs in an Arrow-batched pandas UDF (Spark has no built-in
    Unicode normaliser); callers apply it to distinct values only.
    """
    return normalise_spaces(_fold_accents_and_case(c))


@F.pandas_udf(T.StringType())
def _fold_accents_and_case(values: pd.Series) -> pd.Series:
    # Lower-case first: full case mapping can itself emit combining marks
    # ('İ' lowers to 'i' plus a dot above), which the strip then removes.
    def strip(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFD", v.lower())
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    return values.map(strip)
