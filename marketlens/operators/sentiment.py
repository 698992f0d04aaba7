"""Keyword sentiment and root-cause labelling of review messages.

The classifier is an ordered rule list evaluated as one ``CASE`` chain on the
JVM. A rule fires when the message contains any of its terms as a plain
substring. The sentiment comes from the NEG and POS lists, falling back to the
star score; the topic comes from the complaint lists (for Negative reviews) or
the praise lists (for Positive ones). Only the message is searched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import ascii_lower, contains_any, utf8_length

# Default Portuguese lexicons, each list in its evaluation order.
NEGATIVE_TERMS = (
    "atraso", "demorou", "não recebi", "nao recebi", "não veio", "nao veio", "faltando", "faltou",
    "incompleto", "quantidade", "ruim", "pessimo", "quebrado", "estragado", "defeito", "falta", "errado",
)
POSITIVE_TERMS = (
    "excelente", "otimo", "perfeito", "lindo", "adorou", "parabens", "recomendo", "rápido", "bom", "100%",
)
# Complaint root causes, tried in this order for Negative reviews.
COMPLAINT_RULES = (
    ("Warehouse (Missing Items / Quantity Shortage)", (
        "não recebi", "nao recebi", "não veio", "nao veio", "faltando", "faltou", "incompleto", "quantidade",
        "apenas um", "somente um", "menos do que", "menos que", "produto a menos",
    )),
    ("Logistics (Delay)", ("atraso", "demorou", "prazo", "entreg")),
    ("Product Quality (Defect)", ("quebrado", "estragado", "defeito", "danificado", "pessima qualidade")),
    ("Warehouse (Wrong Delivery)", ("errado", "trocado", "falta", "incompleto")),
)
# Praise topics, tried in this order for Positive reviews.
PRAISE_RULES = (
    ("Praise: Fast Delivery", ("rápido", "antes do prazo", "velocidade", "vapt")),
    ("Praise: Product Quality", ("excelente", "otimo", "perfeito", "lindo", "maravilhoso", "qualidade")),
)
OTHER_COMPLAINT = "Other Complaints (Rating-based)"
GENERAL_PRAISE = "General Appreciation"
NEUTRAL_TOPIC = "Neutral / No Comment"

# Short list names used when reporting per-term hits.


@dataclass(frozen=True)
class Lexicon:
    negative: tuple[str, ...] = NEGATIVE_TERMS
    positive: tuple[str, ...] = POSITIVE_TERMS
    complaints: tuple[tuple[str, tuple[str, ...]], ...] = COMPLAINT_RULES
    praise: tuple[tuple[str, tuple[str, ...]], ...] = PRAISE_RULES

    def named_lists(self) -> list[tuple[str, tuple[str, ...]]]:
        """(list_name, terms) for every list, in the order NEG, POS, N1.., G1.."""
        out = [("NEG", self.negative), ("POS", self.positive)]
        out += [(f"N{i + 1}", terms) for i, (_, terms) in enumerate(self.complaints)]
        out += [(f"G{i + 1}", terms) for i, (_, terms) in enumerate(self.praise)]
        return out


DEFAULT_LEXICON = Lexicon()


def folded_message(message: Column, fold: str = "ascii") -> Column:
    """The text the lexicon is matched against.

    ``fold='ascii'`` lowers only A-Z ('NÃO' becomes 'nÃo'); ``fold='unicode'``
    applies full Unicode lower-casing. Accents are never removed.
    """
    if fold == "ascii":
        return ascii_lower(message)
    if fold == "unicode":
        return F.lower(message)
    raise ValueError(f"fold must be 'ascii' or 'unicode', not {fold!r}")


def sentiment_of(folded: Column, score: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    return (
        F.when(contains_any(folded, lexicon.negative), F.lit("Negative"))
        .when(contains_any(folded, lexicon.positive), F.lit("Positive"))
        .when(score <= 2, F.lit("Negative"))
        .when(score >= 4, F.lit("Positive"))
        .otherwise(F.lit("Neutral"))
    )


def topic_of(folded: Column, sentiment: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    complaint = None
    for label, terms in lexicon.complaints:
        cond = contains_any(folded, terms)
        complaint = F.when(cond, F.lit(label)) if complaint is None else complaint.when(cond, F.lit(label))
    complaint = complaint.otherwise(F.lit(OTHER_COMPLAINT))
    praise = None
    for label, terms in lexicon.praise:
        cond = contains_any(folded, terms)
        praise = F.when(cond, F.lit(label)) if praise is None else praise.when(cond, F.lit(label))
    praise = praise.otherwise(F.lit(GENERAL_PRAISE))
    return (
        F.when(sentiment == "Negative", complaint)
        .when(sentiment == "Positive", praise)
        .otherwise(F.lit(NEUTRAL_TOPIC))
    )


def label_reviews(
    reviews: DataFrame,
    message_col: str = "review_comment_message",
    score_col: str = "review_score",
    fold: str = "ascii",
    lexicon: Lexicon = DEFAULT_LEXICON,
) -> DataFrame:
    """Add sentiment_category and customer_feedback_topic to every review row.

    A blank message (NULL after typing, or '') matches no term, so the score
    decides. Row-preserving and shuffle-free.
    """
    msg = F.nullif(F.col(message_col), F.lit(""))
    return (
        reviews.withColumn("_folded", folded_message(msg, fold))
        .withColumn("sentiment_category", sentiment_of(F.col("_folded"), F.col(score_col), lexicon))
        .withColumn("customer_feedback_topic", topic_of(F.col("_folded"), F.col("sentiment_category"), lexicon))
        .drop("_folded")
    )


def message_length(message: Column, fold: str = "ascii") -> Column:
    """Message length: UTF-8 bytes by default, Unicode code points with ``fold='unicode'``."""
    if fold == "unicode":
        return F.char_length(message).cast("long")
    return utf8_length(message)
