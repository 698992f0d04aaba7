"""Prepares a corpus for language-model training: five stages from raw documents to token ids.

Each stage takes and returns a table of documents; between stages the table is
written as Parquet to the session's shared folder, so a lost executor or a
restarted stage never repeats earlier ones.

Defined results: the first stage drops null texts and texts without letters; of repeated rows one stays;
an empty table stays empty; the documents' own columns keep their values, except that token ids replace a
column of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, decontaminate, language, near_duplicates, personal_data, storage

#: Lowest posterior of the predicted language with which a document stays.
LANGUAGE_SCORE = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language stays unclear."""
    found = language.identify(docs.withColumnsRenamed({"score": "__score", "lang_pred": "__lang_pred"}), language.fit(docs))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LANGUAGE_SCORE))
    return kept.drop("lang_pred", "score").withColumnsRenamed({"__score": "score", "__lang_pred": "lang_pred"})


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of the smallest id of each group with similar five-word shingles."""
    return near_duplicates.remove_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of the benchmark out of the texts."""
    own = {c: f"__{c}" for c in (decontaminate.N_WORDS, decontaminate.HITS, decontaminate.ITEMS)}
    found = decontaminate.find_contamination(docs.withColumnsRenamed(own), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontaminate.remove_contamination(found).withColumnsRenamed({new: old for old, new in own.items()})


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data with the name of its kind."""
    return personal_data.mask_personal_data(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids; the text is what they decode to."""
    encoded = bpe.encode(docs).withColumn("__ids", F.col("token_ids"))
    decoded = bpe.decode(encoded, ids_col="__ids", out_col="__text")
    return decoded.withColumn("text", F.col("__text")).drop("__text")


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data masking", mask_personal_data),
    ("tokenisation", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
