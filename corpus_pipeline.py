"""Corpus pipeline: raw documents in, mixed and tokenised training documents out.

Each stage reads all that the one before it kept. Between stages the documents are written as Parquet to
the shared checkpoint storage, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.llm.bpe import encode_texts
from leakless.llm.common import read_table, stored, words
from leakless.llm.language import UNDETERMINED, identify_languages
from leakless.llm.mixing import mix_sources
from leakless.llm.pii import fit_span_model, redact_personal_data
from leakless.llm.simhash import drop_near_duplicates


def carried(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns, and whole rows as ``row``, so that no other column meets the names that a stage uses."""
    return docs.select(F.struct("*").alias("row"), *needed)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (null, or no letter in the text) and set ``lang`` to the one identified."""
    known = identify_languages(carried(docs, "doc_id", "text", "lang")).where(F.col("language.lang_pred") != UNDETERMINED)
    return known.select(*[F.col("language.lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and correct ``n_chars``; no document is dropped."""
    clean = redact_personal_data(docs, fit_span_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of its source asks for, from not at all to three times."""
    sized = carried(docs, "doc_id", "source", "text").withColumn("size", F.size(words(F.col("text"))).cast("long")).drop("text")
    return mix_sources(sized).select("row", F.explode(F.expr("array_repeat(0, copies)"))).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, with its id, language and source."""
    return encode_texts(docs).select("doc_id", "lang", "source", "tokens.n_tokens", "tokens.ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_source),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
