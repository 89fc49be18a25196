"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one column per language, broadcast to the
tasks; the rows of the n-grams of many documents are summed by document in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.llm.common import read_table

#: Predicted for texts without a letter.
UNDETERMINED = "und"
BITS = 16
SIZES = (1, 2, 3, 4)
#: About so many documents per language are read to fit the model.
SAMPLE_PER_LANGUAGE = 4000
SMOOTHING = 0.2
#: N-grams scored at once, which bounds the memory taken by one very long text.
BLOCK = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def hashed_ngrams(text: str | None) -> np.ndarray:
    """Hash buckets of the 1- to 4-grams of a lower-cased text, where any run of non-letters is one blank.

    Empty for a null text and for a text without letters.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    codes, letter = np.r_[32, np.where(letter, codes, 32), 32].astype(np.uint64), np.r_[False, letter, False]
    codes = codes[letter | np.r_[True, letter[:-1]]]
    found, rolling = [], np.zeros(len(codes), np.uint64)
    for n in range(1, max(SIZES) + 1):
        rolling = (rolling[: len(codes) - n + 1] * np.uint64(0x100000001B3)) ^ codes[n - 1:]
        if n in SIZES:
            found.append((rolling * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
        rolling = rolling[: len(codes) - n]
    return np.concatenate(found).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_prob: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        """Language and its posterior probability for each text; ``und`` and 0 where a text has no letter.

        The n-grams of many texts are looked up together and added up by text; a long text takes several rounds.
        """
        totals, waiting, size = [], [], 0

        def add_up() -> None:
            owner, grams = np.concatenate([np.full(len(g), i) for i, g in waiting]), np.concatenate([g for _, g in waiting])
            firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            for i, total in zip(owner[firsts].tolist(), np.add.reduceat(self.log_prob[grams], firsts, axis=0, dtype=np.float64), strict=True):
                totals[i] = total if totals[i] is None else totals[i] + total
            waiting.clear()

        for i, text in enumerate(texts):
            totals.append(None)
            grams = hashed_ngrams(text) if self.languages else ()
            for at in range(0, len(grams), BLOCK):
                waiting.append((i, grams[at:at + BLOCK]))
                size += len(waiting[-1][1])
                if size >= BLOCK:
                    add_up()
                    size = 0
        if waiting:
            add_up()
        found = [(UNDETERMINED, 0.0)] * len(totals)
        for i, total in enumerate(totals):
            if total is not None:
                odds = np.exp(total - total.max())
                found[i] = self.languages[int(odds.argmax())], float(odds.max() / odds.sum())
        return [lang for lang, _ in found], [score for _, score in found]


def _count_ngrams(batches):
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
            counts[lang] += np.bincount(hashed_ngrams(text), minlength=1 << BITS)
    for lang, row in counts.items():
        at = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(row[at])],
                                         ["lang", "bucket", "n"])


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, chosen by a hash of the key and its text length.

    Rows with a null text or language are not used. Only n-gram totals reach the Spark driver:
    2^16 buckets for each language, whatever the size of the table.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                           F.col(key_col).alias("key")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))]),
                         F.col("lang"))
    draw = F.pmod(F.xxhash64(F.lit("fit"), "key"), F.lit(1 << 20)) / (1 << 20)
    totals = (rows.where(draw < share).select("lang", "text")
              .mapInArrow(_count_ngrams, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    languages = tuple(sorted(set(totals["lang"])))
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.full((1 << BITS, len(languages)), SMOOTHING)
    counts[totals["bucket"], [place[x] for x in totals["lang"]]] += totals["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function of a text giving ``struct<lang_pred, score>`` under a broadcast model, one Arrow batch at a time."""
    sent = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            languages, scores = sent.value.predict(text.as_py() for text in batch)
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()  # so that no filter runs it twice


def identify_languages(docs: DataFrame, training: Column | None = None) -> DataFrame:
    """Every column of ``docs`` plus ``language`` (struct of ``lang_pred`` and ``score``), replaced if present.

    ``training`` selects the rows whose ``lang`` may be learned from; by default all of them.
    An empty table gives an empty result; without labelled rows every prediction is ``und``.
    """
    model = fit_language_model(docs if training is None else docs.where(training))
    return docs.withColumn("language", language_of(docs.sparkSession, model)(F.col("text")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    A document is held out when the CRC-32 of its id leaves remainder 2 modulo 4.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = identify_languages(docs, ~F.coalesce(held_out, F.lit(False)))
    return known.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "language.lang_pred", "language.score")
