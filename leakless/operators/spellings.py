"""Names written in several ways, and one spelling for each."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leakless.functions.clean import col


def name_key(text: str) -> str:
    """What all spellings of a name share: letter case, Unicode form and the kind and amount of white space are evened out.

    Letters are compared one by one, so that ``ß`` stays apart from ``ss``. Accents and punctuation are kept.
    """
    even = (c.casefold() if len(c.casefold()) == 1 else c.lower() for c in unicodedata.normalize("NFD", text))
    return unicodedata.normalize("NFC", " ".join("".join(even).split()))


@F.pandas_udf(StringType())
def name_keys(texts: pd.Series) -> pd.Series:
    return texts.map(name_key, na_action="ignore")


def spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """``feature, spelling, n, canonical`` for every spelling of each name that has several in a column; nulls are no name.

    ``canonical`` is the spelling with most rows, then the smallest by code point. Rows are counted by spelling first, so
    a name on a third of all rows is a handful of rows from there on, and Python sees each spelling once.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), col(c).alias("spelling")) for c in columns])
    counts = df.select(F.explode(pairs).alias("kv")).select("kv.*").where("spelling is not null").groupBy("feature", "spelling").agg(F.count("*").alias("n"))
    name = Window.partitionBy("feature", "name")
    ranked = counts.withColumn("name", name_keys("spelling")).withColumn("canonical", F.first("spelling").over(name.orderBy(F.desc("n"), "spelling")))
    return ranked.withColumn("ways", F.count("*").over(name)).where("ways > 1").select("feature", "spelling", "n", "canonical")


def respelled(df: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the canonical spelling of every name; rows, other columns and the columns' order stay."""
    out = df
    for i, c in enumerate(columns):
        change = found.where((F.col("feature") == c) & (F.col("spelling") != F.col("canonical"))).select(
            F.col("spelling").alias(f"_from_{i}"), F.col("canonical").alias(f"_to_{i}"))
        out = out.join(change, col(c) == F.col(f"_from_{i}"), "left").withColumn(c, F.coalesce(F.col(f"_to_{i}"), col(c))).drop(f"_from_{i}", f"_to_{i}")
    return out
