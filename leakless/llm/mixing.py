"""Mixing sources to target weights by fitting document lengths to a word budget.

Documents are counted by exact length for each source. A proportional share of every length fills
most of the budget; bounded-knapsack dynamic programming over the lengths left fits the rest
exactly where it can. Seeded hashes then choose which documents of a length are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakless.llm.common import read_table, stored, words
from leakless.session import checkpoint_root

#: No document is taken more often than this.
MOST_COPIES = 3
#: Words left to dynamic programming after the proportional share, at first.
LAST_WORDS = 4096
#: Groups into which documents of one source and length are ranked separately.
SPREAD = 64


def source_targets(sizes: dict, total: float | None = None, most: float = MOST_COPIES) -> dict:
    """Words wanted of each source: weights 1, 2, 3, repeating over the sources in code point order (null last).

    They share ``total`` (default: all words). No target exceeds ``most`` times its source's size; what
    is over goes to the others by weight, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    left = float(sum(sizes.values()) if total is None else total)
    targets, free = {}, [n for n in names if sizes[n] > 0]
    targets = {n: 0.0 for n in names}
    while free:
        unit = left / sum(weight[n] for n in free)
        full = [n for n in free if weight[n] * unit > most * sizes[n]]
        if not full:
            return targets | {n: weight[n] * unit for n in free}
        for n in full:
            targets[n] = float(most * sizes[n])
            left -= targets[n]
        free = [n for n in free if n not in full]
    return targets


def _reach(lengths: list[int], counts: list[int], budget: int) -> dict[int, int]:
    """How many of each length give the largest sum up to ``budget`` (bounded knapsack over a bit set of sums)."""
    within, sums, steps = (1 << (budget + 1)) - 1, 1, []
    for length, count in zip(lengths, counts, strict=True):
        left, lot = min(count, budget // length), 1
        while left > 0 and not sums >> budget & 1:
            lot = min(lot, left)
            steps.append((length, lot, sums))
            sums |= sums << (length * lot) & within
            left, lot = left - lot, lot * 2
    at, taken = sums.bit_length() - 1, {}
    for length, lot, before in reversed(steps):
        if not before >> at & 1:
            at -= length * lot
            taken[length] = taken.get(length, 0) + lot
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come to ``budget`` or as near below as they can.

    If the last words can't be met exactly, documents already taken are freed again and a larger part of the budget
    is fitted, up to the whole of it.
    """
    if budget >= int((lengths * counts).sum()):
        return counts.copy()
    step = int(np.gcd.reduce(lengths))
    best, window = np.zeros_like(counts), LAST_WORDS
    while True:
        taken = _fit_last(lengths, counts, budget, window)
        best = max(best, taken, key=lambda t: int((lengths * t).sum()))
        if window >= budget or int((lengths * best).sum()) == budget // step * step:
            return best
        window *= 4


def _fit_last(lengths: np.ndarray, counts: np.ndarray, budget: int, window: int) -> np.ndarray:
    """A proportional share of every length, then the best fit of about the last ``window`` words."""
    share = max(0, budget - int(lengths.max()) - window) / int((lengths * counts).sum())
    edges = np.floor(np.cumsum(counts) * share).astype(np.int64)  # rounded along the lengths: off by one length at most
    taken = np.minimum(np.diff(np.r_[0, edges]), counts)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        more = min(int(counts[i] - taken[i]), max(0, left - window) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    fits = np.flatnonzero((counts > taken) & (lengths <= left))
    last = _reach(lengths[fits].tolist(), (counts - taken)[fits].tolist(), left)
    taken[fits] += np.array([last.get(n, 0) for n in lengths[fits].tolist()], np.int64)
    return taken


def _fit_source(lot: pd.DataFrame) -> pd.DataFrame:
    lot = lot.sort_values("size")
    taken = fit_lengths(lot["size"].to_numpy(), lot["n"].to_numpy(), int(lot["budget"].iloc[0]))
    return pd.DataFrame({"place": lot["place"], "size": lot["size"], "wanted": taken})


def mix_sources(docs: DataFrame, size_col: str = "size", source_col: str = "source", key_col: str = "doc_id", seed: int = 42,
                most: int = MOST_COPIES) -> DataFrame:
    """Every row of ``docs`` plus ``source_size``, ``target`` (words wanted of its source) and ``copies`` (0 to ``most``).

    A source wanted more than whole is taken whole as often as it fits, and in part once more. The choice
    depends on the keys, sizes and ``seed`` only. Rows without words count as taken with every whole
    pass. A null source is a source of its own. Columns of the same names are replaced. The Spark
    driver holds one total for each source; lengths are fitted in one task for each source, which
    gets one row for each distinct length.
    """
    spark = docs.sparkSession
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("source_size", "target", "copies")]
    # The given columns travel in ``row``, so their names can't clash with those used here.
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source_col).alias("source"), F.col(size_col).cast("long").alias("size"), F.col(key_col).alias("key"),
                       F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(SPREAD)).alias("spread"))
    checkpoint_root(spark)
    slim = rows.groupBy("source", "size", "spread").agg(F.count("*").alias("n")).checkpoint()
    sizes = {r["source"]: r["words"] for r in slim.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    targets = source_targets(sizes, most=most)
    plan = []
    for place, (source, target) in enumerate(targets.items()):
        whole = min(most, int(target // sizes[source])) if sizes[source] else 0
        plan.append((place, source, sizes[source], target, whole, round(target - whole * sizes[source])))
    sources = spark.createDataFrame(plan, f"place int, source {docs.schema[source_col].dataType.simpleString()}, source_size long, "
                                          "target double, whole int, budget long")
    lengths = slim.join(sources, slim["source"].eqNullSafe(sources["source"])).select("place", "size", "spread", "n", "budget")
    lengths = lengths.where("size > 0 and budget > 0")
    wanted = (lengths.groupBy("place", "size", "budget").agg(F.sum("n").alias("n"))
              .groupBy("place").applyInPandas(_fit_source, "place int, size long, wanted long"))
    before = F.sum("n").over(Window.partitionBy("place", "size").orderBy("spread").rowsBetween(Window.unboundedPreceding, -1))
    quota = (lengths.join(wanted, ["place", "size"]).withColumn("before", F.coalesce(before, F.lit(0)))
             .select("place", "size", "spread", F.expr("least(n, wanted - before)").alias("quota")).where("quota > 0"))

    placed = rows.join(sources.drop("budget").withColumnRenamed("source", "known"), F.col("source").eqNullSafe(F.col("known")))
    rank = F.row_number().over(Window.partitionBy("place", "size", "spread").orderBy(F.xxhash64(F.lit(seed + 1), "key"), "key"))
    extra = F.when(F.col("quota").isNotNull() & (rank <= F.col("quota")), 1).otherwise(0)
    return placed.join(quota, ["place", "size", "spread"], "left").select("row.*", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    mixed = mix_sources(stored(docs, "sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
