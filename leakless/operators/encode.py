"""Fitted transforms: learn state on training rows, apply it to any split.

Each ``fit_*`` runs one aggregate over training rows and returns bounded state:
scalars, sorted level lists, or a lookup DataFrame.  Applying a lookup is a
left equi-join plus ``coalesce`` to the fallback, which Spark runs as a
broadcast hash join when the lookup is small and a sort-merge join otherwise
(with AQE splitting skewed keys).  Nothing here ever looks at held-out rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakless.functions.clean import col
from leakless.operators.quantiles import exact_medians
from leakless.operators.rank import ranked

# Level lists of dense indicators are collected to the driver; columns with more levels take ``sparse_indicators``.
MAX_ONEHOT_LEVELS = 50_000


def fit_medians(train: DataFrame, cols: list[str]) -> dict:
    """Exact training median per numeric column."""
    return exact_medians(train, cols)


def fit_modes(train: DataFrame, cols: list[str], markers: tuple[str, ...] = ("?",),
              default: str = "Unknown") -> dict:
    """Most frequent value per column ignoring nulls and markers; ties to the smallest value."""
    if not cols:
        return {}
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), col(c).cast("string").alias("level")) for c in cols])).alias("kv"))
    stacked = stacked.select("kv.feature", "kv.level").filter(F.col("level").isNotNull())
    if markers:
        stacked = stacked.filter(~F.col("level").isin(*markers))
    counts = stacked.groupBy("feature", "level").count()
    best = counts.groupBy("feature").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("level").alias("level"))).alias("best"))
    found = {r["feature"]: r["best"]["level"] for r in best.collect()}
    return {c: found.get(c, default) for c in cols}


def fit_levels(train: DataFrame, cols: list[str], max_levels: int = MAX_ONEHOT_LEVELS) -> dict:
    """Sorted (code-point order) distinct non-null training levels per column."""
    if not cols:
        return {}
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), col(c).cast("string").alias("level")) for c in cols])).alias("kv"))
    levels = stacked.select("kv.feature", "kv.level").filter(F.col("level").isNotNull()).distinct()
    sizes = {r[0]: r[1] for r in levels.groupBy("feature").count().collect()}
    too_many = {c: n for c, n in sizes.items() if n > max_levels}
    if too_many:
        raise ValueError(f"too many levels for dense indicators, use sparse_indicators: {too_many}")
    out = {c: [] for c in cols}
    for r in levels.collect():
        out[r["feature"]].append(r["level"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in out.items()}


def level_positions(train: DataFrame, cols: list[str], first: int = 0) -> DataFrame:
    """``feature, level, position``: a place from ``first`` on for every non-null training level, by column name, then level.

    The places come from counts of ranges of levels, so any number of levels works and none reaches the driver.
    """
    stacked = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), col(c).cast("string").alias("level")) for c in cols])).alias("kv"))
    levels = stacked.select("kv.*").where("level is not null").distinct()
    return ranked(levels, [], [F.asc("feature"), F.asc("level")]).select("feature", "level", (F.col("position") - 1 + first).cast("int").alias("position"))


def sparse_indicators(df: DataFrame, cols: list[str], positions: DataFrame, name: str = "entries") -> DataFrame:
    """Add the non-zero indicators of each row as ``array<struct<i, v>>``; unseen and null levels have none."""
    out = df
    for k, c in enumerate(cols):
        own = positions.where(F.col("feature") == c).select(F.col("level").alias(f"_level_{k}"), F.col("position").alias(f"_at_{k}"))
        out = out.join(own, col(c).cast("string") == F.col(f"_level_{k}"), "left")
    ones = F.array(*[F.struct(F.col(f"_at_{k}").alias("i"), F.lit(1.0).alias("v")) for k in range(len(cols))])
    return out.withColumn(name, F.filter(ones, lambda e: e["i"].isNotNull())).drop(*[f"_{x}_{k}" for k in range(len(cols)) for x in ("level", "at")])


def onehot_columns(c: Column, levels: list[str]) -> list[Column]:
    """One 0/1 double per training level; an unseen level gives all zeros."""
    return [F.coalesce((c == F.lit(level)).cast("double"), F.lit(0.0)) for level in levels]


def fill_text(c: Column, value: str) -> Column:
    """Replace null text by a sentinel level."""
    return F.coalesce(c.cast("string"), F.lit(value))


def level_stats(train: DataFrame, level: Column, label: str | None = None) -> DataFrame:
    """Per-level training rows ``n`` (and label sum / mean when ``label`` is given)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if label is not None:
        aggs += [F.sum(col(label).cast("double")).alias("label_sum"),
                 F.avg(col(label).cast("double")).alias("level_mean")]
    return train.select(level.alias("level"), *([col(label)] if label else [])).groupBy("level").agg(*aggs)


def smoothed_lookup(stats: DataFrame, global_mean: float, m: float) -> DataFrame:
    """``encoded = (n * level_mean + m * g) / (n + m)`` per level, with the fallback ``g``."""
    g = F.lit(float(global_mean))
    return stats.select(
        "level", "n", "level_mean",
        ((F.col("label_sum") + F.lit(float(m)) * g) / (F.col("n") + F.lit(float(m)))).alias("encoded"),
        g.alias("fallback"))


def out_of_fold_lookup(train: DataFrame, level: Column, label: str, fold: str, folds: int) -> DataFrame:
    """``level`` with its rows and label sum outside each fold, as arrays ``n_outside`` and ``sum_outside``.

    Both are the level's totals minus the fold's own, so one aggregate serves an encoding for every fold.
    """
    y, rows = col(label).cast("double"), train.select(level.alias("level"), col(label), col(fold))
    outside = lambda value: F.array(*[F.sum(F.when(col(fold) == i, F.lit(0.0)).otherwise(value)) for i in range(folds)])
    return rows.groupBy("level").agg(outside(F.lit(1.0)).alias("n_outside"), outside(y).alias("sum_outside"))


def encode_out_of_fold(train: DataFrame, levels: dict[str, Column], label: str, fold: str, folds: int, m: float) -> DataFrame:
    """Add a smoothed target encoding for each named level, fitted for every row on the rows of the other folds.

    A row's own label never enters its encoding, neither through its level nor through the overall mean.
    """
    whole = out_of_fold_lookup(train, F.lit("all"), label, fold, folds).first()
    means = F.array(*[F.lit(s / n if n else 0.0) for s, n in zip(whole["sum_outside"], whole["n_outside"], strict=True)]) if whole else F.array(F.lit(0.0))
    out = train
    for name, level in levels.items():
        lookup = out_of_fold_lookup(train, level, label, fold, folds).withColumnRenamed("level", "_level")
        joined = out.withColumn("_own", level).join(lookup, F.col("_own") == F.col("_level"))
        value = (F.col("sum_outside")[col(fold)] + m * means[col(fold)]) / (F.col("n_outside")[col(fold)] + m)
        out = joined.withColumn(name, value).drop("_own", "_level", "n_outside", "sum_outside")
    return out


def apply_lookup(df: DataFrame, level: Column, lookup: DataFrame, value_col: str, out: str,
                 fallback: float) -> DataFrame:
    """Left-join a ``(level, value)`` lookup; unseen levels take ``fallback``."""
    key = f"_lk_{out}"
    small = lookup.select(F.col("level").alias(key), F.col(value_col).alias(f"{key}_v"))
    joined = df.withColumn(key, level).join(small, on=key, how="left")
    return joined.withColumn(out, F.coalesce(F.col(f"{key}_v"), F.lit(float(fallback)))).drop(key, f"{key}_v")


def fit_mean_std(train: DataFrame, exprs: dict, ddof: int = 0) -> dict:
    """Training mean and standard deviation (population for ddof=0, sample for ddof=1) per expression."""
    if not exprs:
        return {}
    found = element_stats(train.select(F.array(*[e.cast("double") for e in exprs.values()]).alias("x")), "x", ddof)
    return {name: found.get(i, (None, None)) for i, name in enumerate(exprs)}


def fit_indicator_stats(train: DataFrame, cols: list[str]) -> dict:
    """Training mean and population standard deviation of columns of zeros and ones; their sums are exact in any order."""
    if not cols:
        return {}
    means = train.agg(F.array(*[F.avg(c) for c in cols])).first()[0]
    return {c: (p, None if p is None else math.sqrt(p * (1 - p))) for c, p in zip(cols, means, strict=True)}


def element_stats(df: DataFrame, array_col: str, ddof: int = 0) -> dict:
    """Mean and standard deviation of each position of an array column.

    One aggregate over (position, value) rows: a pair of aggregates for each of many columns makes generated
    code too long to compile well, and took three times as long for 65 of them.
    """
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    stats = df.select(F.posexplode(array_col).alias("i", "x")).groupBy("i").agg(F.avg("x").alias("mean"), std("x").alias("std"))
    return {r["i"]: (r["mean"], r["std"]) for r in stats.collect()}


def standardize(c: Column, mean: float, std: float | None, eps: float = 0.0) -> Column:
    """``(x - mean) / std``; a zero (or at most ``eps``) std divides by 1 instead."""
    scale = 1.0 if std is None or std <= eps or std == 0.0 else float(std)
    return (c - F.lit(float(mean if mean is not None else 0.0))) / F.lit(scale)
