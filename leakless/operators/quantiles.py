"""Exact quantiles and medians without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer.  Instead: one pass computes counts and approximate quantiles
(Greenwald-Khanna, rank error at most n / accuracy) at fractions just below
and above each wanted fraction.  Further passes count the rows in slices of
these ranges and keep the slice that holds the wanted rank, until it consists
of one value.  A pass narrows the ranges of all groups and fractions together,
so the number of passes depends on the values' precision (two or three for
usual data), not on how many quantiles are asked for, and the driver receives
only the counts of ``bins`` slices for each range.

Quantiles use linear interpolation at position ``(n - 1) * q`` of the sorted
non-null values, so the median of an even count averages the middle two.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ACCURACY = 10_000


def long_form(df: DataFrame, cols: list[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Stack numeric columns into ``(feature, value)`` rows, dropping nulls."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias(value)) for c in cols])).alias("_kv"))
    return stacked.select(f"_kv.{name}", f"_kv.{value}").filter(F.col(value).isNotNull())


def exact_quantiles(long: DataFrame, group_cols: list[str], probs: list[float], value: str = "value",
                    accuracy: int = _ACCURACY, bins: int = 1024) -> dict:
    """Exact interpolated quantiles per group: ``{group_tuple: {q: value}}``.

    ``long`` has the group columns and a non-null double ``value`` column.
    Groups must be few (features of a table, or a fixed sample of queries).
    """
    positions = lambda n: [(n - 1) * q for q in probs]
    wanted = lambda group, n: {f(p) for p in positions(n) for f in (math.floor, math.ceil)}
    sizes, found = values_at_ranks(long, group_cols, wanted, probs, value, accuracy, bins)
    result: dict = defaultdict(dict)
    for group, n in sizes.items():
        for q, position in zip(probs, positions(n), strict=True):
            below, above = found[group][math.floor(position)], found[group][math.ceil(position)]
            result[group][q] = below + (position - math.floor(position)) * (above - below)
    return result


def values_at_ranks(long: DataFrame, group_cols: list[str], wanted, near: list[float], value: str = "value",
                    accuracy: int = _ACCURACY, bins: int = 1024) -> tuple[dict, dict]:
    """Each group's number of rows, and its values at some 0-based ranks of the ascending order: ``{group_tuple: {rank: value}}``.

    ``wanted(group, n)`` gives the ranks for a group of ``n`` rows; ``near`` are the fractions of ``n`` about which they lie.
    """
    delta = 3.0 / accuracy
    edges = [(max(0.0, q - delta), min(1.0, q + delta)) for q in near]
    stats = (long.groupBy(*group_cols)
             .agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"),
                  F.percentile_approx(value, [p for edge in edges for p in edge], accuracy).alias("approx"))
             .collect())
    whole, ranges = {}, []  # a range: group, lowest and highest value, the 0-based ranks sought in it
    for row in stats:
        group = tuple(row[c] for c in group_cols)
        whole[group] = row
        for rank in wanted(group, row["n"]):
            i = min(range(len(near)), key=lambda i: abs(near[i] * (row["n"] - 1) - rank))
            ranges.append((group, *row["approx"][2 * i:2 * i + 2], {rank}))
    found: dict = defaultdict(dict)
    while ranges:
        slices = _slice_counts(long, group_cols, value, ranges, bins)
        narrower = []
        for i, (group, _, _, ranks) in enumerate(ranges):
            missed = set(ranks)
            for first, last, lo, hi in slices[i]:
                here = {r for r in ranks if first <= r < last}
                missed -= here
                if here and lo == hi:
                    found[group].update(dict.fromkeys(here, lo))
                elif here:
                    narrower.append((group, lo, hi, here))
            if missed:  # beyond the sketch's promise
                narrower.append((group, whole[group]["lo"], whole[group]["hi"], missed))
        ranges = narrower
    return {group: row["n"] for group, row in whole.items()}, found


def _slice_counts(long: DataFrame, group_cols: list[str], value: str, ranges: list[tuple], bins: int) -> dict:
    """For each range its slices in order: first rank, rank after the last, lowest and highest value.

    The lowest and the highest value of a range are slices of their own, so every pass makes progress.
    """
    kinds = [long.schema[c].dataType.simpleString() for c in group_cols]
    schema = ", ".join([*(f"_g{i} {kind}" for i, kind in enumerate(kinds)), "_range int, _lo double, _hi double"])
    table = long.sparkSession.createDataFrame([(*g, i, float(lo), float(hi)) for i, (g, lo, hi, _) in enumerate(ranges)], schema)
    same_group = [F.col(f"`{c}`").eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]
    x, lo, hi = F.col(value), F.col("_lo"), F.col("_hi")
    inner = F.floor(F.nanvl((x - lo) / (hi - lo), F.lit(0.0)) * bins)
    slot = F.when(x < lo, -1).when(x == lo, 0).when(x == hi, bins + 1).otherwise(F.least(inner, F.lit(bins - 1)) + 1)
    counts = (long.join(F.broadcast(table), same_group).filter(x <= hi).groupBy("_range", slot.alias("slot"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).collect())
    slices, below = defaultdict(list), defaultdict(int)
    for row in sorted(counts, key=lambda r: (r["_range"], r["slot"])):
        first = below[row["_range"]]
        below[row["_range"]] += row["n"]
        if row["slot"] >= 0:
            slices[row["_range"]].append((first, first + row["n"], row["lo"], row["hi"]))
    return slices


def exact_medians(df: DataFrame, cols: list[str]) -> dict:
    """Exact median of each column's non-null values (``None`` for an all-null column)."""
    if not cols:
        return {}
    found = exact_quantiles(long_form(df, cols), ["feature"], [0.5])
    return {c: found.get((c,), {}).get(0.5) for c in cols}
