"""Exact nearest rows within groups by a few numbers, however large or crowded a group is.

1. Rows of a group with the same numbers are one point. It keeps its ``k + 1`` smallest ids: no other row at that
   place can be among the ``k`` nearest of any row.
2. The points of each group are ordered by their numbers and dealt into runs of bounded size. The nearest rows within
   a point's own run bound how far away those in other runs may lie.
3. Two runs are compared only where the box around one is within that bound of points of the other. Each pair of runs
   is a piece of work of bounded size that returns only rows within the bound; a window for each point merges them.

Pairs of runs are looked for by their boxes alone, one row for ``run_points`` points.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakless.operators.rank import ranked
from leakless.sources.tables import checkpointed

TIE = 1e-9  # distances this close are equal


def rows_within_reach(points: pd.DataFrame, others: pd.DataFrame, scales: dict[str, float], wanted: int) -> pd.DataFrame:
    """``points`` with ``reach``, ``ids``, ``values`` and ``distances``: the rows of ``others`` up to each point's ``wanted``-th nearest.

    Rows beyond the reach a point already has are left out.
    """
    names, width = list(scales), np.array(list(scales.values()))
    x, y = points[names].to_numpy(dtype=np.float64), others[names].to_numpy(dtype=np.float64)
    counts = others["own_ids"].map(len).to_numpy()
    reaches, found = points["reach"].to_numpy(dtype=np.float64, copy=True), []
    for i in range(len(x)):
        distance = np.sqrt((((y - x[i]) / width) ** 2).sum(axis=1))  # whole numbers differ exactly, so mirrored points tie
        order = np.argsort(distance)
        last = np.searchsorted(np.cumsum(counts[order]), wanted)
        if last < len(order):
            reaches[i] = min(reaches[i], distance[order[last]])
        near = order[: np.searchsorted(distance[order], reaches[i] + TIE, side="right")]
        joined = lambda column: np.concatenate([others[column].iat[j] for j in near]) if len(near) else np.empty(0)
        found.append((joined("own_ids").astype(np.int64), joined("own_values").astype(np.float64), np.repeat(distance[near], counts[near])))
    ids, values, distances = zip(*found, strict=True)
    return points.assign(reach=reaches, ids=list(ids), values=list(values), distances=list(distances))


def nearest_in_group(df: DataFrame, by: list[str], scales: dict[str, float], id_col: str, value: str, k: int, run_points: int = 2048) -> DataFrame:
    """``nearest`` for each distinct point of a group: the ``k + 1`` nearest rows as ``array<struct<id, value>>``, nearest first.

    Distances are Euclidean over the columns of ``scales``, each divided by its scale; those within ``TIE`` of each other
    are ordered by id. A row at the point is itself among its nearest or has ``k`` nearer ones, so
    leaving it out gives its ``k`` nearest others. Rows with a null in ``by`` or the numbers have no neighbours.
    """
    names, wanted = list(scales), k + 1
    point = [*by, *names]
    filled = df.dropna(subset=point).select(*point, F.col(id_col).cast("long").alias("id"), F.col(value).cast("double").alias("value"))
    first = F.row_number().over(Window.partitionBy(*point).orderBy("id"))  # Spark keeps the first few within each task before it shuffles
    points = filled.withColumn("place", first).where(F.col("place") <= wanted).groupBy(*point).agg(F.sort_array(F.collect_list(F.struct("id", "value"))).alias("own"))
    runs = F.ceil(F.col("group_rows") / run_points)
    placed = checkpointed(ranked(points, by, [F.asc(c) for c in names]).select(
        *point, F.floor((F.col("position") - 1) * runs / F.col("group_rows")).cast("int").alias("run"), F.col("own.id").alias("own_ids"), F.col("own.value").alias("own_values")))

    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in point)
    schema = f"{kinds}, run int, reach double, ids array<bigint>, values array<double>, distances array<double>"
    columns = [*point, "run", "reach", "ids", "values", "distances"]

    def within_run(own: pd.DataFrame) -> pd.DataFrame:
        return rows_within_reach(own.assign(reach=np.inf), own, scales, wanted)[columns]

    def between_runs(points: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return rows_within_reach(points, others, scales, wanted)[columns] if len(points) and len(others) else pd.DataFrame(columns=columns)

    local = checkpointed(placed.groupBy(*by, "run").applyInPandas(within_run, schema))
    boxes = local.groupBy(*by, "run").agg(F.max("reach").alias("reach"), *[f(c).alias(f"{side}_{i}") for i, c in enumerate(names) for side, f in (("low", F.min), ("high", F.max))])
    other = boxes.select(*by, F.col("run").alias("other_run"), *[F.col(f"{side}_{i}").alias(f"{side}_other_{i}") for i in range(len(names)) for side in ("low", "high")])

    def gap(low: list[Column], high: list[Column]) -> Column:
        """Distance from a box to the other run's box."""
        apart = [F.greatest(F.col(f"low_other_{i}") - high[i], low[i] - F.col(f"high_other_{i}"), F.lit(0)) / scales[c] for i, c in enumerate(names)]
        return F.sqrt(reduce(Column.__add__, [a * a for a in apart]))

    ends = [[F.col(f"{side}_{i}") for i in range(len(names))] for side in ("low", "high")]
    pairs = checkpointed(boxes.join(other, by).where((F.col("run") != F.col("other_run")) & (gap(*ends) <= F.col("reach") + TIE))
                         .select(*by, "run", *[c for c in other.columns if c not in by]))
    here = [F.col(c) for c in names]
    asking = local.select(*point, "run", "reach").join(pairs, [*by, "run"]).where(gap(here, here) <= F.col("reach") + TIE).select(*point, "run", "other_run", "reach")
    asked = placed.withColumnRenamed("run", "other_run").join(pairs.select(*by, "run", "other_run"), [*by, "other_run"])
    asked = asked.toDF(*asked.columns)  # columns of its own: both sides come from the same pairs
    pair = [*by, "run", "other_run"]
    across = asking.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInPandas(between_runs, schema)

    rows = local.union(across).select(*point, F.explode(F.arrays_zip("distances", "ids", "values")).alias("r")).select(
        *point, F.col("r.distances").alias("distance"), F.col("r.ids").alias("id"), F.col("r.values").alias("value"))
    order = Window.partitionBy(*point).orderBy("distance", "id")
    further = F.coalesce(F.col("distance") - F.lag("distance").over(order) > TIE, F.lit(True)).cast("int")
    level = rows.withColumn("further", further).withColumn("level", F.sum("further").over(order))
    entries = F.slice(F.sort_array(F.collect_list(F.struct("level", "id", "value"))), 1, wanted)
    return level.groupBy(*point).agg(entries.alias("found")).select(*point, F.transform("found", lambda e: F.struct(e["id"].alias("id"), e["value"].alias("value"))).alias("nearest"))
