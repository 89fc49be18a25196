"""Least squares with one indicator for every level of several text columns.

Such a design has as many columns as there are levels. The indicators of one factor never meet in a row,
so their block of the normal equations is diagonal, and they can be eliminated: what remains for the
other columns is a small system made of sums for each level. Its solution gives every level's
coefficient back from that level's own sums. The factor with the most levels is eliminated, and its levels are
only ever rows of a table; the Spark driver holds a square matrix of the other columns.

Indicators of a whole factor add up to one, so without a penalty the solution isn't unique. All solutions
differ by a few null directions, found in the small system; removing them gives the one of least norm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakless.operators.linear import null_space_solution
from leakless.sources.tables import checkpointed

#: Partial matrices are added up in so many tasks before the last sum.
_LOTS = 32


@dataclass
class FactorFit:
    """``intercept``, coefficients ``w`` of the numbered columns, and a table ``(level, n, coefficient)`` of the eliminated factor."""

    intercept: float
    w: np.ndarray
    levels: DataFrame

    def predict(self, rows: DataFrame, level: str, entries: str, name: str = "prediction") -> DataFrame:
        """Add the prediction; a level without a coefficient counts as zero."""
        weights = F.array(*[F.lit(float(v)) for v in self.w])
        known = F.aggregate(entries, F.lit(float(self.intercept)), lambda total, e: total + e["v"] * weights[e["i"]])
        own = self.levels.select(F.col("level").alias("_level"), F.col("coefficient").alias("_own"))
        joined = rows.join(own, F.col(level) == F.col("_level"), "left")
        return joined.withColumn(name, known + F.coalesce("_own", F.lit(0.0))).drop("_level", "_own")


def _entry(i: int, value: Column) -> Column:
    return F.struct(F.lit(i).alias("i"), value.cast("double").alias("v"))


def _products(rows: DataFrame, entries: str, d: int) -> np.ndarray:
    """Sums of products of every two columns over all rows; only pairs that meet in a row are counted."""
    pairs = rows.select(F.explode(entries).alias("a"), entries).select("a", F.explode(entries).alias("b")).where("a.i <= b.i")
    sums = pairs.groupBy("a.i", F.col("b.i").alias("j")).agg(F.sum(F.col("a.v") * F.col("b.v")).alias("v")).toArrow()
    total = np.zeros((d, d))
    i, j, v = (sums.column(c).to_numpy() for c in ("i", "j", "v"))
    total[i, j] = total[j, i] = v
    return total


def _sums_by_level(rows: DataFrame, level: str, entries: str) -> DataFrame:
    """``level`` and ``sums``: the sum of each column over the rows of that level, as entries."""
    each = rows.select(F.col(level).alias("level"), F.explode(entries).alias("e")).groupBy("level", "e.i").agg(F.sum("e.v").alias("v"))
    return each.groupBy("level").agg(F.collect_list(F.struct("i", "v")).alias("sums"))


def _dense(column: pa.Array, d: int) -> np.ndarray:
    """Entries of a batch as rows of ``d`` numbers."""
    rows = np.zeros((len(column), d))
    flat = column.flatten()
    place = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    rows[place, flat.field("i").to_numpy(zero_copy_only=False)] = flat.field("v").to_numpy(zero_copy_only=False)
    return rows


def _added_over_levels(levels: DataFrame, d: int, size: int, make) -> np.ndarray:
    """Sum over all levels of ``make(dense rows) -> size x size``, added up in tasks."""

    def partial(batches):
        total = np.zeros((size, size))
        for batch in batches:
            total += make(_dense(batch.column("sums"), d))
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    def added(batches):
        total = np.zeros(size * size)
        for batch in batches:
            if batch.num_rows:
                total += batch.column("part").flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = levels.select("sums").mapInArrow(partial, "part array<double>")
    for lots in (_LOTS, 1):
        parts = parts.repartition(lots).mapInArrow(added, "part array<double>")
    return np.array(parts.toArrow().column("part")[0].values.to_numpy()).reshape(size, size)


class FactorDesign:
    """Sums of a design with ``d`` numbered columns, given as ``array<struct<i, v>>``, and an indicator for each value of ``level``.

    They are taken once from ``rows`` and serve fits of ``label`` with any penalty. ``level`` must not be null.
    """

    def __init__(self, rows: DataFrame, level: str, entries: str, label: str, d: int):
        # Two more columns carry the label and the constant, so that one aggregate serves all sums.
        full = rows.select(F.col(level).alias("level"), F.concat(entries, F.array(_entry(d, F.col(label)), _entry(d + 1, F.lit(1.0)))).alias("e"))
        self.d, self.whole = d, _products(full, "e", d + 2)
        self.sums = checkpointed(_sums_by_level(full, "level", "e"))

    @property
    def squares(self) -> np.ndarray:
        """Sum of squares of each numbered column; of an indicator, the number of its rows."""
        return np.diag(self.whole)[:self.d]

    def fit(self, penalty: float = 0.0) -> FactorFit:
        """Minimise ``Σ(y - ŷ)² + penalty·Σw²`` with a free intercept; at 0 the solution of least norm."""
        d = self.d
        within = self.whole - _added_over_levels(self.sums, d + 2, d + 2, lambda s: (s / (s[:, d + 1:] + penalty)).T @ s)
        if penalty:
            free = [*range(d), d + 1]
            solved = np.linalg.solve(within[np.ix_(free, free)] + penalty * np.diag([*[1.0] * d, 0.0]), within[free, d])
            w, intercept = solved[:d], float(solved[d])
        else:
            w, intercept = self._least_norm(within)
        return FactorFit(intercept, w, _level_coefficients(self.sums, w, intercept, penalty, d))

    def _least_norm(self, within: np.ndarray) -> tuple[np.ndarray, float]:
        """Coefficients of the numbered columns and the intercept of the solution of least norm over all columns.

        A direction of the small system that changes no prediction within any level is undone by the level's own
        coefficient, as is a constant for all levels. Those are all null directions, and the solution is freed of them.
        """
        d = self.d
        w, null = null_space_solution(within[:d, :d], within[:d, d], self.squares)
        k = null.shape[1]

        def meet(s: np.ndarray) -> np.ndarray:
            mean = s / s[:, d + 1:]
            moves = np.column_stack([-mean[:, :d] @ null, np.ones(len(s)), mean[:, d] - mean[:, :d] @ w])
            return moves.T @ moves

        products = _added_over_levels(self.sums, d + 2, k + 2, meet)
        gram, overlap = products[:k + 1, :k + 1], products[:k + 1, k + 1].copy()
        gram[:k, :k] += null.T @ null
        overlap[:k] += null.T @ w
        excess = np.linalg.lstsq(gram, overlap, rcond=None)[0]
        return w - null @ excess[:k], float(excess[k])


def _level_coefficients(sums: DataFrame, w: np.ndarray, intercept: float, penalty: float, d: int) -> DataFrame:
    """``level, n, coefficient`` from each level's own sums; written once, as every prediction joins it."""

    def solve(batches):
        for batch in batches:
            s = _dense(batch.column("sums"), d + 2)
            n = s[:, d + 1]
            own = (s[:, d] - s[:, :d] @ w - n * intercept) / (n + penalty)
            yield pa.RecordBatch.from_arrays([batch.column("level"), pa.array(n.astype(np.int64)), pa.array(own)], ["level", "n", "coefficient"])

    return checkpointed(sums.mapInArrow(solve, "level string, n long, coefficient double"))
