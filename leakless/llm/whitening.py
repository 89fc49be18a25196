"""Embeddings whitened by the covariance of their different vectors.

Equal vectors are grouped first, so a vector that a third of the rows share is one row in every sum. The
covariance comes from centred vectors, weighted by one or by the number of copies, in one matrix
product for each batch; each different vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.llm.common import join_by_frequency, read_table, stored

#: Entries are rounded down to steps of 1 / SCALE.
SCALE = 256
COMPONENTS = 4
#: Partial sums are added up in so many tasks before the last sum.
LOTS = 64


def different_vectors(rows: DataFrame, vector_col: str = "embedding", scale: int = SCALE) -> tuple[DataFrame, DataFrame]:
    """``rows`` with usable vectors plus a hash ``(high, low)`` of the rounded vector, and a table of those vectors ``x`` with ``copies``.

    Vectors that are null, empty or hold a null or non-finite entry are left out, as are those of another length than most.
    """
    usable = F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = rows.where(F.coalesce(usable, F.lit(False)))
    usual = rows.groupBy(F.size(vector_col).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    rows = rows.where(F.size(vector_col) == (usual["d"] if usual else 0))
    rows = rows.withColumn("x", F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale)))
    rows = rows.withColumn("high", F.xxhash64("x")).withColumn("low", F.xxhash64(F.lit(1), "x"))
    return rows.drop("x"), stored(rows.groupBy("high", "low", "x").agg(F.count("*").alias("copies")), "different-vectors")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _weights(batch: pa.RecordBatch, weighted: bool) -> np.ndarray:
    return batch.column("copies").to_numpy() if weighted else np.ones(batch.num_rows, np.int64)


def exact_sums(vectors: DataFrame, weighted: bool = False) -> tuple[int, list[int]]:
    """Total weight and the weighted sum of every entry, as whole numbers of any size."""

    def partial(batches):
        n, sums = 0, None
        for batch in batches:
            if batch.num_rows:
                x, w = _matrix(batch.column("x")), _weights(batch, weighted)
                small = float(np.abs(x).max(initial=0)) * float(w.sum()) < 2**62
                here = (x * w[:, None]).sum(axis=0).tolist() if small else (x.astype(object) * w.astype(object)[:, None]).sum(axis=0).tolist()
                n, sums = n + int(w.sum()), here if sums is None else [a + b for a, b in zip(sums, here, strict=True)]
        values = [n, *(sums or [])] if n else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array([Decimal(v) for v in values], pa.decimal128(38, 0))], ["at", "value"])

    found = vectors.select("x", "copies").mapInArrow(partial, "at int, value decimal(38,0)").groupBy("at").agg(F.sum("value").alias("value")).collect()
    values = [int(r["value"]) for r in sorted(found, key=lambda r: r["at"])]
    return (values[0], values[1:]) if values else (0, [])


def centred_covariance(vectors: DataFrame, n: int, sums: list[int], weighted: bool = False) -> np.ndarray:
    """Covariance (divisor ``n``) of the vectors, centred before they are multiplied."""
    d, mean = len(sums), np.array([s / n for s in sums])

    def partial(batches):
        total = np.zeros((d, d))
        for batch in batches:
            centred = _matrix(batch.column("x")) - mean
            total += (centred * _weights(batch, weighted)[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    def added(batches):
        total = np.zeros(d * d)
        for batch in batches:
            total += _matrix(batch.column("part")).sum(axis=0) if batch.num_rows else 0
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = vectors.select("x", "copies").mapInArrow(partial, "part array<double>")
    for lots in (LOTS, 1):  # the last task adds up LOTS matrices, whatever the input
        parts = parts.repartition(lots).mapInArrow(added, "part array<double>")
    return np.array(parts.first()["part"]).reshape(d, d) / n


def leading_components(covariance: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as columns; each one's largest entry is positive.

    Directions without variance have no component.
    """
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > 1e-12 * max(values.max(initial=0.0), 0.0)]
    values, vectors = values[order], vectors[:, order]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])


def whiten_vectors(vectors: DataFrame, n: int, sums: list[int], values: np.ndarray, directions: np.ndarray) -> DataFrame:
    """``high``, ``low``, ``copies``, ``deviation`` and the array ``whitened`` of each different vector.

    ``deviation`` is the squared length of ``n * x - sums``, exact, and null where it has over 38 digits.
    """
    mean, scaled = np.array([s / n for s in sums]), directions / np.sqrt(values)
    squares, most = sum(s * s for s in sums), float(max(map(abs, sums)))

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column("x"))
            top = float(np.abs(x).max(initial=0))
            kind = np.int64 if len(sums) * top * max(top, most) < 2**62 else object
            whole = x.astype(kind)
            own, cross = (whole * whole).sum(axis=1).tolist(), (whole * np.array(sums, kind)).sum(axis=1).tolist()
            far = [n * n * a - 2 * n * b + squares for a, b in zip(own, cross, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("high"), batch.column("low"), batch.column("copies"),
                pa.array([Decimal(v) if v < 10**38 else None for v in far], pa.decimal128(38, 0)),
                pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))], ["high", "low", "copies", "deviation", "whitened"])

    return vectors.select("high", "low", "copies", "x").mapInArrow(
        run, "high long, low long, copies long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int, weighted: bool = False) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    w = F.col("copies") if weighted else F.lit(1)
    total, *means = whitened.agg(F.sum(w), *[F.sum(w * F.col("whitened")[i]) / F.sum(w) for i in range(components)]).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    sums = whitened.agg(*[F.sum(w * (F.col("whitened")[i] - means[i]) * (F.col("whitened")[j] - means[j])) for i, j in pairs]).first()
    return max(abs(s / total - (i == j)) for (i, j), s in zip(pairs, sums, strict=True))


def whiten(rows: DataFrame, key_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, scale: int = SCALE,
           weighted: bool = False) -> DataFrame:
    """``key``, ``n``, ``deviation``, ``whitened`` (array), ``explained`` (array) and ``identity_error`` for every row with a usable vector.

    Vectors are rounded down to ``1 / scale``. ``weighted`` fits on every row; otherwise each different vector counts
    once, so copies don't pull the covariance. Null and repeated keys are kept. The result is empty if no vector is
    usable or all are equal. The Spark driver holds one matrix of the vectors' length squared.
    """
    keyed, vectors = different_vectors(rows.select(F.col(key_col).alias("key"), F.col(vector_col).alias("vector")), "vector", scale)
    n, sums = exact_sums(vectors, weighted)
    covariance = centred_covariance(vectors, n, sums, weighted) if n else np.zeros((1, 1))
    values, directions = leading_components(covariance, components)
    if not len(values):
        kind = rows.schema[key_col].dataType.simpleString()
        return rows.sparkSession.createDataFrame([], f"key {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
    whitened = stored(whiten_vectors(vectors, n, sums, values, directions), "whitened-vectors")
    found = join_by_frequency(keyed.select("key", "high", "low"), whitened, ["high", "low"])
    return found.select("key", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*[F.lit(float(v / np.trace(covariance))) for v in values]).alias("explained"),
                        F.lit(float(identity_error(whitened, len(values), weighted))).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of every embedding, one row for each."""
    found = whiten(read_table(spark, folder, "embeddings"))
    each = found.select("*", F.posexplode("whitened").alias("i", "value"))
    return each.select(F.col("key").alias("vec_id"), (F.col("i") + 1).alias("component"), "n",
                       F.expr("try_cast(deviation as long)").alias("deviation"), F.col("value").alias("whitened"),
                       F.col("explained")[F.col("i")].alias("explained"), "identity_error")
