"""Linear and logistic models fitted from distributed sufficient statistics.

Least-squares fits (OLS, ridge, lasso) need only the centred Gram matrix
``C = (X - x̄)ᵀ(X - x̄)``, the vector ``b = (X - x̄)ᵀ(y - ȳ)`` and a few
scalars.  One pass over the training rows computes them; every candidate of a
sweep (13 fits for the car models) is then solved from the same ``d x d``
state, and one more pass scores every candidate on every split.

* Each partition folds its Arrow batches into a partial Gram
  with NumPy (``mapInPandas``); partials are summed element-wise by a grouped
  aggregate, so the driver receives ``d^2`` numbers, never rows.
* One-hot designs with thousands of levels have a module of their own, ``factors``.

The OLS solution is the minimum-norm minimiser, which fixes predictions even
when the design is singular (collinear columns, full indicator blocks).  The
null space is found on the correlation-scaled Gram, where exact collinearity
stands out from genuine small variance, and the solution is projected to be
orthogonal to it in the original coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakless.operators.encode import element_stats

NULL_TOL = 1e-9


@dataclass
class GramStats:
    """Centred sufficient statistics of a least-squares problem."""

    n: int
    x_mean: np.ndarray
    y_mean: float
    C: np.ndarray
    b: np.ndarray
    yy: float
    names: list[str] = field(default_factory=list)

    def subset(self, idx: list[int]) -> "GramStats":
        ix = np.asarray(idx, dtype=int)
        return GramStats(self.n, self.x_mean[ix], self.y_mean, self.C[np.ix_(ix, ix)], self.b[ix], self.yy,
                         [self.names[i] for i in ix] if self.names else [])


def dense_gram(df: DataFrame, features: str, label: str, names: list[str] | None = None) -> GramStats:
    """Gram statistics of an ``array<double>`` feature column over the rows of ``df``."""
    stats = element_stats(df, features)
    d = len(stats)
    n, y_mean = df.agg(F.count(F.lit(1)), F.coalesce(F.avg(F.col(label).cast("double")), F.lit(0.0))).first()
    x_mean = np.array([stats[i][0] or 0.0 for i in range(d)], dtype=np.float64)

    def partial(batches):
        acc = np.zeros((d + 1, d + 1))
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf["f"].to_numpy()).astype(np.float64) - x_mean
            Z = np.column_stack([X, pdf["y"].to_numpy(dtype=np.float64) - y_mean])
            acc += Z.T @ Z
        yield pd.DataFrame({"g": [acc.ravel()]})

    def added(batches):
        total = np.zeros((d + 1) * (d + 1))
        for pdf in batches:
            total += np.stack([np.zeros_like(total), *pdf["g"]]).sum(axis=0)
        yield pd.DataFrame({"g": [total]})

    # Partial sums travel as whole arrays and are added there, so that what is exploded doesn't grow with the input.
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (df.select(F.col(features).alias("f"), F.col(label).cast("double").alias("y"))
             .mapInPandas(partial, "g array<double>").repartition(width).mapInPandas(added, "g array<double>"))
    summed = parts.select(F.posexplode("g").alias("pos", "v")).groupBy("pos").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros((d + 1) * (d + 1))
    for r in summed:
        flat[r["pos"]] = r["v"]
    G = flat.reshape(d + 1, d + 1)
    return GramStats(n, x_mean, y_mean, G[:d, :d], G[:d, d], float(G[d, d]), list(names or []))


def null_space_solution(C: np.ndarray, b: np.ndarray, scale: np.ndarray, tol: float = NULL_TOL) -> tuple[np.ndarray, np.ndarray]:
    """A solution of ``C w = b`` for a positive semidefinite ``C``, and an orthonormal basis of its null space.

    With ``D = diag(C)^-1/2`` the scaled matrix ``S = DCD`` is well conditioned; its eigenvalues below ``tol``
    (relative) mark exact collinearity. ``scale`` holds each column's sum of squares before centring: a
    diagonal entry that is only rounding next to it belongs to a constant column.
    """
    diag = np.diag(C)
    live = diag > 1e-13 * scale
    D = 1.0 / np.sqrt(diag[live])
    vals, vecs = np.linalg.eigh(C[np.ix_(live, live)] * D[:, None] * D)
    keep = vals > tol * max(vals.max(initial=0.0), 1e-300)
    w = np.zeros(len(C))
    w[live] = D * (vecs[:, keep] @ ((vecs[:, keep].T @ (D * b[live])) / vals[keep]))
    null = np.zeros((len(C), int((~keep).sum())))
    null[live] = np.linalg.qr(D[:, None] * vecs[:, ~keep])[0]
    return w, np.column_stack([null, np.eye(len(C))[:, ~live]])


def ols_min_norm(g: GramStats, tol: float = NULL_TOL) -> tuple[np.ndarray, float]:
    """Minimum-norm least-squares coefficients and intercept ``ȳ - x̄·w``: a solution freed of its part in the null space."""
    if g.C.shape[0] == 0:
        return np.zeros(0), g.y_mean
    w, null = null_space_solution(g.C, g.b, np.diag(g.C) + g.n * g.x_mean ** 2, tol)
    w = w - null @ (null.T @ w)
    return w, float(g.y_mean - g.x_mean @ w)


def ridge(g: GramStats, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise ``Σ(y - ŷ)² + alpha·Σw²`` with an unpenalised intercept."""
    d = g.C.shape[0]
    w = np.linalg.solve(g.C + alpha * np.eye(d), g.b)
    return w, float(g.y_mean - g.x_mean @ w)


def lasso(g: GramStats, alpha: float, max_sweeps: int = 20_000, rel_tol: float = 1e-11,
          check_every: int = 25, start: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Minimise ``Σ(y - ŷ)²/(2n) + alpha·Σ|w|`` by cyclic coordinate descent on the Gram.

    Stops when a block of sweeps improves the objective by less than
    ``rel_tol`` relative (or nothing moves).
    """
    d, n = g.C.shape[0], max(g.n, 1)
    C, b = g.C / n, g.b / n
    w = np.zeros(d) if start is None else np.array(start, dtype=np.float64)
    cw = C @ w
    diag = np.diag(C)
    last = lasso_objective(g, w, alpha)
    for sweep in range(1, max_sweeps + 1):
        moved = False
        for j in range(d):
            if diag[j] <= 0:
                continue
            rho = b[j] - cw[j] + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            delta = new - w[j]
            if delta != 0.0:
                cw += C[:, j] * delta
                w[j] = new
                moved = True
        if not moved:
            break
        if sweep % check_every == 0:
            obj = lasso_objective(g, w, alpha)
            if last - obj <= rel_tol * abs(obj):
                break
            last = obj
    else:
        raise RuntimeError(f"the lasso fit for alpha {alpha} has not reached its minimum after {max_sweeps} sweeps")
    return w, float(g.y_mean - g.x_mean @ w)


def lasso_path(g: GramStats, alphas: list[float]) -> dict:
    """Lasso fits for several alphas, solved from the largest down with warm starts."""
    fits, start = {}, None
    for a in sorted(alphas, reverse=True):
        fits[a] = lasso(g, a, start=start)
        start = fits[a][0]
    return fits


def lasso_objective(g: GramStats, w: np.ndarray, alpha: float) -> float:
    n = max(g.n, 1)
    rss = g.yy - 2 * g.b @ w + w @ g.C @ w
    return rss / (2 * n) + alpha * np.abs(w).sum()


def _weights(w: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in w])


def _dot_with(features: Column, weights: Column, intercept: Column) -> Column:
    return F.aggregate(F.zip_with(features, weights, lambda x, v: x * v), intercept, lambda acc, t: acc + t)


def dot(features: Column, w: np.ndarray, intercept: float) -> Column:
    """``intercept + Σ w_i * features[i]`` as one compact native expression.

    ``zip_with`` + ``aggregate`` keeps the generated code small however many
    coefficients there are (a chain of d products would overflow codegen).
    """
    return _dot_with(features, _weights(w), F.lit(float(intercept)))


def candidate_scores(features: Column, candidates: list[tuple], link: str = "identity") -> Column:
    """``array<double>`` of every candidate's prediction for a row, from one Arrow-batched matmul.

    The coefficient matrix (candidates x features) is small and travels with
    the function; each batch of rows is scored by a single NumPy product,
    far cheaper than per-element higher-order expressions for many candidates.
    """
    W = np.array([np.asarray(w, dtype=np.float64) for w, _ in candidates])
    b = np.array([float(c) for _, c in candidates])

    @F.pandas_udf("array<double>")
    def score(batch: pd.Series) -> pd.Series:
        if batch.empty:
            return pd.Series([], dtype=object)
        X = np.stack(batch.to_numpy()).astype(np.float64)
        Z = X @ W.T + b
        if link == "logistic":
            Z = 1.0 / (1.0 + np.exp(-Z))
        return pd.Series(list(Z))

    return score(features)


def score_candidates(df: DataFrame, features: str, candidates: list[tuple], keep: list[str]) -> DataFrame:
    """One row per (input row, candidate) with ``candidate`` index and ``prediction``.

    ``candidates`` are ``(w, intercept)`` pairs; all are scored in one pass.
    """
    scored = df.select(*keep, candidate_scores(F.col(features), candidates).alias("_p"))
    return scored.select(*keep, F.posexplode("_p").alias("candidate", "prediction"))
