"""Penalised logistic regression for whole candidate grids in a few data passes.

A grid of penalised logistic models (C x class weight x penalty, or elastic-net
mixing x strength) is fitted by proximal Newton iterations run for every
candidate at once:

1. One pass over the training rows: each partition evaluates, for every
   still-active candidate, the weighted log-loss, its gradient and its Hessian
   at the candidate's current coefficients (NumPy on Arrow batches).  The
   per-partition partials are cut into fixed-size chunks and summed by chunk
   with ``Summarizer.sum``, so the reduction is spread over many reducers and
   the driver receives only ``candidates x (d+1)^2`` numbers.
2. On the driver, each candidate takes a Newton step on its penalised
   quadratic model: a linear solve for pure L2, coordinate descent for L1 and
   elastic net (run for all candidates together, vectorised over candidates).
   A step that raises the objective is halved at the next pass.  Hessians
   are refreshed every few passes and built in single precision while many
   candidates are left: they shape the steps, while the exact double-precision
   gradients fix the optimum.

Compared with one L-BFGS fit per candidate (about a hundred passes each) the
whole grid needs a few dozen passes.  The objective of a candidate is

    (1/Σv)·Σ vᵢ·lossᵢ + λ·(α·‖w‖₁ + (1-α)/2·‖w‖²),

intercept unpenalised; a fit minimising ``C·Σ vᵢ·lossᵢ + P(w)`` is the same
problem with ``λ = 1 / (C·Σv)``.  Balanced class weights ``n / (2·n_c)`` keep
``Σv = n``.  Candidates may ask for their features standardised first (by
given means and scales); their coefficients are mapped back to the raw columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakless.operators.linear import _dot_with, _weights, candidate_scores
from leakless.sources.tables import checkpointed

_CHUNK = 8192
_FEW = 16  # candidates whose Hessians are summed in double precision


@dataclass
class Candidate:
    """One penalised logistic problem of a grid."""

    lam: float
    alpha: float
    class_weights: tuple[float, float] = (1.0, 1.0)
    standardized: bool = False


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _pass(train: DataFrame, features: str, label: str, thetas: np.ndarray, groups: np.ndarray,
          cw: np.ndarray, mean: np.ndarray, scale: np.ndarray,
          with_hessian: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Summed weighted loss, gradient and (optionally) Hessian of every candidate at ``thetas``.

    ``thetas`` is K x (d+1) (intercept last); ``groups[k]`` is 1 when
    candidate k uses standardised features; ``cw`` is K x 2 class weights.
    A row counts as often as its ``row_weight`` says, where ``train`` has that column.
    """
    K, d1 = thetas.shape
    size = K * (1 + d1 + (d1 * d1 if with_hessian else 0))

    def partial(batches):
        acc = np.zeros(size)
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf["f"].to_numpy()).astype(np.float64)
            y = pdf["y"].to_numpy(dtype=np.float64)
            ones = np.ones((X.shape[0], 1))
            designs = [np.hstack([X, ones]), np.hstack([(X - mean) / scale, ones])]
            loss = acc[:K]
            grad = acc[K:K + K * d1].reshape(K, d1)
            hess = acc[K + K * d1:].reshape(K, d1, d1) if with_hessian else None
            for g in (0, 1):
                ks = np.nonzero(groups == g)[0]
                if ks.size == 0:
                    continue
                Xa = designs[g]
                Z = Xa @ thetas[ks].T
                P = _sigmoid(Z)
                V = np.where(y[:, None] > 0.5, cw[ks, 1][None, :], cw[ks, 0][None, :]) * pdf["w"].to_numpy()[:, None]
                loss[ks] += np.sum(V * (_softplus(Z) - y[:, None] * Z), axis=0)
                grad[ks] += (Xa.T @ (V * (P - y[:, None]))).T
                if hess is not None:
                    # Curvature only shapes the step, never the optimum: single precision suffices for many candidates.
                    # The last few are those whose columns nearly depend on each other, where rounding would pass for curvature.
                    kind = np.float32 if K > _FEW else np.float64
                    Xf = Xa.astype(kind)
                    Wt = (V * P * (1.0 - P)).astype(kind)
                    for j, k in enumerate(ks):
                        hess[k] += ((Xf * Wt[:, j:j + 1]).T @ Xf).astype(np.float64)
        chunks = [acc[i:i + _CHUNK] for i in range(0, size, _CHUNK)]
        yield pd.DataFrame({"chunk": np.arange(len(chunks), dtype=np.int64), "part": chunks})

    weight = F.col("row_weight") if "row_weight" in train.columns else F.lit(1.0)
    parts = train.select(F.col(features).alias("f"), F.col(label).cast("double").alias("y"), weight.alias("w")).mapInPandas(
        partial, "chunk long, part array<double>")
    # There are few chunks but a partial of each from every partition: they are added in lots first.
    lots = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lot_sums = (parts.select("chunk", F.pmod(F.spark_partition_id(), F.lit(lots)).alias("lot"), array_to_vector("part").alias("part"))
                .groupBy("chunk", "lot").agg(Summarizer.sum(F.col("part")).alias("part")))
    summed = lot_sums.groupBy("chunk").agg(Summarizer.sum(F.col("part")).alias("s")).select(
        "chunk", vector_to_array("s").alias("s")).collect()
    flat = np.zeros(size)
    for r in summed:
        start = r["chunk"] * _CHUNK
        vals = np.asarray(r["s"])
        flat[start:start + len(vals)] = vals
    hess = flat[K + K * d1:].reshape(K, d1, d1) if with_hessian else None
    return flat[:K], flat[K:K + K * d1].reshape(K, d1), hess


def _objective(loss: np.ndarray, thetas: np.ndarray, lam: np.ndarray, alpha: np.ndarray,
               total_w: np.ndarray) -> np.ndarray:
    w = thetas[:, :-1]
    return loss / total_w + lam * (alpha * np.abs(w).sum(axis=1) + (1 - alpha) / 2 * (w * w).sum(axis=1))


def minimise_l1_quadratic(H: np.ndarray, c: np.ndarray, l1: float, start: np.ndarray, free: int = 1) -> np.ndarray:
    """Exact minimiser of ``c·u + u·Hu/2 + l1·Σ|u|``, where the last ``free`` entries carry no penalty.

    With the signs of the non-zero entries fixed the problem is linear. Entries that change sign on
    the way are dropped, and zero entries that break optimality are taken in, until none does: all of
    them in the first rounds, which is fast, then only the worst, which cannot go in circles.
    """
    d = len(c) - free
    u = start.copy()
    penalty = np.r_[np.full(d, l1), np.zeros(free)]
    sign = np.sign(u)
    sign[d:] = 1.0
    jitter = 1e-11 * max(float(np.trace(H)) / len(c), 1e-300)
    value = lambda x: c @ x + x @ H @ x / 2 + penalty @ np.abs(x)
    for number in range(50 * len(c)):
        S = np.flatnonzero(sign)
        goal = np.zeros_like(u)
        goal[S] = np.linalg.solve(H[np.ix_(S, S)] + jitter * np.eye(len(S)), -(c[S] + penalty[S] * sign[S]))
        crossed = S[(S < d) & (goal[S] * sign[S] < 0)] if len(S) else S
        if len(crossed):
            move = goal - u
            ways = [u + t * move for t in [*np.unique(np.clip(u[crossed] / (u[crossed] - goal[crossed]), 0, 1)), 1.0]]
            u = min(ways, key=value)
            u[np.abs(u) < 1e-14 * max(1.0, float(np.abs(u).max()))] = 0.0
            sign[:d] = np.sign(u[:d])
            continue
        u = goal
        slope = c + H @ u
        excess = np.where(sign[:d] == 0, np.abs(slope[:d]) - l1, 0.0)
        worst = int(excess.argmax()) if d else 0
        if not d or excess[worst] <= 1e-9 * max(l1, 1e-300) + 1e-13:
            break
        taken = np.flatnonzero(excess > 0) if number < 10 else [worst]
        sign[taken] = -np.sign(slope[taken])
    return u


def _newton_targets(thetas, grad, hess, lam, alpha, total_w) -> tuple[np.ndarray, np.ndarray]:
    """Minimiser of each candidate's quadratic model plus its L1 term, and by how much it lowers the objective."""
    K, d1 = thetas.shape
    d = d1 - 1
    out, gain = thetas.copy(), np.zeros(K)
    for k in range(K):
        l1, l2 = lam[k] * alpha[k], np.r_[np.full(d, lam[k] * (1 - alpha[k])), 0.0]
        H = hess[k] / total_w[k] + np.diag(l2)
        g = grad[k] / total_w[k] + l2 * thetas[k]
        out[k] = minimise_l1_quadratic(H, g - H @ thetas[k], l1, thetas[k])
        step = out[k] - thetas[k]
        gain[k] = -(g @ step + step @ H @ step / 2 + l1 * (np.abs(out[k, :d]).sum() - np.abs(thetas[k, :d]).sum()))
    return out, gain


def _descend(train: DataFrame, features: str, label: str, start: np.ndarray, curvature: np.ndarray | None, groups: np.ndarray,
             cw: np.ndarray, lam: np.ndarray, alpha: np.ndarray, total_w: np.ndarray, mean: np.ndarray, scale: np.ndarray,
             max_passes: int, tol: float, hessian_every: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every candidate's minimum sought from ``start``, the relative gain left, and the last Hessians."""
    K, d1 = start.shape
    thetas = start.copy()
    best = np.full(K, np.inf)
    best_theta = thetas.copy()
    step_from = thetas.copy()
    step_to = thetas.copy()
    shrink = np.ones(K)
    active = np.ones(K, dtype=bool)
    hessians = np.zeros((K, d1, d1)) if curvature is None else curvature.copy()
    stale = np.full(K, curvature is None)
    left = np.full(K, np.inf)  # relative gain still expected of each fit
    for number in range(max_passes):
        ks = np.nonzero(active)[0]
        if ks.size == 0:
            break
        refresh = (number > 0 and number % hessian_every == 0) or bool(stale[ks].any()) or ks.size <= K // 3
        loss, grad, hess = _pass(train, features, label, thetas[ks], groups[ks], cw[ks], mean, scale, refresh)
        if refresh:
            hessians[ks] = hess
            stale[ks] = False
        obj = _objective(loss, thetas[ks], lam[ks], alpha[ks], total_w[ks])
        improved = obj <= best[ks]
        for j, k in enumerate(ks):
            if improved[j]:
                best[k], best_theta[k] = obj[j], thetas[k].copy()
            else:
                # The step overshot: retry a shorter one and refresh the curvature.
                shrink[k] *= 0.5
                stale[k] = True
                if shrink[k] < 1e-6:
                    active[k] = False
                    continue
                thetas[k] = step_from[k] + shrink[k] * (step_to[k] - step_from[k])
        fresh = np.array([k for j, k in enumerate(ks) if improved[j] and active[k]], dtype=int)
        if fresh.size:
            pos = {k: j for j, k in enumerate(ks)}
            idx = [pos[k] for k in fresh]
            target, gain = _newton_targets(thetas[fresh], grad[idx], hessians[fresh], lam[fresh], alpha[fresh],
                                           total_w[fresh])
            left[fresh] = gain / np.maximum(np.abs(best[fresh]), 1e-300)
            done = left[fresh] <= tol
            best_theta[fresh[done]] = target[done]  # the last step changes the objective by less than tol
            active[fresh[done]] = False
            step_from[fresh] = thetas[fresh]
            step_to[fresh] = target
            shrink[fresh] = 1.0
            thetas[fresh] = target
    return best_theta, left, hessians


def telling_rows(train: DataFrame, features: str, label: str, rows: int, n: int, d: int) -> DataFrame:
    """About ``rows`` of the ``n`` rows or fewer, stored, each with the ``row_weight`` with which it stands for the others.

    Half of them are drawn evenly, half by leverage, which is how much a row alone tells about some coefficient. So rows
    that hold a rare level are kept, and no coefficient lacks curvature here that it has over all rows.
    """
    curvature = _pass(train, features, label, np.zeros((1, d + 1)), np.zeros(1), np.ones((1, 2)), np.zeros(d), np.ones(d))[2][0]
    gram = 4.0 * curvature
    size = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    inverse = np.linalg.pinv(gram / np.outer(size, size), rcond=1e-5, hermitian=True)

    @F.pandas_udf("double")
    def chance(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype="float64")
        X = np.hstack([np.stack(vectors.to_numpy()), np.ones((len(vectors), 1))]) / size
        leverage = np.einsum("ij,ij->i", X @ inverse, X)
        return pd.Series(np.minimum(1.0, rows * (np.maximum(leverage, 0.0) / (d + 1) + 1.0 / n) / 2))

    drawn = train.select(features, label, chance(features).alias("chance")).where(F.rand(0) < F.col("chance"))
    return checkpointed(drawn.select(features, label, (1 / F.col("chance")).alias("row_weight")))


def fit_grid(train: DataFrame, features: str, label: str, candidates: list[Candidate],
             mean: np.ndarray | None = None, scale: np.ndarray | None = None, max_passes: int = 100,
             tol: float = 2e-8, hessian_every: int = 4, start_rows: int = 100_000) -> list[tuple[np.ndarray, float]]:
    """Fit every candidate; returns ``(coefficients, intercept)`` on the raw feature columns.

    Hessians are refreshed every ``hessian_every`` passes (after a rejected
    step, and once few candidates are left, in every pass); other passes compute only losses and gradients, which fix
    the optimum, so a lagged Hessian changes the path, not the answer.

    Where there are many more rows than ``start_rows``, about that many ``telling_rows`` are fitted first. They give the other
    fit, which takes every row, its starting points and first Hessians, and so save it most passes; its minimum is the same.

    A fit ends when the best step from it would lower the objective by no more than ``tol`` of its
    value. If one stays further than 1e-6 from that after ``max_passes``, or where no shorter step
    helps, ``RuntimeError`` is raised instead of returning an unfinished fit.
    """
    d = train.select(F.max(F.size(features))).collect()[0][0] or 0
    K, d1 = len(candidates), d + 1
    counts = {r[0]: r[1] for r in train.groupBy(F.col(label).cast("int")).count().collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    mean = np.zeros(d) if mean is None else np.asarray(mean, dtype=np.float64)
    scale = np.ones(d) if scale is None else np.asarray(scale, dtype=np.float64)
    lam = np.array([c.lam for c in candidates], dtype=np.float64)
    alpha = np.array([c.alpha for c in candidates], dtype=np.float64)
    cw = np.array([c.class_weights for c in candidates], dtype=np.float64)
    groups = np.array([1 if c.standardized else 0 for c in candidates])
    total_w = cw[:, 0] * n0 + cw[:, 1] * n1
    thetas = np.zeros((K, d1))
    prior = (n1 * cw[:, 1]) / np.maximum(total_w, 1e-300)
    thetas[:, -1] = np.log(np.clip(prior, 1e-12, 1 - 1e-12) / np.clip(1 - prior, 1e-12, 1))
    rest = (mean, scale, max_passes, tol, hessian_every)
    curvature, every = None, (n0 + n1) // start_rows
    if every > 1:
        few = telling_rows(train, features, label, start_rows, n0 + n1, d)
        seen = {r[0]: r[1] for r in few.groupBy(F.col(label).cast("int")).agg(F.sum("row_weight")).collect()}
        if seen.get(0) and seen.get(1):
            few_w = cw[:, 0] * seen[0] + cw[:, 1] * seen[1]
            thetas, _, curvature = _descend(few, features, label, thetas, None, groups, cw, lam, alpha, few_w, *rest)
            curvature *= (total_w / few_w)[:, None, None]
    best_theta, left, _ = _descend(train, features, label, thetas, curvature, groups, cw, lam, alpha, total_w, *rest)
    if K and left.max() > 1e-6:
        raise RuntimeError(f"{int((left > 1e-6).sum())} of {K} fits have not reached their minimum (relative gain left: {left.max():.1e})")
    out = []
    for k, c in enumerate(candidates):
        w, b = best_theta[k, :-1], float(best_theta[k, -1])
        if c.standardized:
            w, b = w / scale, float(b - np.sum(w * mean / scale))
        out.append((w.copy(), b))
    return out


def probability(features: Column, w: np.ndarray, b: float) -> Column:
    """Sigmoid of the linear score, as a native expression."""
    z = _dot_with(features, _weights(w), F.lit(float(b)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_grid(df: DataFrame, features: str, fits: list[tuple[np.ndarray, float]], keep: list[str]) -> DataFrame:
    """One row per (input row, candidate): ``candidate`` (0-based) and ``probability``, in one pass."""
    scored = df.select(*keep, candidate_scores(F.col(features), fits, link="logistic").alias("_p"))
    return scored.select(*keep, F.posexplode("_p").alias("candidate", "probability"))
