"""Exact k-nearest-neighbour search, voting and distance diagnostics.

Comparing every query with every candidate would take queries x candidates
distances and as many copies of the rows. Most of them can be ruled out:

1. Cuts fitted on a bounded sample of the candidates part all of them into
   cells of about ``train_block_rows`` rows, each with its exact bounding box.
2. Every query is first compared with the cell whose box is nearest. Its k-th
   distance there is its reach: no neighbour can be further away.
3. The query then visits just the cells whose boxes are within reach, where
   small leaves are ruled out by their boxes in the same way. What is left is
   measured exactly by summed differences, so ties and near-ties keep their order.
4. A ``row_number`` window per query over the survivors gives the top ``k``.

Boxes suit rows with indicator columns well, as most of these are constant in
a cell. The cuts only decide how much is ruled out, never the result. Cells with
many queries or many equal candidates are shared out by hash, so that no task
sees more than a bounded block of each. Rows travel and rest packed: most of their
columns have few values, so they take a small part of their size. Several metrics are computed in the same
pass, and a sweep over ``k`` reuses one search at the largest ``k``.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakless.operators.quantiles import values_at_ranks
from leakless.sources.tables import checkpointed

METRICS = ("euclidean", "manhattan")
NEIGHBOR_SCHEMA = "query_id long, metric string, rank int, train_id long, distance double, train_label int"
_SAMPLE = 65_536  # candidates from which the cuts between cells are drawn
_MAX_TASKS = 4096
_HELD_ROWS, _PACK_ROWS = 131_072, 4096  # rows that a task sorts into cells at a time, and the most that are packed together


def _block_count(n: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n / rows_per_block))


def _euclidean_top_k(q: np.ndarray, t: np.ndarray, tids: np.ndarray, k: int, chunk_elems: int = 4_000_000):
    """Exact Euclidean top ``k`` per query: BLAS preselection, then direct differences.

    ``|q|² + |t|² - 2 q·t`` ranks candidates fast but with rounding error of
    order ``d·eps·(|q|² + |t|²)``.  Every candidate within a margin far above
    twice that error of the k-th smallest estimate is kept, and only those are
    measured exactly (summed squared differences), so ties and near-ties are
    ordered exactly as the direct computation orders them.
    """
    nq, nt = q.shape[0], t.shape[0]
    qn = np.einsum("ij,ij->i", q, q)
    tn = np.einsum("ij,ij->i", t, t)
    tn_max = float(tn.max(initial=0.0))
    step = max(1, chunk_elems // max(1, nt))
    out_rows, out_idx, out_dist = [], [], []
    for s in range(0, nq, step):
        block = q[s:s + step]
        d2 = qn[s:s + step, None] + tn[None, :] - 2.0 * (block @ t.T)
        for i in range(block.shape[0]):
            row = d2[i]
            if nt <= k:
                cand = np.arange(nt)
            else:
                kth = np.partition(row, k - 1)[k - 1]
                margin = 1e-9 * (qn[s + i] + tn_max) + 1e-12
                cand = np.nonzero(row <= kth + margin)[0]
            diff = t[cand] - block[i]
            exact = np.sqrt(np.einsum("ij,ij->i", diff, diff))
            order = np.lexsort((tids[cand], exact))[:k]
            out_rows.append(np.full(len(order), s + i))
            out_idx.append(cand[order])
            out_dist.append(exact[order])
    return np.concatenate(out_rows), np.concatenate(out_idx), np.concatenate(out_dist)


def _manhattan_top_k(q: np.ndarray, t: np.ndarray, tids: np.ndarray, k: int, chunk_elems: int = 262_144):
    """Exact Manhattan top ``k`` per query: float32 preselection, then float64 sums.

    Distances are first accumulated one dimension at a time in float32 over
    cache-sized blocks.  Their error is below ``d·2⁻²³·(|q|₁ + |t|₁)``; every
    candidate within a margin well above twice that of the k-th smallest
    estimate is re-measured in float64, so the final order is exact.
    """
    nq, nt = q.shape[0], t.shape[0]
    d = q.shape[1]
    q32 = q.astype(np.float32)
    tT = np.ascontiguousarray(t.T.astype(np.float32))
    q1 = np.abs(q).sum(axis=1)
    t1_max = float(np.abs(t).sum(axis=1).max(initial=0.0))
    slack = max(1e-4, 4.0 * d * 2.0 ** -23)
    step = max(1, chunk_elems // max(1, nt))
    out_rows, out_idx, out_dist = [], [], []
    acc = np.empty((step, nt), dtype=np.float32)
    tmp = np.empty((step, nt), dtype=np.float32)
    for s in range(0, nq, step):
        block = q32[s:s + step]
        c = block.shape[0]
        a, b = acc[:c], tmp[:c]
        a.fill(0.0)
        for j in range(d):
            np.subtract(block[:, j:j + 1], tT[j][None, :], out=b)
            np.abs(b, out=b)
            a += b
        for i in range(c):
            row = a[i]
            if nt <= k:
                cand = np.arange(nt)
            else:
                kth = float(np.partition(row, k - 1)[k - 1])
                cand = np.nonzero(row <= kth + slack * (q1[s + i] + t1_max) + 1e-12)[0]
            exact = np.abs(t[cand] - q[s + i]).sum(axis=1)
            order = np.lexsort((tids[cand], exact))[:k]
            out_rows.append(np.full(len(order), s + i))
            out_idx.append(cand[order])
            out_dist.append(exact[order])
    return np.concatenate(out_rows), np.concatenate(out_idx), np.concatenate(out_dist)


def divide(points: np.ndarray, rows: int) -> list[tuple]:
    """Cuts that part ``points`` into leaves of at most ``rows`` rows, unless these are all equal.

    A node is ``(dimension, cut, below, above)``; values up to the cut go below. A leaf is ``(-1, number, 0, 0)``.
    """
    nodes: list = [None]
    todo, leaves = [(0, points)], 0
    while todo:
        at, part = todo.pop()
        widest = int(part.var(axis=0).argmax()) if len(part) > rows else 0
        x = part[:, widest]
        if len(part) <= rows or x.min() == x.max():
            nodes[at] = (-1, leaves, 0, 0)
            leaves += 1
            continue
        cut = float(np.partition(x, len(x) // 2)[len(x) // 2])
        if cut == x.max():
            cut = float(x[x < cut].max())
        nodes[at] = (widest, cut, len(nodes), len(nodes) + 1)
        todo += [(len(nodes), part[x <= cut]), (len(nodes) + 1, part[x > cut])]
        nodes += [None, None]
    return nodes


def leaf_of(nodes: list[tuple], points: np.ndarray) -> np.ndarray:
    """The number of the leaf that each point falls in."""
    out = np.zeros(len(points), dtype=np.int32)
    todo = [(0, np.arange(len(points)))]
    while todo:
        at, rows = todo.pop()
        dim, cut, below, above = nodes[at]
        if dim < 0:
            out[rows] = cut
        elif len(rows):
            low = points[rows, dim] <= cut
            todo += [(below, rows[low]), (above, rows[~low])]
    return out


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray, metric: str) -> np.ndarray:
    """The least distance from each point to each box, a little short of it so that rounding never hides a row."""
    out = np.empty((len(points), len(low)))
    step = max(1, 131_072 // max(1, len(low)))
    for s in range(0, len(points), step):
        total = np.zeros((len(points[s:s + step]), len(low)))
        for j in range(points.shape[1]):
            x = points[s:s + step, j:j + 1]
            gap = np.maximum(low[:, j] - x, x - high[:, j])
            np.maximum(gap, 0.0, out=gap)
            total += gap * gap if metric == "euclidean" else gap
        out[s:s + step] = np.sqrt(total) if metric == "euclidean" else total
    return out * (1 - 1e-9) - 1e-9


def _measured(q: np.ndarray, t: np.ndarray, iq: np.ndarray, it: np.ndarray, metric: str) -> np.ndarray:
    """Exact distances between the rows ``iq`` of ``q`` and ``it`` of ``t``, some pairs at a time."""
    out = np.empty(len(iq))
    for s in range(0, len(iq), 65_536):
        diff = t[it[s:s + 65_536]] - q[iq[s:s + 65_536]]
        out[s:s + 65_536] = np.sqrt(np.einsum("ij,ij->i", diff, diff)) if metric == "euclidean" else np.abs(diff).sum(axis=1)
    return out


def _top_k_within(q: np.ndarray, t: np.ndarray, tids: np.ndarray, reach: np.ndarray, k: int, metric: str,
                  leaf_rows: int = 256, chunk_elems: int = 4_000_000):
    """Top ``k`` per query among the candidates no further than the query's ``reach``, exact.

    Candidates are parted into small leaves. A leaf is measured only for the queries that reach its box: roughly at
    first, over the dimensions in which it has any width, then exactly for the candidates that may be within reach.
    """
    leaf = leaf_of(divide(t, leaf_rows), t)
    order = np.argsort(leaf, kind="stable")
    t, tids = t[order], tids[order]
    starts = np.flatnonzero(np.r_[True, np.diff(leaf[order]) > 0])
    ends = np.r_[starts[1:], len(t)]
    low, high = np.minimum.reduceat(t, starts), np.maximum.reduceat(t, starts)
    out = []
    step = max(1, chunk_elems // len(t))
    for s in range(0, len(q), step):
        block, within = q[s:s + step], reach[s:s + step]
        near = box_distances(block, low, high, metric) <= within[:, None]
        pairs = []
        for j in np.flatnonzero(near.any(axis=0)):
            rows, cell = np.flatnonzero(near[:, j]), slice(starts[j], ends[j])
            flat = low[j] == high[j]
            a, b = block[rows][:, ~flat], t[cell][:, ~flat]
            offset = np.abs(block[rows][:, flat] - low[j, flat])
            if metric == "euclidean":
                squares, others = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
                rough = (squares + np.einsum("ij,ij->i", offset, offset))[:, None] + others - 2.0 * (a @ b.T)
                limit = within[rows] ** 2 * (1 + 1e-9) + 1e-9 * (squares + others.max()) + 1e-12
            else:
                # Roughly in single precision; the limit allows for far more than its rounding.
                rough = np.repeat(offset.sum(axis=1, dtype=np.float32)[:, None], len(b), axis=1).astype(np.float32)
                gap = np.empty_like(rough)
                for x, y in zip(np.ascontiguousarray(a.T, dtype=np.float32), np.ascontiguousarray(b.T, dtype=np.float32), strict=True):
                    np.subtract(x[:, None], y, out=gap)
                    rough += np.abs(gap, out=gap)
                size = np.abs(a).sum(axis=1) + np.abs(b).sum(axis=1).max() + offset.sum(axis=1)
                limit = within[rows] * (1 + 1e-6) + (t.shape[1] + 4) * 2.0 ** -22 * size + 1e-9
            i, c = np.nonzero(rough <= limit[:, None])
            pairs.append((rows[i], c + starts[j]))
        if pairs:
            iq, it = (np.concatenate(p) for p in zip(*pairs, strict=True))
            distance = _measured(block, t, iq, it, metric)
            best = np.lexsort((tids[it], distance, iq))
            iq, it, distance = iq[best], it[best], distance[best]
            first = np.flatnonzero(np.r_[True, np.diff(iq) > 0]) if len(iq) else np.array([], dtype=int)
            place = np.arange(len(iq)) - np.repeat(first, np.diff(np.r_[first, len(iq)]))
            keep = place < k
            out.append((iq[keep] + s, order[it[keep]], distance[keep]))
    if not out:
        return np.array([], dtype=int), np.array([], dtype=int), np.array([])
    return tuple(np.concatenate(p) for p in zip(*out, strict=True))


def pack(whole: np.ndarray, real: np.ndarray) -> bytes:
    """Rows of whole numbers and of fractions as few bytes, without loss.

    Columns stand one after another, and fractions are written as places in the list of their distinct values.
    """
    values, places = np.unique(real, return_inverse=True)
    places = places.reshape(real.shape).T.astype(np.min_scalar_type(len(values)))
    digits = np.ascontiguousarray(whole, dtype=np.int64).view(np.uint8).T
    head = np.array([len(real), whole.shape[1], real.shape[1], len(values)], dtype=np.int64)
    return zlib.compress(b"".join(x.tobytes() for x in (head, values.astype(np.float64), digits, places)), 1)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What ``pack`` was given."""
    data = zlib.decompress(data)
    rows, wholes, reals, n = (int(x) for x in np.frombuffer(data, np.int64, 4))
    values = np.frombuffer(data, np.float64, n, 32)
    digits = np.frombuffer(data, np.uint8, rows * wholes * 8, 32 + 8 * n)
    places = np.frombuffer(data, np.min_scalar_type(n), rows * reals, 32 + 8 * n + len(digits))
    return np.ascontiguousarray(digits.reshape(wholes * 8, rows).T).view(np.int64), values[places.reshape(reals, rows).T]


def _packed(df: DataFrame, whole: list[str], real: list[str]) -> DataFrame:
    """The rows of ``df`` by ``cell``, some thousands in each ``data``, with their number ``n`` and the box of their ``features``.

    ``data`` holds the columns ``whole``, then ``real`` and the features.
    """
    def packs(held):
        cells, wholes, reals = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(cells, kind="stable")
        ends = np.r_[np.flatnonzero(np.diff(cells[order])) + 1, len(order)]
        runs = [order[s:min(s + _PACK_ROWS, end)] for start, end in zip(np.r_[0, ends[:-1]], ends, strict=True) for s in range(start, end, _PACK_ROWS)]
        boxes = [reals[r, len(real):] for r in runs]
        return pd.DataFrame({"cell": [cells[r[0]] for r in runs], "n": [len(r) for r in runs], "low": [b.min(axis=0) for b in boxes],
                             "high": [b.max(axis=0) for b in boxes], "data": [pack(wholes[r], reals[r]) for r in runs]})

    def gather(batches):
        held, n = [], 0
        for pdf in batches:
            if len(pdf):
                vectors = np.stack(pdf["features"].to_numpy()).astype(np.float64)
                held.append((pdf["cell"].to_numpy(), pdf[whole].to_numpy(dtype=np.int64), np.hstack([pdf[real].to_numpy(dtype=np.float64), vectors])))
                n += len(pdf)
            if n >= _HELD_ROWS:
                yield packs(held)
                held, n = [], 0
        if held:
            yield packs(held)

    return df.select("cell", *whole, *real, "features").mapInPandas(gather, "cell int, n long, low array<double>, high array<double>, data binary")


def _unpacked(packs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate(x) for x in zip(*map(unpack, packs["data"]), strict=True))


def _cell_search(k: int, metrics: tuple[str, ...]):
    def search(queries: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or train.empty:
            return pd.DataFrame(columns=["row", "query_id", "metric", "train_id", "distance", "train_label"])
        (asked, q), (known, t) = _unpacked(queries), _unpacked(train)
        q, reach = np.ascontiguousarray(q[:, len(metrics):]), q[:, :len(metrics)]
        parts = []
        for i, metric in enumerate(metrics):
            iq, it, dd = _top_k_within(q, t, known[:, 0], reach[:, i], k, metric)
            parts.append(pd.DataFrame({
                "row": asked[iq, 0], "query_id": asked[iq, 1], "metric": metric, "train_id": known[it, 0], "distance": dd,
                "train_label": known[it, 1].astype(np.int32)}))
        return pd.concat(parts, ignore_index=True)
    return search


def _by_cell(queries: DataFrame, train: DataFrame, sizes: dict[int, int], query_rows: int, train_rows: int, reach: tuple[str, ...] = ()):
    """Queries and packed candidates of each ``cell`` that has queries, cogrouped in blocks of bounded size.

    ``sizes`` are the candidates of each cell. Queries that have a ``reach`` meet every part of their cell's candidates,
    others a single part.
    """
    # Stored, as the blocks are planned from their number and rows would get other numbers when read anew.
    packs = checkpointed(_packed(queries, ["row", "id"], list(reach)).drop("low", "high"))
    counts = {r["cell"]: r["n"] for r in packs.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    shares = [(c, _block_count(sizes[c], train_rows), _block_count(n, query_rows)) for c, n in counts.items()]
    plan = F.broadcast(train.sparkSession.createDataFrame(shares, "cell int, parts int, blocks int"))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    share = lambda count, *more: F.pmod(F.xxhash64("data", *more), F.col(count)).cast("int")
    q = packs.join(plan, "cell").withColumn("block", share("blocks")).withColumn("part", each("parts") if reach else share("parts", F.lit(1)))
    t = train.join(plan, "cell").withColumn("part", share("parts")).withColumn("block", each("blocks"))
    # Distance work is heavy per byte shuffled, so the partitioning is explicit:
    # adaptive execution would otherwise merge the small-looking blocks into one task.
    keys, tasks = ["cell", "part", "block"], max(1, min(_MAX_TASKS, sum(p * b for _, p, b in shares)))
    return q.select(*keys, "data").repartition(tasks, *keys).groupBy(*keys).cogroup(
        t.select(*keys, "data").repartition(tasks, *keys).groupBy(*keys))


def _celled(train: DataFrame, n: int, rows: int) -> tuple[DataFrame, dict[int, int], np.ndarray, np.ndarray]:
    """``train`` packed by ``cell``, the size of each cell, and the lowest and highest values of all cells by number."""
    every = max(1, n // _SAMPLE)
    sample = train.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("features").toPandas()["features"]
    nodes = divide(np.stack(sample.to_numpy()), max(1, rows * len(sample) // n)) if len(sample) else [(-1, 0, 0, 0)]

    @F.pandas_udf("int")
    def cell(features: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(nodes, np.stack(features.to_numpy())) if len(features) else [], dtype="int32")

    packs = checkpointed(_packed(train.withColumn("cell", cell("features")), ["id", "label"], []))
    found = (packs.select("cell", "n", F.posexplode(F.arrays_zip("low", "high")).alias("dim", "x")).groupBy("cell", "dim")
             .agg(F.min("x.low").alias("low"), F.max("x.high").alias("high"), F.sum("n").alias("n")).toPandas())
    cells, dims = sum(node[0] < 0 for node in nodes), int(found["dim"].max()) + 1
    low, high = np.full((cells, dims), np.inf), np.full((cells, dims), np.inf)  # an empty cell is infinitely far away
    low[found["cell"], found["dim"]], high[found["cell"], found["dim"]] = found["low"], found["high"]
    return packs.drop("low", "high"), {int(c): int(size) for c, size in zip(found["cell"], found["n"], strict=True)}, low, high


def knn_join(queries: DataFrame, train: DataFrame, k: int, metrics: tuple[str, ...] = ("euclidean",),
             query_id: str = "row_id", train_id: str = "row_id", features: str = "features",
             label: str = "label", query_block_rows: int = 8192, train_block_rows: int = 8192,
             n_train: int | None = None) -> DataFrame:
    """The exact ``k`` nearest training rows of every query row, per metric.

    Returns ``query_id, metric, rank, train_id, distance, train_label`` with
    ``rank`` 1..min(k, train rows); ties in distance go to the smaller train id.
    """
    for m in metrics:
        if m not in METRICS:
            raise ValueError(f"unknown metric {m!r}")
    nt = n_train if n_train is not None else train.count()
    if nt == 0:
        return train.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA)
    t, sizes, low, high = _celled(train.select(F.col(train_id).alias("id"), F.col(features).alias("features"), F.col(label).cast("int").alias("label")),
                                  nt, train_block_rows)
    q = queries.select(F.col(query_id).alias("id"), F.col(features).alias("features"), F.monotonically_increasing_id().alias("row"))
    full = np.array([c for c, n in sizes.items() if n >= k] or list(sizes))
    filled = np.isfinite(low).all(axis=1)
    searches = {"euclidean": _euclidean_top_k, "manhattan": _manhattan_top_k}

    @F.pandas_udf("int")
    def nearest_cell(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype="int32")
        return pd.Series(full[box_distances(np.stack(vectors.to_numpy()), low[full], high[full], metrics[0]).argmin(axis=1)], dtype="int32")

    def cells_within_reach(near: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if near.empty:
            return pd.DataFrame(columns=["row", "id", "features", *metrics, "cells"])
        asked, points = _unpacked(near)
        known, others = _unpacked(candidates) if len(candidates) else (np.empty((0, 2)), np.empty((0, 0)))
        out, within = {"row": asked[:, 0], "id": asked[:, 1], "features": list(points)}, np.zeros((len(points), len(low)), dtype=bool)
        for m in metrics:
            out[m] = searches[m](points, others, known[:, 0], k)[2][k - 1::k] if len(others) >= k else np.full(len(points), np.inf)
            within |= box_distances(points, low, high, m) <= out[m][:, None]
        return pd.DataFrame(out | {"cells": [np.flatnonzero(row & filled) for row in within]})

    train_rows = 4 * train_block_rows  # only cells of many equal candidates are larger
    kinds = ", ".join(f"{m} double" for m in metrics)
    visits = (_by_cell(q.withColumn("cell", nearest_cell("features")), t, sizes, query_block_rows, train_rows)
              .applyInPandas(cells_within_reach, f"row long, id long, features array<double>, {kinds}, cells array<int>"))
    local = (_by_cell(visits.withColumn("cell", F.explode("cells")).drop("cells"), t, sizes, query_block_rows, train_rows, tuple(metrics))
             .applyInPandas(_cell_search(k, tuple(metrics)), "row long, query_id long, metric string, train_id long, distance double, train_label int"))
    w = Window.partitionBy("row", "metric").orderBy("distance", "train_id")
    return (local.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("query_id", "metric", "rank", "train_id", "distance", "train_label"))


def vote(neighbors: DataFrame, ks: list[int]) -> DataFrame:
    """Unweighted binary majority vote for each ``k``: 1 when more than half the neighbours are 1.

    A tied vote predicts 0.  Returns ``query_id, metric, k, prediction``;
    a query with fewer than ``k`` candidates votes over all it has.
    """
    aggs = []
    for k in ks:
        inside = F.col("rank") <= k
        aggs += [F.sum(F.when(inside, F.col("train_label")).otherwise(0)).alias(f"p{k}"),
                 F.sum(inside.cast("int")).alias(f"c{k}")]
    per_query = neighbors.groupBy("query_id", "metric").agg(*aggs)
    stacked = per_query.select("query_id", "metric", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), (2 * F.col(f"p{k}") > F.col(f"c{k}")).cast("int").alias("prediction"))
        for k in ks])).alias("v"))
    return stacked.select("query_id", "metric", "v.k", "v.prediction")


def sample_distance_summary(train: DataFrame, sample_vectors: list[tuple[int, list[float]]],
                            features: str = "features", nearest_rank: int = 1) -> DataFrame:
    """Euclidean distance summary from each of a fixed, small sample of query vectors to every train row.

    Distances are measured once and stored, one array for each train row. Per sample the job returns the
    ``nearest_rank``-th smallest, exact median and largest, found by counting ranges of distances.
    """
    schema = "query_id long, nearest double, median double, farthest double"
    if not sample_vectors:
        return train.sparkSession.createDataFrame([], schema)
    points = np.array([v for _, v in sample_vectors], dtype=np.float64)

    @F.pandas_udf("array<double>")
    def distances(vectors: pd.Series) -> pd.Series:
        total = np.zeros((len(vectors), len(points)))
        if len(vectors):
            for x, t in zip(points.T, np.stack(vectors.to_numpy()).T, strict=True):
                total += (x - t[:, None]) ** 2
        return pd.Series(list(np.sqrt(total)), dtype=object)

    measured = checkpointed(train.select(distances(features).alias("all"))).select(F.posexplode("all").alias("place", "value"))
    ids = F.array(*[F.lit(int(i)) for i, _ in sample_vectors])
    middle = lambda n: ((n - 1) // 2, n // 2)
    wanted = lambda _, n: {r for r in (nearest_rank - 1, *middle(n), n - 1) if r < n}
    sizes, found = values_at_ranks(measured.select(ids[F.col("place")].alias("query_id"), "value"), ["query_id"], wanted, [0.0, 0.5, 1.0])
    rows = [(group[0], found[group][nearest_rank - 1], sum(found[group][r] for r in middle(n)) / 2, found[group][n - 1])
            for group, n in sizes.items() if n >= nearest_rank]
    return train.sparkSession.createDataFrame(rows, schema)
