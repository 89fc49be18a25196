"""Operators checked against brute-force NumPy versions and small worked examples.

All inputs here are small tables made up for the tests.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leakless.functions import clean, features
from leakless.operators import encode, linear, logistic, metrics, neighbors, quantiles, split


# ---------------------------------------------------------------- splits

def test_largest_remainder_ties_go_to_smaller_label():
    assert split.largest_remainder(3, {0: 1, 1: 1}) == {0: 2, 1: 1}
    assert split.largest_remainder(10, {0: 85, 1: 15}) == {0: 9, 1: 1}
    q = split.largest_remainder(7, {0: 5, 1: 5, 2: 5})
    assert sum(q.values()) == 7 and q == {0: 3, 1: 2, 2: 2}


def test_random_split_sizes_match_integer_quotas(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "rid")
    out = split.random_split3(df, "rid", 0.20, 0.20).groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in out}
    n_test = math.ceil(0.2 * 1003)
    n_val = math.ceil(0.2 * (1003 - n_test))
    assert sizes == {"test": n_test, "validation": n_val, "train": 1003 - n_test - n_val}


def test_stratified_split_ignores_partitioning(spark):
    pdf = pd.DataFrame({"rid": np.arange(500), "y": (np.arange(500) % 7 == 0).astype(int)})
    a = split.stratified_holdout(spark.createDataFrame(pdf), "y", "rid", 0.25)
    b = split.stratified_holdout(spark.createDataFrame(pdf.sample(frac=1, random_state=1)).repartition(7), "y",
                                 "rid", 0.25)
    ra = {r["rid"]: r["split"] for r in a.collect()}
    rb = {r["rid"]: r["split"] for r in b.collect()}
    assert ra == rb
    held = [k for k, v in ra.items() if v == "validation"]
    assert len(held) == 125


def test_ordered_position_matches_global_sort(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "rid")
    got = {r["rid"]: r["_pos"] for r in split.ordered_position(df, "rid").collect()}
    order = sorted(range(3000), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert all(got[i] == p for p, i in enumerate(order))


# ---------------------------------------------------------------- quantiles

def test_exact_quantiles_match_numpy_with_ties(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=701), np.zeros(300), rng.integers(0, 5, 200).astype(float)])
    df = spark.createDataFrame(pd.DataFrame({"g": ["a"] * len(x), "value": x}))
    got = quantiles.exact_quantiles(df, ["g"], [0.1, 0.25, 0.5, 0.75, 0.9], accuracy=100)
    for q in (0.1, 0.25, 0.5, 0.75, 0.9):
        assert got[("a",)][q] == pytest.approx(np.quantile(x, q), abs=1e-12)


def test_exact_quantiles_narrow_wide_brackets(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=3000), np.full(500, 0.25)])
    df = spark.createDataFrame(pd.DataFrame({"g": ["a"] * len(x), "value": x}))
    got = quantiles.exact_quantiles(df, ["g"], [0.1, 0.5, 0.9], accuracy=50, bins=3)
    for q in (0.1, 0.5, 0.9):
        assert got[("a",)][q] == pytest.approx(np.quantile(x, q), abs=1e-12)


def test_exact_quantiles_of_groups_with_a_null_and_extreme_values(spark):
    rows = [(g, v) for g in (None, "a") for v in (-1e308, 1e308, 0.0, 3.0, 3.0, float("inf"))] + [("one", 5.0)]
    got = quantiles.exact_quantiles(spark.createDataFrame(rows, "g string, value double"), ["g"], [0.0, 0.4, 0.5, 0.8], bins=2)
    assert got[None,] == got["a",] == {0.0: -1e308, 0.4: 3.0, 0.5: 3.0, 0.8: 1e308}
    assert set(got["one",].values()) == {5.0}


def test_median_even_count_averages_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    assert quantiles.exact_medians(df, ["v"])["v"] == 3.0


# ---------------------------------------------------------------- encoders and features

def test_target_and_frequency_encodings(spark):
    train = spark.createDataFrame([("a", 1), ("a", 0), ("a", 1), ("b", 0)], "lv string, y int")
    stats = encode.level_stats(train, F.col("lv"), "y")
    g = 0.5
    for m, expect in ((0, (0.666667, 0.0)), (10, (0.538462, 0.454545)), (50, (0.509434, 0.490196))):
        table = {r["level"]: r["encoded"] for r in encode.smoothed_lookup(stats, g, m).collect()}
        assert table["a"] == pytest.approx(expect[0], abs=1e-6)
        assert table["b"] == pytest.approx(expect[1], abs=1e-6)
    rows = spark.createDataFrame([("a",), ("b",), ("zz",)], "lv string")
    freq = encode.level_stats(train, F.col("lv")).select("level", (F.col("n") / 4.0).alias("freq"))
    out = encode.apply_lookup(rows, F.col("lv"), freq, "freq", "f", 0.0)
    assert {r["lv"]: r["f"] for r in out.collect()} == {"a": 0.75, "b": 0.25, "zz": 0.0}
    onehot = rows.select("lv", F.array(*encode.onehot_columns(F.col("lv"), ["a", "b"])).alias("v"))
    assert {r["lv"]: list(r["v"]) for r in onehot.collect()} == {"a": [1.0, 0.0], "b": [0.0, 1.0], "zz": [0.0, 0.0]}


def test_mode_ignores_marker_and_breaks_ties_low(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", "?", "?", "?"]], "c string")
    assert encode.fit_modes(df, ["c"]) == {"c": "a"}
    empty = spark.createDataFrame([("?",), (None,)], "c string")
    assert encode.fit_modes(empty, ["c"]) == {"c": "Unknown"}


def test_standardize_ddof(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    for ddof, expect in ((0, 1.224745), (1, 1.0)):
        m, s = encode.fit_mean_std(df, {"x": F.col("x")}, ddof=ddof)["x"]
        val = spark.range(1).select(encode.standardize(F.lit(3.0), m, s).alias("z")).collect()[0]["z"]
        assert val == pytest.approx(expect, abs=1e-6)


def test_yes_no_codes_and_buckets(spark):
    df = spark.createDataFrame([(" y ",), ("0",), ("1",), ("T",), (None,)], "f string")
    assert [r[0] for r in df.select(clean.normalize_yes_no(F.col("f"))).collect()] == ["Y", "N", "Y", "OTHER",
                                                                                      "MISSING"]
    codes = spark.createDataFrame([(451120,), (0,), (None,)], "n long")
    assert [r[0] for r in codes.select(features.code_prefix(F.col("n"), 10000)).collect()] == ["45", "UNK", "UNK"]
    amounts = spark.createDataFrame([(v,) for v in [-5.0, None, 50000.0, 50001.0, 1000000.0, 1000001.0]],
                                    "a double")
    got = [r[0] for r in amounts.select(features.right_closed_bucket(F.col("a"), features.SIZE_EDGES, -1.0))
           .collect()]
    assert got == [0, 0, 0, 1, 3, 4]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-2.0,), (5.0,)], "x double")
    assert [r[0] for r in df.select(clean.clip(F.col("x"), 0.0, 1.0)).collect()] == [None, 0.0, 1.0]


# ---------------------------------------------------------------- neighbours

def _brute_knn(q, t, tid, k, metric):
    out = {}
    for i, row in enumerate(q):
        diff = t - row
        d = np.sqrt((diff * diff).sum(1)) if metric == "euclidean" else np.abs(diff).sum(1)
        order = np.lexsort((tid, d))[:k]
        out[i] = [(int(tid[j]), float(d[j])) for j in order]
    return out


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_blocked_knn_equals_brute_force(spark, metric):
    rng = np.random.default_rng(7)
    t = rng.integers(0, 3, size=(300, 4)).astype(float)  # many exact ties
    q = rng.integers(0, 3, size=(70, 4)).astype(float)
    tid = np.arange(1000, 1300)
    train = spark.createDataFrame(pd.DataFrame({"row_id": tid, "features": list(t), "label": tid % 2}))
    queries = spark.createDataFrame(pd.DataFrame({"row_id": np.arange(70), "features": list(q)}))
    got = neighbors.knn_join(queries, train, 7, (metric,), query_block_rows=16, train_block_rows=64)
    expect = _brute_knn(q, t, tid, 7, metric)
    rows = got.collect()
    assert len(rows) == 70 * 7
    for r in rows:
        tid_e, d_e = expect[r["query_id"]][r["rank"] - 1]
        assert r["train_id"] == tid_e and r["distance"] == pytest.approx(d_e, abs=1e-12)


def test_knn_compares_queries_with_near_cells_only(spark, monkeypatch):
    rng = np.random.default_rng(5)
    places = 1000.0 * np.arange(8)[:, None]  # groups of rows far from each other
    t = np.concatenate([p + rng.normal(size=(100, 3)) for p in places])
    q = np.concatenate([p + rng.normal(size=(20, 3)) for p in places])
    train = spark.createDataFrame(pd.DataFrame({"row_id": np.arange(800), "features": list(t), "label": 0}))
    queries = spark.createDataFrame(pd.DataFrame({"row_id": np.arange(160), "features": list(q)}))
    sent, by_cell = [], neighbors._by_cell

    def counted(queries, *rest):
        sent.append(queries.count())
        return by_cell(queries, *rest)

    monkeypatch.setattr(neighbors, "_by_cell", counted)
    got = neighbors.knn_join(queries, train, 5, train_block_rows=100).collect()
    assert sent[0] == 160 and sent[1] < 160 * 3  # of at least eight cells
    expect = _brute_knn(q, t, np.arange(800), 5, "euclidean")
    assert len(got) == 800 and all(expect[r["query_id"]][r["rank"] - 1][0] == r["train_id"] for r in got)


@pytest.mark.parametrize("k", [4, 150])
def test_knn_with_many_equal_candidates(spark, k):
    t = np.repeat([[0.0, 0.0], [0.0, 3.0], [5.0, 1.0]], [200, 5, 3], axis=0)
    q = np.array([[0.0, 0.0], [5.0, 1.0], [90.0, 0.0]])
    train = spark.createDataFrame(pd.DataFrame({"row_id": np.arange(208), "features": list(t), "label": 1}))
    queries = spark.createDataFrame(pd.DataFrame({"row_id": np.arange(3), "features": list(q)}))
    got = neighbors.knn_join(queries, train, k, ("manhattan",), train_block_rows=10).collect()
    expect = _brute_knn(q, t, np.arange(208), k, "manhattan")
    assert len(got) == 3 * k and all(expect[r["query_id"]][r["rank"] - 1] == (r["train_id"], r["distance"]) for r in got)


def test_packed_rows_are_small_and_come_back_whole():
    rng = np.random.default_rng(3)
    real = np.hstack([rng.normal(size=(500, 1)), rng.choice([-0.3, 2.7], size=(500, 60), p=[0.95, 0.05])])
    real[0, 0] = np.inf
    whole = rng.integers(-2 ** 62, 2 ** 62, size=(500, 2))
    data = neighbors.pack(whole, real)
    back = neighbors.unpack(data)
    assert (back[0] == whole).all() and (back[1] == real).all()
    assert len(data) < (whole.nbytes + real.nbytes) / 5


def test_knn_vote_ties_predict_zero(spark):
    train = spark.createDataFrame(pd.DataFrame({"row_id": [1, 2, 3, 4], "label": [0, 1, 1, 0],
                                                "features": [[0.0, 0.0], [3.0, 4.0], [6.0, 0.0], [0.0, 8.0]]}))
    query = spark.createDataFrame(pd.DataFrame({"row_id": [9], "features": [[0.0, 0.0]]}))
    nb = neighbors.knn_join(query, train, 3, ("euclidean", "manhattan"))
    dist = {(r["metric"], r["rank"]): r["distance"] for r in nb.collect()}
    assert [dist[("euclidean", i)] for i in (1, 2, 3)] == [0.0, 5.0, 6.0]
    assert [dist[("manhattan", i)] for i in (1, 2, 3)] == [0.0, 6.0, 7.0]
    votes = {(r["metric"], r["k"]): r["prediction"] for r in neighbors.vote(nb, [1, 2, 3]).collect()}
    assert [votes[("euclidean", k)] for k in (1, 2, 3)] == [0, 0, 1]


# ---------------------------------------------------------------- metrics

def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(3.0, 2.0), (5.0, 5.0), (10.0, 12.0)], "y double, p double")
    r = metrics.regression_metrics(df, "y", "p").collect()[0]
    assert (r["mae"], r["rmse"], r["r2"]) == pytest.approx((1.0, 1.290994, 0.807692), abs=1e-6)


def test_ranking_threshold_and_log_loss_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, p double")
    r = metrics.ranking_metrics(df, "y", "p").collect()[0]
    assert r["auc"] == pytest.approx(0.75) and r["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    assert metrics.log_loss(df, "y", "p").collect()[0][0] == pytest.approx(0.472288, abs=1e-6)
    (_, t, f1), = metrics.best_threshold(df, "y", "p")
    assert t == 0.11 and f1 == pytest.approx(0.733333, abs=1e-6)


def test_ranking_metrics_match_brute_force_with_ties(spark):
    rng = np.random.default_rng(11)
    y = rng.integers(0, 2, 600)
    p = np.round(rng.random(600), 2)  # many tied scores
    df = spark.createDataFrame(pd.DataFrame({"y": y, "p": p}))
    r = metrics.ranking_metrics(df, "y", "p").collect()[0]
    pos, neg = p[y == 1], p[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    ap, prev_r = 0.0, 0.0
    for s in sorted(set(p), reverse=True):
        tp = ((p >= s) & (y == 1)).sum()
        fp = ((p >= s) & (y == 0)).sum()
        rec = tp / len(pos)
        ap += (rec - prev_r) * tp / (tp + fp)
        prev_r = rec
    assert r["auc"] == pytest.approx(auc, abs=1e-12)
    assert r["average_precision"] == pytest.approx(ap, abs=1e-12)
    one = metrics.ranking_metrics(df, "y", "p").collect()[0]
    assert one["auc"] == pytest.approx(auc, abs=1e-12)
    assert one["average_precision"] == pytest.approx(ap, abs=1e-12)


def test_threshold_bins_exact_on_decimal_grid(spark):
    df = spark.createDataFrame([(0.29,), (0.57,), (0.99,), (1.0,), (0.0,)], "p double")
    assert [r[0] for r in df.select(metrics.threshold_bins(F.col("p"))).collect()] == [29, 57, 99, 99, 0]


# ---------------------------------------------------------------- linear models

def _design(rng, n=400):
    x1 = rng.normal(size=n) * 1000
    lv = rng.integers(0, 3, n)
    X = np.column_stack([x1, x1 / 1000.0, np.eye(3)[lv], rng.normal(size=n)])
    y = 2 * x1 / 1000 + lv + rng.normal(size=n)
    return X, y


def test_dense_gram_and_min_norm_ols(spark):
    X, y = _design(np.random.default_rng(5))
    df = spark.createDataFrame(pd.DataFrame({"features": list(X), "y": y})).repartition(5)
    g = linear.dense_gram(df, "features", "y")
    Xc, yc = X - X.mean(0), y - y.mean()
    assert np.allclose(g.C, Xc.T @ Xc, rtol=1e-9, atol=1e-6)
    w, b = linear.ols_min_norm(g)
    w_ref = np.linalg.pinv(Xc) @ yc
    assert np.allclose(w, w_ref, rtol=1e-7, atol=1e-9)
    assert b == pytest.approx(y.mean() - X.mean(0) @ w_ref, abs=1e-7)


def test_ridge_and_lasso(spark):
    X, y = _design(np.random.default_rng(6))
    Xc, yc = X - X.mean(0), y - y.mean()
    g = linear.GramStats(len(y), X.mean(0), y.mean(), Xc.T @ Xc, Xc.T @ yc, yc @ yc)
    w, _ = linear.ridge(g, 3.0)
    assert np.allclose(w, np.linalg.solve(Xc.T @ Xc + 3.0 * np.eye(X.shape[1]), Xc.T @ yc))
    fits = linear.lasso_path(g, [0.01, 0.1])
    for a, (w, _) in fits.items():
        grad = Xc.T @ (Xc @ w - yc) / len(y)
        active = w != 0
        assert np.allclose(grad[active], -a * np.sign(w[active]), atol=1e-6)
        assert np.all(np.abs(grad[~active]) <= a + 1e-6)


def test_logistic_grid_starts_from_few_rows(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6000, 4))
    y = (rng.random(6000) < 1 / (1 + np.exp(-x @ [1.0, -2.0, 0.5, 0.0]))).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"features": list(x), "y": y}))
    grid = [logistic.Candidate(lam, alpha, standardized=alpha == 1.0) for lam in (1e-4, 1e-2) for alpha in (0.0, 0.5, 1.0)]
    whole, one_pass = [], logistic._pass

    def counted(train, *rest):
        whole.append(train.count() == 6000)
        return one_pass(train, *rest)

    monkeypatch.setattr(logistic, "_pass", counted)
    expect = logistic.fit_grid(df, "features", "y", grid, tol=1e-12)
    plain = sum(whole)
    whole.clear()
    found = logistic.fit_grid(df, "features", "y", grid, tol=1e-12, start_rows=1000)
    assert 0 < sum(whole) < plain
    for (w, b), (w1, b1) in zip(expect, found, strict=True):
        assert np.allclose(w, w1, atol=1e-5) and b == pytest.approx(b1, abs=1e-5)


def test_logistic_grid_needs_few_passes_with_repeated_rows_and_rare_levels(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(300, 4)), 40, axis=0)
    y = (rng.random(len(x)) < 1 / (1 + np.exp(-x @ [1.0, -2.0, 0.5, 0.0]))).astype(int)
    rare = np.zeros((len(x), 1))
    rare[np.r_[np.flatnonzero(y == 0)[::1000][:4], np.flatnonzero(y == 1)[::1000][:4]]] = 1.0
    df = spark.createDataFrame(pd.DataFrame({"features": list(np.hstack([x, rare])), "y": y})).repartition(4).checkpoint()
    grid = [logistic.Candidate(1e-6, alpha) for alpha in (0.0, 0.5, 1.0)]
    expect = logistic.fit_grid(df, "features", "y", grid, tol=1e-12)
    whole, one_pass = [], logistic._pass

    def counted(train, *rest):
        whole.append(train.count() == len(x))
        return one_pass(train, *rest)

    monkeypatch.setattr(logistic, "_pass", counted)
    found = logistic.fit_grid(df, "features", "y", grid, start_rows=2000)
    assert sum(whole) <= 6
    for (w, b), (w1, b1) in zip(expect, found, strict=True):
        assert np.allclose(w, w1, atol=0.02) and b == pytest.approx(b1, abs=0.02)


def test_logistic_grid_matches_plain_newton_solution(spark):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(500, 3))
    y = (X @ np.array([1.0, -2.0, 0.5]) + rng.logistic(size=500) > 0).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"features": list(X), "y": y})).repartition(3)
    lam = 0.01
    (w, b), (w1, b1) = logistic.fit_grid(df, "features", "y", [logistic.Candidate(lam, 0.0),
                                                             logistic.Candidate(lam, 1.0)])
    theta = np.zeros(4)
    Xa = np.column_stack([X, np.ones(500)])
    reg = np.diag([lam, lam, lam, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-Xa @ theta))
        grad = Xa.T @ (p - y) / 500 + reg @ theta
        hess = (Xa * (p * (1 - p))[:, None]).T @ Xa / 500 + reg
        theta -= np.linalg.solve(hess, grad)
    assert np.allclose(np.append(w, b), theta, atol=1e-5)
    p = 1 / (1 + np.exp(-(X @ w1 + b1)))
    g = X.T @ (p - y) / 500
    active = w1 != 0
    assert np.allclose(g[active], -lam * np.sign(w1[active]), atol=1e-5)


def test_border_keys_of_many_rows_equal_a_full_sort(spark):
    rows = spark.range(40_000).withColumn("y", F.expr("if(id % 7 = 0, 'a', 'b')"))
    keys: dict = {"a": [], "b": []}
    for i in range(40_000):
        keys["a" if i % 7 == 0 else "b"].append(hashlib.md5(f"42:{i}".encode()).hexdigest())
    sizes = {c: len(k) for c, k in keys.items()}
    ranks = {"a": [0, 77, sizes["a"]], "b": [5000, 5001, sizes["b"] - 1]}
    found = split.border_keys(rows, "id", sizes, ranks, "y")
    assert found == {c: {r: sorted(keys[c])[r] for r in ranks[c] if r < sizes[c]} for c in ranks}


def test_grid_metrics_equal_those_of_single_models(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 4, (900, 3)).astype(float)  # few different rows, so many scores tie
    x[:300] += rng.normal(size=(300, 3))
    y = (rng.random(900) < 1 / (1 + np.exp(-x[:, 0] + 1))).astype(int)
    df = spark.createDataFrame([(v.tolist(), int(t)) for v, t in zip(x, y, strict=True)], "f array<double>, y int").repartition(3)
    fits = [(rng.normal(size=3), float(b)) for b in (-1, 0, 2)] + [(np.zeros(3), 0.5)]
    scored = logistic.score_grid(df, "f", fits, ["y"])
    expected = {r["candidate"]: r for r in metrics.ranking_metrics(scored, "y", "probability", ["candidate"]).join(
        metrics.log_loss(scored, "y", "probability", ["candidate"]), "candidate").collect()}
    for range_rows in (1 << 20, 100):
        found = {r["candidate"]: r for r in metrics.grid_metrics(df, "f", "y", fits, range_rows).collect()}
        assert len(found) == 4
        for k, r in found.items():
            assert [r[c] for c in ("auc", "average_precision", "log_loss")] == pytest.approx([expected[k][c] for c in ("auc", "average_precision", "log_loss")], abs=1e-12)


def test_indicators_of_very_many_levels(spark):
    rows = spark.range(200_000).select(F.concat(F.lit("level "), "id").alias("a"), F.expr("if(id % 3 = 0, null, id % 3)").alias("b"))
    positions = encode.level_positions(rows, ["a", "b"], first=5)
    found = {(r["feature"], r["level"]): r["position"] for r in positions.collect()}
    order = [("a", level) for level in sorted(f"level {i}" for i in range(200_000))] + [("b", "1"), ("b", "2")]
    assert found == {name: 5 + i for i, name in enumerate(order)}
    some = spark.createDataFrame([("level 7", 2), ("new", None)], "a string, b long")
    ones = encode.sparse_indicators(some, ["a", "b"], positions).collect()
    assert {r["a"]: [tuple(e) for e in r["entries"]] for r in ones} == {"level 7": [(found["a", "level 7"], 1.0), (found["b", "2"], 1.0)], "new": []}
