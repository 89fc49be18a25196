"""Fits compared with NumPy on awkward data, and readers, caches and restarts that must notice their input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakless import session
from leakless.operators import linear, logistic, metrics
from leakless.plans import cars, loans
from leakless.sources.tables import checkpointed, read_csv


def test_least_squares_keeps_columns_of_small_variance(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(2e5, 1e5, 400), rng.normal(0.01, 0.003, 400), np.full(400, 7.3)])
    y = 0.1 * x[:, 0] + 4e6 * x[:, 1] + rng.normal(0, 10, 400)
    gram = linear.dense_gram(spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "f array<double>, y double"), "f", "y")
    w, b = linear.ols_min_norm(gram)
    expected = np.linalg.lstsq(np.column_stack([x[:, :2], np.ones(400)]), y, rcond=None)[0]
    np.testing.assert_allclose([*w, b], [*expected[:2], 0.0, expected[2]], rtol=1e-6, atol=1e-9)


def test_encoding_comparison_equals_numpy(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wf = session.shared(spark, cars.CarWorkflow, folder)
    found = {r["strategy"]: r for r in cars.car_high_cardinality_comparison(spark, folder).collect()}
    rows = wf.rows.toPandas()
    train, val = rows[rows.split == "train"], rows[rows.split == "validation"]
    share, mean, n = train.model.value_counts(normalize=True), train.groupby("model").price.mean(), train.model.value_counts()
    overall = train.price.mean()
    levels = sorted({m if n.get(m, 0) >= 50 else "__RARE__" for m in train.model})
    smooth = (mean * n + 10 * overall) / (n + 10)
    encodings = {
        "frequency": lambda d: d.model.map(share).fillna(0).to_numpy()[:, None],
        "smoothed_target": lambda d: d.model.map(smooth).fillna(overall).to_numpy()[:, None],
        "rare_onehot": lambda d: np.stack([(d.model.where(d.model.map(n).fillna(0) >= 50, "__RARE__") == level).to_numpy(float) for level in levels], axis=1),
    }
    for name, encode in encodings.items():
        design = lambda d: np.column_stack([d[cars.NUMERIC].to_numpy(float), encode(d)])
        x, v = design(train), design(val)
        centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-12)
        w = np.linalg.lstsq((x - centre) / scale, train.price.to_numpy(float) - overall, rcond=1e-10)[0]
        error = overall + (v - centre) / scale @ w - val.price.to_numpy(float)
        assert found[name]["val_mae"] == pytest.approx(np.abs(error).mean(), rel=1e-6), name
        assert found[name]["val_rmse"] == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-6), name


def test_penalised_logistic_fits_reach_their_minimum(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=(800, 3)), rng.normal(100, 30, 800), rng.integers(0, 2, 800), np.zeros(800)])
    x[:, 2] = x[:, 0] + 0.05 * x[:, 2]  # nearly the same column twice
    y = (rng.random(800) < 1 / (1 + np.exp(-(x[:, 0] - 0.02 * (x[:, 3] - 100) - 1)))).astype(int)
    df = spark.createDataFrame([(r.tolist(), int(v)) for r, v in zip(x, y)], "f array<double>, y int")
    candidates = [logistic.Candidate(lam, alpha, (1.0, 1.0)) for lam in (1e-5, 1e-3, 1e-2) for alpha in (0.0, 0.5, 1.0)]
    fits = logistic.fit_grid(df, "f", "y", candidates)
    for c, (w, b) in zip(candidates, fits, strict=True):
        def value(w, b):
            z = x @ w + b
            return (np.logaddexp(0, z) - y * z).mean() + c.lam * (c.alpha * np.abs(w).sum() + (1 - c.alpha) / 2 * (w @ w))
        best, start = value(w, b), value(w, b)
        scale, u, v = x.std(axis=0) + 1e-9, w.copy(), b
        for step in 10.0 ** -np.arange(1, 8):  # no move along any axis, nor along the twin columns, helps
            for move in [*np.eye(6), np.array([1, 0, -1, 0, 0, 0.0])]:
                for side in (1, -1):
                    best = min(best, value(u + side * step * move / scale, v), value(u + side * step * move / scale, v - side * step * (move / scale) @ x.mean(axis=0)))
        assert start - best <= 1e-6 * best


def test_csv_tokens_for_missing_values_leave_numbers_numeric(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c,d\n1,2.5,x,NA\nNA,NaN,null,\n3,4,y,NA\n")
    found = read_csv(spark, str(tmp_path / "t.csv"))
    assert [t for _, t in found.dtypes] == ["bigint", "double", "string", "string"]
    assert [tuple(r) for r in found.collect()] == [(1, 2.5, "x", None), (None, None, None, None), (3, 4.0, "y", None)]


def test_workflows_notice_changed_input(spark, tmp_path):
    class Job:
        tables = ("t",)

        def __init__(self, spark, folder):
            self.spark = spark

    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    first = session.shared(spark, Job, str(tmp_path))
    assert session.shared(spark, Job, str(tmp_path)) is first
    spark.range(4).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert session.shared(spark, Job, str(tmp_path)) is not first


def test_checkpointed_results_are_spread(spark):
    assert checkpointed(spark.range(100).repartition(1)).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://somewhere:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    with pytest.raises(ValueError, match="share"):
        session.checkpoint_root(type("Session", (), {"sparkContext": Context}))


def test_threshold_curve_of_a_worked_example(spark):
    scored = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)], "family string, y int, p double")
    rows = {round(r["threshold"], 2): r for r in loans.threshold_curve(scored, "y", "p", "family").collect()}
    assert len(rows) == 99 and (rows[0.36]["precision"], rows[0.36]["recall"], rows[0.36]["macro_f1"]) == (0.5, 0.5, 0.5)
    assert rows[0.9]["precision"] == rows[0.9]["recall"] == 0


def test_clustered_scores_are_ranked_in_balanced_ranges(spark):
    rng = np.random.default_rng(3)
    p = np.r_[0.5 + 1e-7 * rng.integers(0, 100_000, 8000), 0.0, 1.0]  # nearly all in a millionth part of the range
    y = rng.random(len(p)) < 0.3 + 3e5 * np.clip(p - 0.5, 0, 1e-6)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "y int, p double").withColumn("g", F.lit("x"))
    sizes = [r["count"] for r in metrics.score_ranges(df, "y", "p", ["g"]).groupBy("b").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 2 * min(sizes)
    order = np.argsort(p)
    values, first, counts = np.unique(p[order], return_index=True, return_counts=True)
    rank = np.repeat(first + (counts + 1) / 2, counts)  # mean rank of equal scores
    n = y.sum()
    auc = (rank[y[order]].sum() - n * (n + 1) / 2) / (n * (len(y) - n))
    assert metrics.ranking_metrics(df, "y", "p", by=["g"]).first()["auc"] == pytest.approx(auc, abs=1e-12)
