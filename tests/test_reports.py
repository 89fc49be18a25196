"""Reports of the workflows compared with NumPy and pandas on the smallest tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakless import session
from leakless.operators import linear, logistic, metrics
from leakless.plans import cars, census, loans
from leakless.streaming import loans as loan_streams


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_neighbour_sweep_and_final_test_equal_brute_force(spark, small):
    rows = session.shared(spark, census.CensusWorkflow, small).features().toPandas().sort_values("row_id")
    side = {name: (np.stack(g["features"]), g["label"].to_numpy()) for name, g in rows.groupby("split")}
    x, y = side["train"]

    def scores(split, metric, k):
        queries, truth = side[split]
        distance = np.stack([np.sqrt(((x - q) ** 2).sum(axis=1)) if metric == "euclidean" else np.abs(x - q).sum(axis=1) for q in queries])
        near = np.argsort(distance, axis=1, kind="stable")[:, :k]
        vote = 2 * y[near].sum(axis=1) > k
        tp = (vote & (truth == 1)).sum()
        return (vote == truth).mean(), 2 * tp / max(1, vote.sum() + truth.sum())

    sweep = census.census_knn_sweep(spark, small).collect()
    assert len(sweep) == 20 and sum(r["is_best"] for r in sweep) == 1
    for r in sweep:
        assert (r["accuracy"], r["f1"]) == pytest.approx(scores("validation", r["metric"], r["k"])), (r["metric"], r["k"])
    final, best = census.census_final_test(spark, small).first(), next(r for r in sweep if r["is_best"])
    assert (final["k"], final["metric"]) == (best["k"], best["metric"])
    assert (final["accuracy"], final["f1"]) == pytest.approx(scores("test", best["metric"], best["k"]))


def test_census_leakage_audit_equals_pandas(spark, small):
    wf = session.shared(spark, census.CensusWorkflow, small)
    found = {(r["check"], r["split"], r["feature"]): r["n"] for r in census.census_leakage_audit(spark, small).collect()}
    rows, filled = wf.labelled.toPandas().astype(str), wf.imputed(wf.labelled).toPandas()
    known = set(map(tuple, rows[rows.split == "train"][census.FIELDS].to_numpy()))
    for split in ("validation", "test"):
        assert found["shared_rows", split, None] == sum(tuple(r) in known for r in rows[rows.split == split][census.FIELDS].to_numpy())
        held = filled[filled.split == split]
        new = {c: ~held[c].isin(set(filled[filled.split == "train"][c])) for c in census.CATEGORICAL}
        assert {c: found["unseen_level", split, c] for c in new} == {c: int(v.sum()) for c, v in new.items()}
        assert found["fallback_rows", split, None] == int(np.any(list(new.values()), axis=0).sum())


def test_matrix_check_reports_bad_vectors(spark):
    rows = [("train", [1.0, 2.0]), ("test", [1.0]), ("validation", [1.0, float("nan")])]
    checked = census.matrix_check(spark.createDataFrame(rows, "split string, features array<double>"), ["split"], F.col("split") == "train")
    assert {r["split"]: (r["same_length"], r["any_missing"]) for r in checked.collect()} == {
        "train": (True, False), "test": (False, False), "validation": (True, True)}


def test_price_histogram_equals_numpy(spark, small):
    price = session.shared(spark, cars.CarWorkflow, small).listings.toPandas()["price"].dropna().to_numpy(float)
    found = cars.car_price_histogram(spark, small).toPandas().sort_values("bin")
    for variant, values in (("raw", price), ("log1p", np.log1p(price))):
        own = found[found.variant == variant]
        counts, edges = np.histogram(values, 60)
        np.testing.assert_allclose(own["lower"], edges[:-1], rtol=1e-9)
        assert own["n"].tolist() == counts.tolist()


def test_penalised_price_models_equal_numpy(spark, small):
    wf = session.shared(spark, cars.CarWorkflow, small)
    rows = wf.matrix.toPandas()
    side = {name: (np.stack(g["features"]), g["price"].to_numpy()) for name, g in rows.groupby("split")}
    x, y = side["train"]
    centred, target = x - x.mean(axis=0), y - y.mean()
    found = {(r["family"], r["alpha"], r["split"]): r for r in cars.car_regularization_sweep(spark, small).collect()}
    for alpha in cars.ALPHAS:
        w = np.linalg.solve(centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ target)
        v, truth = side["validation"]
        error = (v - x.mean(axis=0)) @ w + y.mean() - truth
        assert found["ridge", alpha, "validation"]["rmse"] == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-6)
        lasso = next(c["fit"][0] for c in wf.candidates if (c["family"], c["alpha"]) == ("lasso", alpha))
        value = lambda u: ((target - centred @ u) ** 2).mean() / 2 + alpha * np.abs(u).sum()
        exact = logistic.minimise_l1_quadratic(centred.T @ centred / len(y), -centred.T @ target / len(y), alpha, np.zeros(x.shape[1]), free=0)
        assert value(lasso) <= value(exact) * (1 + 1e-6)


def test_unfinished_lasso_is_an_error():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(50, 1)) + 0.01 * rng.normal(size=(50, 5))
    x, y = x - x.mean(axis=0), x[:, 0] - x[:, 3]
    gram = linear.GramStats(50, np.zeros(5), 0.0, x.T @ x, x.T @ y, float(y @ y))
    with pytest.raises(RuntimeError, match="minimum"):
        linear.lasso(gram, 1e-9, max_sweeps=3)


def test_classification_report_of_a_worked_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1)], "y int, p int")
    found = {r["row"]: tuple(r)[1:] for r in metrics.classification_report(df, "y", "p").collect()}
    assert found["0"] == pytest.approx((1.0, 2 / 3, 0.8, 3)) and found["1"] == pytest.approx((0.5, 1.0, 2 / 3, 1))
    assert found["accuracy"][2] == 0.75 and found["macro avg"][0] == 0.75 and found["weighted avg"][0] == 0.875


def test_rule_counts_go_on_after_a_restart(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/loan_applications.parquet")
    inbox = f"{tmp_path}/inbox/loan_applications.parquet"
    for part in rows.randomSplit([0.5, 0.5], seed=1):
        part.write.mode("append").parquet(inbox)
        loan_streams.start_rule_counts(spark, f"{tmp_path}/inbox", f"{tmp_path}/counts", f"{tmp_path}/progress").awaitTermination()
    streamed = spark.read.parquet(f"{tmp_path}/counts").first()
    assert streamed["rows"] == rows.count()
    whole = rows.agg(*loans.rule_counts()).first()
    assert all(streamed[name] == whole[name] for name in loans.RULES)
