"""Feature matrices, fitted models and their reports recomputed with NumPy and pandas on the smallest tables."""

from __future__ import annotations

import glob
import hashlib
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leakless import session
from leakless.functions.clean import finite_or_zero
from leakless.operators import linear, split
from leakless.plans import cars, census, loans


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def car_sides(spark, small):
    """Features and prices of each split as arrays."""
    rows = session.shared(spark, cars.CarWorkflow, small).matrix.toPandas()
    return {name: (np.stack(g["features"]), g["price"].to_numpy(float)) for name, g in rows.groupby("split")}


def least_squares(x, y):
    w = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return w, y.mean() - x.mean(axis=0) @ w


def test_car_matrix_equals_pandas(spark, small, car_sides):
    wf = session.shared(spark, cars.CarWorkflow, small)
    rows = wf.rows.toPandas().sort_values("listing_id")
    train = rows[rows.split == "train"]
    rows = rows.assign(**{c: rows[c].astype(float).fillna(train[c].median()) for c in cars.NUMERIC},
                       **{c: rows[c].fillna("__MISSING__") for c in cars.CATEGORICAL})
    train = rows[rows.split == "train"]
    age, liters = (train.year.max() - rows.year).clip(lower=0), rows.vol_engine / 1000
    made = [rows.year, rows.mileage, rows.vol_engine, age, np.log1p(rows.mileage), liters, age * liters, rows.mileage / (age + 1),
            rows.mark.map(train.groupby("mark").price.mean()).fillna(train.price.mean())]
    made += [rows[c].map(train[c].value_counts(normalize=True)).fillna(0) for c in cars.FREQUENCY]
    x = np.column_stack(made)
    known = x[(rows.split == "train").to_numpy()]
    x = (x - known.mean(axis=0)) / np.where(known.std(axis=0) > 0, known.std(axis=0), 1)
    ones = [(rows[c] == level).to_numpy(float) for c in cars.ONEHOT for level in sorted(train[c].unique())]
    found = np.stack(wf.matrix.orderBy("listing_id").toPandas()["features"])
    assert [*wf.feature_names[:3]] == cars.NUMERIC == ["year", "mileage", "vol_engine"]
    np.testing.assert_allclose(found, np.column_stack([x, *ones]), rtol=1e-8, atol=1e-8)


def test_feature_ablation_equals_numpy(spark, small, car_sides):
    names = session.shared(spark, cars.CarWorkflow, small).feature_names
    dropped = {*cars.ENGINEERED, "mark_price_mean"}
    found = {r["variant"]: r for r in cars.car_feature_ablation(spark, small).collect()}
    (x, y), (v, truth) = car_sides["train"], car_sides["validation"]
    for variant, keep in (("with", range(len(names))), ("without", [i for i, n in enumerate(names) if n not in dropped])):
        w, b = least_squares(x[:, list(keep)], y)
        error = v[:, list(keep)] @ w + b - truth
        assert found[variant]["n_features"] == len(keep)
        assert (found[variant]["val_mae"], found[variant]["val_rmse"]) == pytest.approx((np.abs(error).mean(), (error ** 2).mean() ** 0.5), rel=1e-6)


def test_selected_car_model_and_its_reports(spark, small, car_sides):
    wf = session.shared(spark, cars.CarWorkflow, small)
    v, truth = car_sides["validation"]
    errors = [np.sqrt(((v @ c["fit"][0] + c["fit"][1] - truth) ** 2).mean()) for c in wf.candidates]
    assert wf.selected == int(np.argmin(errors))
    for r in cars.car_model_selection(spark, small).collect():
        own = [e for c, e in zip(wf.candidates, errors, strict=True) if c["family"] == r["family"]]
        assert r["family_best"] == (r["val_rmse"] == pytest.approx(min(own), rel=1e-12))
    w, b = wf.candidates[wf.selected]["fit"]
    predicted = v @ w + b
    rest = truth - predicted
    assert tuple(cars.car_residual_summary(spark, small).first()) == pytest.approx((len(rest), rest.max(), rest.min(), rest.std()))
    grid = cars.car_residual_grid(spark, small).toPandas()
    for plot, other in (("actual", truth), ("residual", rest)):
        expected = np.histogram2d(predicted, other, 50)[0]
        own = np.zeros((50, 50))
        part = grid[grid["plot"] == plot]
        own[part.x_bin, part.y_bin] = part.n
        assert np.abs(own - expected).sum() <= 2  # a value on an edge may round to either side
    table = cars.car_coefficient_table(spark, small).toPandas()
    order = np.sort(w)
    assert table[table.side == "negative"].coefficient.tolist() == order[:5].tolist()
    assert table[table.side == "positive"].coefficient.tolist() == order[::-1][:5].tolist()
    for r in cars.car_final_test(spark, small).collect():
        x, y = car_sides[r["split"]]
        error = (x @ w + b if r["model"] == "selected" else car_sides["train"][1].mean()) - y
        assert (r["mae"], r["rmse"]) == pytest.approx((np.abs(error).mean(), np.sqrt((error ** 2).mean())))
        assert r["r2"] == pytest.approx(1 - (error ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_car_table_without_a_required_column_is_refused(spark):
    with pytest.raises(ValueError, match="city"):
        cars.validate(spark.createDataFrame([], "listing_id long, " + ", ".join(f"{c} double" for c in cars.REQUIRED if c != "city")))
    with pytest.raises(ValueError, match="numeric"):
        cars.validate(spark.createDataFrame([], ", ".join(f"{c} string" for c in cars.REQUIRED)))


def test_distance_diagnostics_equal_numpy(spark, small):
    wf = session.shared(spark, census.CensusWorkflow, small)
    found = {r["variant"]: r for r in census.census_distance_diagnostics(spark, small).collect()}
    for variant, scaled in (("unscaled", False), ("scaled", True)):
        rows = wf.features("target", scaled).toPandas()
        held = rows[rows.split == "validation"]
        order = sorted(held.index, key=lambda i: (hashlib.md5(f"42:{held.row_id[i]}".encode()).hexdigest(), held.row_id[i]))
        x = np.stack(rows[rows.split == "train"].features)
        away = np.stack([np.sqrt(((x - held.features[i]) ** 2).sum(axis=1)) for i in order[:25]])
        near, far = away.min(axis=1), away.max(axis=1)
        expected = near.mean(), np.median(away, axis=1).mean(), far.mean(), (near / far).mean()
        assert tuple(found[variant])[1:] == pytest.approx(expected, rel=1e-9)


def test_loan_roles_and_matrix_equal_pandas(spark, small):
    wf = session.shared(spark, loans.LoanWorkflow, small)
    to_score = loans.prepare(loans.conform(loans.read_holdout(spark, small), with_label=False)).toPandas()
    rows = pd.concat([wf.prepared.toPandas(), to_score.assign(split="scoring")]).sort_values("index")
    assert (rows.split == "scoring").sum() == len(to_score) > 0
    train = rows[rows.split == "train"]
    text = [c for c, kind in wf.prepared.dtypes if kind == "string" and c in loans.CANDIDATES]
    roles = {r["feature"]: r["role"] for r in loans.loan_role_inference(spark, small).collect()}
    assert roles == {c: "numeric" if c not in text else "onehot" if train[c].nunique() <= 15 else "target" for c in loans.CANDIDATES}
    expected = []
    for c in wf.model.by_role("numeric"):
        value, own = (d[c].astype(float).fillna(train[c].astype(float).median()) for d in (rows, train))
        expected.append((value - own.mean()) / (own.std() if own.std() > 1e-12 else 1))
    for c in wf.model.by_role("onehot"):
        expected += [(rows[c].fillna("MISSING") == level).astype(float) for level in sorted(train[c].fillna("MISSING").unique())]
    overall = train.MIS_Status.mean()
    for c in wf.model.by_role("target"):
        groups = train.MIS_Status.groupby(train[c].fillna("MISSING"))
        expected.append(rows[c].fillna("MISSING").map((groups.sum() + 50 * overall) / (groups.count() + 50)).fillna(overall))
    found = np.stack(loans.loan_feature_matrix(spark, small).orderBy("index").toPandas()["features"])
    np.testing.assert_allclose(found, np.column_stack(expected), rtol=1e-8, atol=1e-8)


def test_loan_evaluation_equals_numpy(spark, small):
    wf = session.shared(spark, loans.LoanWorkflow, small)
    family = wf.selected_family
    (w, b), cut = wf.best_fit(family), wf.thresholds[family][0]
    rows = wf.matrix.toPandas()
    found = {r["split"]: r for r in loans.loan_binary_evaluation(spark, small).collect()}
    for name, own in rows.groupby("split"):
        p, y = 1 / (1 + np.exp(-(np.stack(own.features) @ w + b))), own.MIS_Status.to_numpy()
        higher = (p[y == 1][:, None] > p[y == 0]).mean() + (p[y == 1][:, None] == p[y == 0]).mean() / 2
        assert found[name]["auc"] == pytest.approx(higher, abs=1e-9)
        assert found[name]["log_loss"] == pytest.approx(-np.log(np.where(y == 1, p, 1 - p)).mean(), rel=1e-6)
        steps = [(y[p >= s].sum(), (p >= s).sum()) for s in np.unique(p)[::-1]]
        precision = sum((hit - before) * hit / n for (hit, n), before in zip(steps, [0, *(h for h, _ in steps)], strict=False)) / y.sum()
        assert found[name]["average_precision"] == pytest.approx(precision, abs=1e-9)
        yes = p >= cut
        assert [found[name][k] for k in ("tn", "fp", "fn", "tp")] == [(~yes & (y == 0)).sum(), (yes & (y == 0)).sum(), (~yes & (y == 1)).sum(), (yes & (y == 1)).sum()]
    table = loans.loan_coefficient_table(spark, small).toPandas()
    np.testing.assert_allclose(table.odds_ratio, np.exp(table.coefficient))
    assert table[table.side == "positive"].coefficient.max() == w.max() and set(table.n_zero) == {int((w == 0).sum())}


def test_loan_quality_report_equals_pandas(spark, small, tmp_path):
    rows = loans.read_labelled(spark, small).toPandas()
    report = loans.loan_quality_report(spark, small, str(tmp_path)).first()
    written = json.loads(open(glob.glob(f"{tmp_path}/quality_report_json/part-*")[0]).read())
    flags = {"disbursement_le_0": rows.DisbursementGross <= 0, "grappv_le_0": rows.GrAppv <= 0, "sba_gt_gross_approved": rows.SBA_Appv > rows.GrAppv,
             "newexist_invalid_0": rows.NewExist == 0, "naics_zero_or_missing": rows.NAICS <= 0}
    assert report["n_rows"] == written["n_rows"] == len(rows) and report["n_cols"] == len(rows.columns) - 1
    assert report["invalid_flags"] == written["invalid_flags"] == {name: int(flag.sum()) for name, flag in flags.items()}
    labels = {"null" if np.isnan(k) else str(int(k)): n for k, n in rows.MIS_Status.value_counts(dropna=False).items()}
    assert report["target_counts"] == written["target_counts"] == labels


def test_score_comparison_of_a_worked_example(spark):
    kind = "index long, label int, probability_1 double"
    a = spark.createDataFrame([(1, 1, 0.9), (1, 1, 0.9), (2, 0, 0.1), (3, 0, 0.4), (4, 1, 0.8)], kind)
    b = spark.createDataFrame([(1, 1, 0.9), (2, 0, 0.1), (3, 1, 0.65), (5, 1, 0.8)], kind)
    found = loans.compare_scores(a, b).first()
    assert (found["rows"], found["label_matches"], found["within_tol"]) == (3, 2, False)
    assert (found["label_match_pct"], found["max_abs_diff"]) == pytest.approx((200 / 3, 0.25))
    assert loans.compare_scores(a, a).first()["within_tol"]


def test_small_pieces(spark):
    values = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (float("-inf"),), (2.5,)], "x double")
    assert [r[0] for r in values.select(finite_or_zero(F.col("x"))).collect()] == [0, 0, 0, 0, 2.5]
    ids = sorted(range(200), key=lambda i: (hashlib.md5(f"7:{i}".encode()).hexdigest(), i))
    rows = spark.range(200)
    assert [r["id"] for r in split.first_n(rows, "id", 9, seed=7).collect()] == ids[:9]
    assert {r["id"] for r in split.sample_n(rows, "id", 50, seed=7).collect()} == set(ids[:50])
    assert split.sample_n(rows, "id", 500).count() == 200
    point = spark.createDataFrame([([1.0, 2.0],)], "f array<double>")
    assert point.select(linear.dot(F.col("f"), np.array([3.0, -1.0]), 0.5)).first()[0] == 1.5
