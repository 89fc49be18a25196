"""The factor model against NumPy's dense least squares, on small designs and on the car listings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakless import session
from leakless.operators.factors import FactorDesign
from leakless.operators.rank import ranked
from leakless.plans import cars


def least_norm(x, y):
    w = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return w, y.mean() - x.mean(axis=0) @ w


def test_collinear_factors_equal_dense_least_squares(spark):
    """A factor nested in the eliminated one, one that repeats another, and a column that is constant within levels."""
    rng = np.random.default_rng(3)
    city = rng.choice(40, 600, p=np.r_[0.5, np.full(39, 0.5 / 39)])
    region, kind = city // 8, rng.integers(0, 3, 600)
    x = rng.normal(size=(600, 2))
    numbered = np.column_stack([x, np.eye(5)[region], np.eye(3)[kind], np.eye(3)[kind], city % 2])
    dense = np.column_stack([numbered, np.eye(40)[city]])
    y = x @ [2.0, -1.0] + city + kind + rng.normal(size=600)
    rows = [(f"c{c}", [(int(i), float(row[i])) for i in np.flatnonzero(row)], float(v)) for c, row, v in zip(city, numbered, y, strict=True)]
    df = spark.createDataFrame(rows, "city string, e array<struct<i: int, v: double>>, y double").repartition(3)
    design = FactorDesign(df, "city", "e", "y", numbered.shape[1])
    expected, intercept = least_norm(dense, y)
    centred = dense - dense.mean(axis=0)
    ridge = np.linalg.solve(centred.T @ centred + 5 * np.eye(dense.shape[1]), centred.T @ (y - y.mean()))
    for penalty, w, b in ((0.0, expected, intercept), (5.0, ridge, y.mean() - dense.mean(axis=0) @ ridge)):
        fit = design.fit(penalty)
        own = {r["level"]: (r["n"], r["coefficient"]) for r in fit.levels.collect()}
        np.testing.assert_allclose([*fit.w, *(own[f"c{c}"][1] for c in range(40))], w, atol=1e-8)
        assert fit.intercept == pytest.approx(b) and own["c0"][0] == (city == 0).sum()
        unseen = spark.createDataFrame([("elsewhere", [(0, 2.0)])], "city string, e array<struct<i: int, v: double>>")
        assert fit.predict(unseen, "city", "e").first()["prediction"] == pytest.approx(b + 2 * w[0])


def test_positions_equal_a_sort_of_each_group(spark):
    rng = np.random.default_rng(1)
    rows = [(None if i % 3 == 0 else f"g{i % 3}", float(rng.integers(0, 20)), i) for i in range(500)]
    found = ranked(spark.createDataFrame(rows, "g string, x double, id int").repartition(5), ["g"], [F.desc("x"), F.asc("id")]).collect()
    for group in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))
        assert {r["id"]: (r["position"], r["group_rows"]) for r in found if r["g"] == group} == {r[2]: (i + 1, len(own)) for i, r in enumerate(own)}


@pytest.fixture(scope="module")
def listings(spark, data_root):
    """Folder, and every split's dense design with its prices, plus the factor and level of each indicator."""
    folder = f"{data_root}/sf0.001"
    rows = session.shared(spark, cars.CarWorkflow, folder).rows.toPandas()
    train = rows[rows.split == "train"]
    numbers = rows[cars.NUMERIC].astype(float).fillna(train[cars.NUMERIC].median())
    known = numbers[rows.split == "train"]
    text = rows[cars.CATEGORICAL].fillna("__MISSING__")
    names = [(c, level) for c in cars.CATEGORICAL for level in text.loc[train.index, c].unique()]
    dense = np.column_stack([(numbers - known.mean()) / known.std(ddof=0), *[(text[c] == level).astype(float) for c, level in names]])
    return folder, {name: (dense[(rows.split == name).to_numpy()], rows.price[rows.split == name].to_numpy()) for name in rows.split.unique()}, names


def test_car_factor_models_equal_numpy(spark, listings):
    folder, sides, names = listings
    x, y = sides["train"]
    w, b = least_norm(x, y)
    centred = x - x.mean(axis=0)
    light = np.linalg.solve(centred.T @ centred + 0.001 * len(y) * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    expected = {}
    for penalty, (v, c) in {0.0: (w, b), 0.001: (light, y.mean() - x.mean(axis=0) @ light)}.items():
        for side in ("validation", "test"):
            error = sides[side][0] @ v + c - sides[side][1]
            expected[penalty, side] = np.abs(error).mean(), np.sqrt((error ** 2).mean())
    for r in cars.car_factor_glm(spark, folder).collect():
        assert (r["mae"], r["rmse"]) == pytest.approx(expected[0.0, r["split"]], rel=1e-6)
    rows = cars.car_factor_glm_ridge(spark, folder).collect()
    chosen = 0.001 if expected[0.001, "validation"][1] <= expected[0.0, "validation"][1] else 0.0
    for r in rows:
        assert (r["mae"], r["rmse"]) == pytest.approx(expected[r["lambda"], r["split"]], rel=1e-6) and r["selected"] == (r["lambda"] == chosen)

    table = cars.car_factor_glm_coefficients(spark, folder).toPandas()
    counts, own = x.sum(axis=0)[3:], {(r.factor, r.level): r for r in table.itertuples()}
    assert set(own) == set(names)
    for i, name in enumerate(names):
        assert own[name].n == counts[i] and own[name].coefficient == pytest.approx(w[3 + i], abs=0.5)
    for _, group in table.groupby("factor"):
        group = group.sort_values("position")
        assert group.position.tolist() == list(range(1, len(group) + 1)) and set(group.levels) == {len(group)}
        assert (np.diff(group.coefficient) <= 0).all() and abs(group.coefficient.sum()) < 0.5 and group.n.sum() == len(y)

    compared = {(r["family"], r["split"]): r for r in cars.car_model_family_comparison_job(spark, folder).collect()}
    assert len(compared) == 4 and compared["factor", "test"]["penalty"] == chosen
    assert compared["factor", "test"]["rmse"] == pytest.approx(expected[chosen, "test"][1], rel=1e-6)
    best = {r["split"]: r["rmse"] for r in cars.car_final_test(spark, folder).where("model = 'selected'").collect()}
    assert compared["matrix", "test"]["rmse"] == pytest.approx(best["test"])
