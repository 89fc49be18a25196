"""Reports on the loan model against brute-force versions; small tables are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leakless import session
from leakless.operators import encode, metrics
from leakless.plans import census


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def gap(a: np.ndarray, b: np.ndarray) -> float:
    points = np.unique(np.r_[a, b])
    return np.abs((a[:, None] <= points).mean(axis=0) - (b[:, None] <= points).mean(axis=0)).max()


def test_out_of_fold_encodings_equal_separate_fits(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"k": range(300), "c": rng.choice(["a", "b", "c", "rare"], 300, p=[0.6, 0.3, 0.09, 0.01]), "y": rng.integers(0, 2, 300), "fold": rng.integers(0, 5, 300)})
    found = encode.encode_out_of_fold(spark.createDataFrame(rows).repartition(4), {"te": F.col("c")}, "y", "fold", 5, 50.0).toPandas().set_index("k").te
    for fold in range(5):
        others, own = rows[rows.fold != fold], rows[rows.fold == fold]
        groups = others.groupby("c").y
        lookup = (groups.sum() + 50 * others.y.mean()) / (groups.count() + 50)
        np.testing.assert_allclose(found[own.k], own.c.map(lookup).fillna(others.y.mean()))


def test_subgroup_errors_equal_pandas(spark, small):
    wf = session.shared(spark, census.CensusWorkflow, small)
    people = wf.labelled.toPandas().set_index("row_id")[census.SUBGROUPS]
    rows = wf.test_predictions.toPandas().join(people, on="query_id")
    found = {(r["attribute"], r["level"]): r for r in census.census_subgroup_errors(spark, small).collect()}
    assert len(found) == sum(rows[a].nunique(dropna=False) for a in census.SUBGROUPS)
    for (attribute, level), r in found.items():
        own = rows[rows[attribute].isna() if level is None else rows[attribute] == level]
        assert r["rows"] == len(own) and r["accuracy"] == pytest.approx((own.label == own.prediction).mean())
        for name, y in (("recall", 1), ("false_positive_rate", 0)):
            part = own[own.label == y].prediction
            assert r[name] == (pytest.approx(part.mean()) if len(part) else None)


def test_a_missing_level_is_a_group_of_its_own(spark):
    rows = spark.createDataFrame([(None, "x", 1, 0), ("f", None, 0, 0), (None, None, 1, 1)], "sex string, race string, y int, p int")
    found = {(r["attribute"], r["level"]): (r["rows"], r["recall"]) for r in census.subgroup_errors(rows, ["sex", "race"], "y", "p").collect()}
    assert found == {("sex", None): (2, 0.5), ("sex", "f"): (1, None), ("race", "x"): (1, 0.0), ("race", None): (2, 1.0)}
