"""Calibrated losses, unseen lenders and neighbour votes against brute-force versions; small tables are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest
from leakless.plans import census


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_weighted_votes_equal_numpy(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"query_id": np.repeat(range(60), 5), "distance": rng.choice([0.0, 0.5, 1.0, 3.0], 300, p=[0.1, 0.3, 0.3, 0.3]), "train_label": rng.integers(0, 2, 300)})
    found = census.neighbour_scores(spark.createDataFrame(rows).repartition(3)).toPandas().pivot(index="query_id", columns="weighting", values="score")
    for q, own in rows.groupby("query_id"):
        zero = own[own.distance == 0]
        weighted = zero.train_label.mean() if len(zero) else np.average(own.train_label, weights=1 / own.distance)
        assert tuple(found.loc[q, ["uniform", "distance"]]) == pytest.approx((own.train_label.mean(), weighted))


def test_recall_tuning_confirms_the_best_validation_threshold(spark, small, tmp_path):
    found = {(r["weighting"], r["rule"], r["split"]): r for r in census.census_recall_tuning_job(spark, small, str(tmp_path)).collect()}
    assert len(found) == 8
    final = census.census_final_test(spark, small).first()
    for name in ("accuracy", "precision", "recall", "f1"):
        assert found["uniform", "majority", "test"][name] == pytest.approx(final[name])
    curve = spark.read.parquet(str(tmp_path / "thresholds")).toPandas()
    for weighting in census.WEIGHTINGS:
        own = curve[curve.weighting == weighting].sort_values("threshold")
        best = own.loc[own.f1.idxmax()]
        tuned = found[weighting, "tuned", "validation"]
        assert len(own) == 99 and (tuned["threshold"], tuned["f1"], tuned["recall"]) == pytest.approx((best.threshold, best.f1, best.recall))
        assert tuned["f1"] >= found[weighting, "majority", "validation"]["f1"]
        assert found[weighting, "tuned", "test"]["threshold"] == tuned["threshold"]
