"""Tree models beside the linear ones."""

from __future__ import annotations

import numpy as np
import pytest
from leakless.plans import car_market, cars


def test_price_models_by_band(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    found = car_market.car_nonlinear_price_job(spark, folder, str(tmp_path)).toPandas().set_index(["model", "band"])
    rows = spark.read.parquet(str(tmp_path / "predictions")).toPandas().sort_values(["price", "listing_id"])
    assert len(found) == 33 and sorted(set(rows.model)) == ["linear", "log_linear", "trees"]
    for model, own in rows.groupby("model"):
        bands = 1 + 10 * np.arange(len(own)) // len(own)
        for band in range(11):
            part = own[bands == band] if band else own
            off = part.prediction - part.price
            assert tuple(found.loc[model, band]) == pytest.approx((len(part), off.abs().mean(), (off**2).mean() ** 0.5, off.mean(), (part.prediction <= 0).sum()))
    final = cars.car_final_test(spark, folder).toPandas()
    assert np.isclose(final.mae, found.mae["linear", 0]).any()
    assert found.mae["trees", 0] <= 1.1 * found.mae["linear", 0]
