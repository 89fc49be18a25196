"""Comparable cars against a brute-force search; small tables are made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from leakless.operators.nearby import nearest_in_group
from leakless.plans import car_market, cars


def brute(rows: pd.DataFrame, by: list[str], scales: dict[str, float], k: int) -> dict[int, list[int]]:
    found = {}
    for _, own in rows.groupby(by):
        x, ids = own[list(scales)].to_numpy(float), own["id"].to_numpy()
        for i in range(len(own)):
            d = np.sqrt((((x - x[i]) / list(scales.values())) ** 2).sum(axis=1)).round(8)
            order = np.lexsort((ids, d))
            found[int(ids[i])] = ids[order[order != i]][:k].tolist()
    return found


@pytest.mark.parametrize("run_points", [16, 4096])
def test_nearest_rows_equal_brute_force_in_crowded_groups(spark, run_points):
    rng = np.random.default_rng(4)
    n = 900
    rows = pd.DataFrame({"id": rng.permutation(n) + 2**40, "g": rng.choice(["hot", "b", "c"], n, p=[0.8, 0.17, 0.03]), "year": rng.integers(1990, 2020, n), "km": rng.integers(0, 60, n) * 1000, "price": rng.random(n)})
    rows.loc[:200, ["g", "year", "km"]] = ["hot", 2000, 5000]  # many rows at one place
    rows.loc[n - 1, "g"] = "alone"
    scales = {"year": 7.3, "km": 19000.0}
    found = nearest_in_group(spark.createDataFrame(rows).repartition(5), ["g"], scales, "id", "price", 4, run_points).toPandas()
    assert not found.duplicated(["g", "year", "km"]).any()
    near = rows.merge(found, on=["g", "year", "km"])
    expected, prices = brute(rows, ["g"], scales, 4), rows.set_index("id").price
    assert len(near) == n
    for r in near.itertuples():
        assert [e["id"] for e in r.nearest if e["id"] != r.id][:4] == expected[r.id]
        assert all(e["value"] == prices[e["id"]] for e in r.nearest)


def test_valuation_equals_brute_force(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    found = car_market.car_comparable_prices_job(spark, folder, str(tmp_path)).toPandas().set_index("listing_id")
    rows = cars.car_listing_ingest(spark, folder).toPandas().rename(columns={"listing_id": "id"})
    expected, prices = brute(rows, ["mark", "model"], {c: rows[c].std(ddof=0) for c in cars.NUMERIC}, 10), rows.set_index("id").price
    assert len(found) == len(rows) and found.comparables.min() == 0
    for i, r in found.iterrows():
        assert list(r.comparable_ids) == expected[i] and r.comparables == len(expected[i])
        median = prices[expected[i]].median()
        assert (r.median_price, r.price_ratio) == pytest.approx((median, prices[i] / median), nan_ok=True)
