from __future__ import annotations

import numpy as np
import pytest

from leakless.llm.whitening import whiten, whitened_embeddings


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    different = rng.normal(size=(60, 6)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.1])
    return np.concatenate([different, np.repeat(different[:2], 40, axis=0)]).astype(np.float32)


def table(spark, vectors, odd=()):
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)] + list(odd)
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)


def expected(vectors, weighted=False, components=4):
    """NumPy on the whole table: n, exact deviations, whitened rows and explained shares."""
    x = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    fit = x if weighted else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    return n, ((n * x - total) ** 2).sum(axis=1), ((x - total / n) @ directions / np.sqrt(values))[:, :components], values / values.sum()


def test_equal_to_numpy_with_and_without_weights(spark, vectors):
    odd = [(900, None), (901, [1.0] * 5 + [float("nan")]), (902, [None] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0, 2.0])]
    for weighted in (False, True):
        n, deviation, whitened, explained = expected(vectors, weighted)
        rows = sorted(whiten(table(spark, vectors, odd), weighted=weighted).collect())
        assert [r["key"] for r in rows] == list(range(len(vectors)))
        assert {r["n"] for r in rows} == {n} and [int(r["deviation"]) for r in rows] == deviation.tolist()
        found = np.array([r["whitened"] for r in rows])
        assert np.allclose(found * np.sign((found * whitened).sum(axis=0)), whitened, atol=1e-9)
        assert np.allclose(rows[0]["explained"], explained[:4]) and len({tuple(r["explained"]) for r in rows}) == 1
        assert 0 <= rows[0]["identity_error"] < 1e-9


def test_one_row_for_each_component(spark, vectors, tmp_path):
    table(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = found.collect()
    assert len(rows) == 4 * len(vectors) and {r["component"] for r in rows} == {1, 2, 3, 4}


def test_without_variance_or_rows(spark, vectors):
    assert whiten(table(spark, vectors[:1].repeat(3, axis=0))).count() == 0
    assert whiten(table(spark, vectors).limit(0)).count() == 0
    flat = np.zeros((10, 3), np.float32)
    flat[:, 1] = range(10)
    rows = whiten(table(spark, flat)).collect()
    assert all(len(r["whitened"]) == 1 for r in rows) and rows[0]["explained"] == [1.0]


def test_very_large_entries(spark):
    rows = whiten(table(spark, np.array([[3e14, 1], [-3e14, 2], [1, 3]]))).collect()
    assert len(rows) == 3 and all(r["deviation"] is not None for r in rows)
