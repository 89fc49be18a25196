"""Helpers to compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["census_rows", "car_listings", "loan_applications", "loan_holdout"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    columns = spark_df.columns
    assert sorted(columns) == sorted(duck_df.columns), (columns, list(duck_df.columns))
    left = rows(spark_df.toPandas(), columns)
    right = rows(duck_df, columns)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
