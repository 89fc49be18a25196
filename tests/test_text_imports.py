"""Raw comma files must give the same cleaned tables as the Parquet tables they came from."""

from __future__ import annotations

import csv
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leakless.plans import cars, census, loans


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def same_rows(a, b) -> bool:
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_census_files(spark, small, tmp_path):
    rows = pd.read_parquet(f"{small}/census_rows.parquet")
    for name, own in rows.groupby("source_file"):
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([v for v in r if v is not None] for r in own[census.FIELDS].itertuples(index=False))
    census.import_text(spark, f"{tmp_path}/adult.data", f"{tmp_path}/adult.test", f"{tmp_path}/tables")
    found, expected = (census.census_ingest(spark, folder) for folder in (f"{tmp_path}/tables", small))
    assert found.select("row_id").distinct().count() == found.count()
    blank_is_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in expected.dtypes if c != "row_id"]
    assert same_rows(found.select(blank_is_null), expected.select(blank_is_null))


def test_car_file(spark, small, tmp_path):
    rows = pd.read_parquet(f"{small}/car_listings.parquet")
    rows[[cars.ID, *cars.REQUIRED]].rename(columns={cars.ID: ""}).to_csv(tmp_path / "cars.csv", index=False)
    cars.import_text(spark, f"{tmp_path}/cars.csv", f"{tmp_path}/tables")
    assert same_rows(*(cars.car_listing_ingest(spark, folder) for folder in (f"{tmp_path}/tables", small)))


def test_loan_files(spark, small, tmp_path):
    rows = pd.read_parquet(f"{small}/loan_applications.parquet")
    source = tmp_path / "source"
    source.mkdir()
    half = len(rows) // 2
    rows[:half].to_csv(source / "loans.csv", index=False)
    with zipfile.ZipFile(source / "more_loans.csv.zip", "w") as archive:
        archive.writestr("more_loans.csv", rows[half:].to_csv(index=False))
    rows[:5].to_csv(source / "loans_holdout.csv", index=False)
    loans.import_text(spark, str(source), f"{tmp_path}/tables")
    assert same_rows(*(loans.read_labelled(spark, folder) for folder in (f"{tmp_path}/tables", small)))
