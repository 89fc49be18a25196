"""Readers and writers: exact round trips on small files made up for the tests."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import types as T

from leakless.plans.census import FIELDS, ingest
from leakless.sources import tables


def test_headerless_census_file_reads_as_text_and_skips_metadata(spark):
    folder = tempfile.mkdtemp(prefix="leakless-test-csv-")
    path = os.path.join(folder, "adult.test")
    # Made-up census lines: a metadata line, a normal record and one with '?' markers.
    with open(path, "w") as fh:
        fh.write("|1x3 Cross validator\n")
        fh.write("25, Private, 226802, 11th, 7, Never-married, Machine-op-inspct, Own-child, Black, Male, 0, 0, "
                 "40, United-States, <=50K.\n")
        fh.write("38, ?, 89814, HS-grad, 9, Married-civ-spouse, ?, Husband, White, Male, 0, 0, 50, ?, >50K.\n")
    df = tables.read_delimited(spark, path, FIELDS, comment="|")
    rows = df.collect()
    assert len(rows) == 2
    assert rows[1]["workclass"] == "?" and rows[1]["income"] == ">50K."
    assert all(isinstance(r["age"], str) for r in rows)


def test_census_ingest_parses_dirty_fields(spark):
    # Made-up dirty rows: a tab-padded category, an unparseable number, a metadata line.
    raw = spark.createDataFrame(
        [(1, "adult.data", "39", " State-gov\t", " 77516", " Bachelors", " 13", " Never-married", " ?",
          " Not-in-family", " White", " Male", " 4O", " 0", " 40", " United-States", " <=50K"),
         (2, "adult.test", "|1x3 Cross validator", None, None, None, None, None, None, None, None, None, None,
          None, None, None, None),
         (3, "adult.test", "50", " Private", " n/a", " HS-grad", " 9", " Divorced", " Sales", " Unmarried",
          " White", " Female", " 0", " 0", "", " Mexico", " >50K.")],
        ["row_id", "source_file"] + FIELDS)
    records, quarantine = ingest(raw)
    got = {r["row_id"]: r for r in records.collect()}
    assert quarantine.count() == 1 and set(got) == {1, 3}
    assert got[1]["workclass"] == "State-gov" and got[1]["capital_gain"] is None and got[1]["label"] == 0
    assert got[1]["occupation"] == "?"
    assert got[3]["fnlwgt"] is None and got[3]["hours_per_week"] is None and got[3]["label"] == 1
    assert got[3]["income"] == ">50K"


def test_headed_csv_nulls_and_zipped_csv(spark):
    folder = tempfile.mkdtemp(prefix="leakless-test-zip-")
    text = "index,Name,Amount\n1,alpha,10.5\n2,NA,\n3,gamma,7\n"
    with open(os.path.join(folder, "train.csv"), "w") as fh:
        fh.write(text)
    plain = tables.read_csv(spark, os.path.join(folder, "train.csv"))
    assert [r["Name"] for r in plain.orderBy("index").collect()] == ["alpha", None, "gamma"]
    with zipfile.ZipFile(os.path.join(folder, "loans.csv.zip"), "w") as zf:
        zf.writestr("loans.csv", text)
    with zipfile.ZipFile(os.path.join(folder, "loans_holdout.csv.zip"), "w") as zf:
        zf.writestr("loans_holdout.csv", "index,Name,Amount\n9,zeta,1\n")
    schema = T.StructType([T.StructField("index", T.LongType()), T.StructField("Name", T.StringType()),
                           T.StructField("Amount", T.DoubleType())])
    zipped = tables.read_zipped_csv(spark, folder, schema, glob="*.zip")
    rows = sorted(zipped.collect(), key=lambda r: r["index"])
    assert [r["index"] for r in rows] == [1, 2, 3]
    assert rows[1]["Amount"] is None and rows[2]["Amount"] == 7.0


def test_write_table_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="leakless-test-write-")
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "id long, s string, x double")
    for fmt in ("parquet", "csv"):
        path = tables.write_table(df, os.path.join(folder, fmt), fmt=fmt)
        back = spark.read.parquet(path) if fmt == "parquet" else tables.read_csv(spark, path, schema=df.schema)
        assert sorted(back.collect()) == sorted(df.collect())
