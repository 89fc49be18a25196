"""Comma files with quoted line breaks, read in many stretches, against Python's own reader. All text is made up."""

from __future__ import annotations

import csv
import io
import random

import pytest

from leakless.sources import records, tables


def written(rows: list[list[str]], end: str = "\n") -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    return out.getvalue()


@pytest.fixture
def short_stretches(spark):
    """Files are split every 200 bytes, so that stretches start at all kinds of places."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def test_quoted_fields_across_stretches(spark, tmp_path, short_stretches):
    rng = random.Random(8)
    parts = ["plain", "with, comma", 'say ""hi""', "two\nlines", "\r\n", '"', "\n\n\n", "", " blank ", "ünï", "x" * 150, "a\n" * 120, "NA"]
    for end in ("\n", "\r\n"):
        rows = [[str(i), *(rng.choice(parts) + rng.choice(parts) for _ in range(2)), "z"] for i in range(300)]
        path = tmp_path / f"rows{len(end)}.csv"
        path.write_text(written([["", "a", "b b", "c"], *rows], end), newline="")
        found = tables.read_csv(spark, str(path), null_tokens=())
        assert found.columns == ["_c0", "a", "b b", "c"]
        assert records.read_records(spark, str(path)).rdd.getNumPartitions() > 20
        assert {r["_c0"]: [r["a"] or "", r["b b"] or "", r["c"]] for r in found.collect()} == {int(r[0]): r[1:] for r in rows}


def test_several_files_and_short_records(spark, tmp_path, short_stretches):
    for i in range(3):
        (tmp_path / f"{i}.csv").write_text(written([["k", "v"]] + [[f"{i}-{j}", "q\n" * (j % 4) + "end"] for j in range(40)]))
    (tmp_path / "3.csv").write_text('k,v\n\nshort\n"3-1","never closed\nat all')
    found = {r["k"]: r["v"] for r in tables.read_csv(spark, str(tmp_path)).collect()}
    expected = {f"{i}-{j}": "q\n" * (j % 4) + "end" for i in range(3) for j in range(40)}
    assert expected.items() <= found.items() and found["short"] is None and len(found) == 122


def test_written_tables_are_read_back_by_other_tools(spark, tmp_path):
    rows = [(1, 'say "hi", ok'), (2, "two\nlines"), (3, None)]
    path = tables.write_table(spark.createDataFrame(rows, "id long, s string").coalesce(1), str(tmp_path / "out"), fmt="csv")
    assert {r["id"]: r["s"] for r in tables.read_csv(spark, path).collect()} == dict(rows)
    text = next((tmp_path / "out").glob("part-*")).read_text()
    assert [r[1] or None for r in csv.reader(io.StringIO(text))][1:] == [s for _, s in rows]
