"""Spellings of names; the odd spellings are made up for the tests."""

from __future__ import annotations

from leakless.operators.spellings import name_key, respelled, spellings
from leakless.plans import names
from tests.compare import rows


def test_only_case_form_and_white_space_are_evened_out():
    same = [" Łódź", "łódź ", "ŁÓDŹ", "Łódź\t"]
    assert len({name_key(s) for s in same}) == 1
    assert name_key("New  York") == name_key("new york") and name_key("ΟΔΟΣ") == name_key("οδος")
    apart = ["Lodz", "Łódź", "St. Paul", "St Paul", "Masse", "Maße", "NewYork", "New York", ""]
    assert len({name_key(s) for s in apart}) == len(apart)


def test_most_frequent_spelling_wins_then_the_smallest(spark):
    values = ["bank a"] * 3 + ["Bank A"] * 3 + ["BANK  A"] * 2 + ["solo"] * 9 + [None] * 4
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "id int, `bank.name` string, feature string").repartition(3)
    found = spellings(df, ["bank.name", "feature"])
    assert sorted(map(tuple, found.collect())) == [("bank.name", s, n, "Bank A") for s, n in (("BANK  A", 2), ("Bank A", 3), ("bank a", 3))]
    clean = respelled(df, found, ["bank.name", "feature"])
    assert clean.columns == df.columns
    assert {r[0]: r[1] for r in clean.collect()} == {i: "Bank A" if v and v.lower().startswith("bank") else v for i, v in enumerate(values)}
    assert spellings(clean, ["bank.name", "feature"]).isEmpty() and spellings(df.limit(0), ["bank.name"]).isEmpty()


def test_cleaned_tables_have_one_spelling_for_each_name(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    found = names.name_spelling_cleanup_job(spark, folder, str(tmp_path / "first"))
    assert not found.isEmpty() and found.groupBy("source", "feature", "spelling").count().where("count > 1").isEmpty()
    assert names.name_spelling_cleanup_job(spark, str(tmp_path / "first/tables"), str(tmp_path / "second")).isEmpty()
    for table in ("loan_holdout", "car_listings"):
        before, after = (spark.read.parquet(f"{f}/{table}.parquet") for f in (folder, tmp_path / "first/tables"))
        kept = [c for c in before.columns if c not in names.LOAN_NAMES + names.CAR_NAMES]
        assert before.columns == after.columns and rows(before.toPandas(), kept) == rows(after.toPandas(), kept)
