"""Workflow properties on the smallest tables: leakage safety, bundles, scoring and streams."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakless.plans import census, loans
from leakless.streaming import loans as loan_streams


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _copy_with(spark, src: str, table: str, change) -> str:
    """A new folder holding every table of ``src`` with ``table`` rewritten by ``change``."""
    dst = tempfile.mkdtemp(prefix="leakless-test-data-")
    for name in os.listdir(src):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            os.symlink(os.path.join(src, name), os.path.join(dst, name))
    change(spark.read.parquet(os.path.join(src, f"{table}.parquet"))).write.parquet(
        os.path.join(dst, f"{table}.parquet"))
    return dst


def test_held_out_values_never_change_train_features(spark, small):
    base = census.CensusWorkflow(spark, small)
    held = {r["row_id"] for r in base.labelled.filter(F.col("split") != "train").select("row_id").collect()}
    held_col = F.col("row_id").isin(*held)

    def scramble(df):
        # Made-up replacement feature values for every held-out row; labels stay, so the split stays.
        return (df.withColumn("age", F.when(held_col, F.lit(" 99")).otherwise(F.col("age")))
                .withColumn("native_country", F.when(held_col, F.lit(" Nowhere")).otherwise(F.col("native_country")))
                .withColumn("workclass", F.when(held_col, F.lit(" ?")).otherwise(F.col("workclass"))))

    changed = _copy_with(spark, small, "census_rows", scramble)
    try:
        other = census.CensusWorkflow(spark, changed)
        a = {r["row_id"]: list(r["features"]) for r in base.features().filter("split = 'train'").collect()}
        b = {r["row_id"]: list(r["features"]) for r in other.features().filter("split = 'train'").collect()}
        assert a.keys() == b.keys()
        assert all(np.allclose(a[k], b[k], rtol=0, atol=0) for k in a)
    finally:
        shutil.rmtree(changed)


def test_metadata_lines_are_quarantined(spark, small):
    wf = census.CensusWorkflow(spark, small)
    q = wf.quarantine.collect()
    assert q and all(r["age"].strip().startswith("|") for r in q)
    assert wf.records.count() + len(q) == spark.read.parquet(os.path.join(small, "census_rows.parquet")).count()


def test_scoring_rejects_bad_requests_and_round_trips(spark, small):
    out = tempfile.mkdtemp(prefix="leakless-test-bundle-")
    try:
        wf = loans.train_and_save(spark, small, f"{out}/bundle")
        scorer = loans.LoanScorer.load(spark, f"{out}/bundle")
        holdout = loans.read_holdout(spark, small)
        with pytest.raises(ValueError):
            scorer.score(holdout, "forest")
        with pytest.raises(ValueError):
            scorer.score(wf.raw, "logistic")
        pred = scorer.score(holdout, "glm")
        check = loans.validate_scores(pred, holdout).collect()[0]
        assert check["passed"]
        assert pred.count() == holdout.count()
        trip = {r["model_type"]: r for r in loans.loan_bundle_round_trip(spark, small).collect()}
        assert set(trip) == {"logistic", "glm"}
        assert all(r["max_abs_diff"] == 0.0 and r["label_mismatches"] == 0 for r in trip.values())
        # A column missing at scoring time acts as all null rather than failing.
        partial = scorer.score(holdout.drop("Bank"), "logistic")
        assert partial.count() == holdout.count()
    finally:
        shutil.rmtree(out)


def test_stream_scoring_restarts_without_loss_or_repeats(spark, small):
    work = tempfile.mkdtemp(prefix="leakless-test-stream-")
    try:
        bundle = f"{work}/bundle"
        loans.train_and_save(spark, small, bundle)
        holdout = loans.read_holdout(spark, small)
        inbox = f"{work}/inbox"
        os.makedirs(inbox)
        parts = holdout.randomSplit([0.5, 0.5], seed=1)
        parts[0].write.parquet(f"{work}/p0")
        parts[1].write.parquet(f"{work}/p1")
        shutil.copytree(f"{work}/p0", f"{inbox}/loan_holdout.parquet")
        q = loan_streams.start_scoring(spark, inbox, bundle, "logistic", f"{work}/out", f"{work}/ckpt")
        q.awaitTermination()
        first = spark.read.parquet(f"{work}/out").count()
        for name in os.listdir(f"{work}/p1"):
            if name.endswith(".parquet"):
                shutil.copy(f"{work}/p1/{name}", f"{inbox}/loan_holdout.parquet/more-{name}")
        q = loan_streams.start_scoring(spark, inbox, bundle, "logistic", f"{work}/out", f"{work}/ckpt")
        q.awaitTermination()
        streamed = spark.read.parquet(f"{work}/out")
        batch = loans.LoanScorer.load(spark, bundle).score(holdout, "logistic")
        assert first == parts[0].count()
        assert streamed.count() == holdout.count()
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    finally:
        shutil.rmtree(work)


def test_stream_rule_counts_equal_batch(spark, small):
    streamed = loan_streams.loan_stream_rule_counts(spark, small).collect()[0]
    batch = loans.loan_rule_violations(spark, small).collect()[0]
    for k in loans.RULES:
        assert streamed[k] == batch[k]
    raw = loans.read_labelled(spark, small)
    assert streamed["rows"] == raw.count()
    assert streamed["defaults"] == raw.filter("MIS_Status = 1").count()
