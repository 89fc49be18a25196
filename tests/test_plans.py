"""Physical-plan properties that matter at scale: pruning, pushdown, no pair blow-up, bounded windows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from leakless.operators import neighbors
from leakless.plans import census, loans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_counts_read_only_their_columns(spark, data_root):
    plan = _plan(loans.loan_rule_violations(spark, os.path.join(data_root, "sf0.001")))
    schema = plan[plan.index("ReadSchema: ") + len("ReadSchema: "):].split("\n")[0]
    assert schema.startswith("struct<") and schema.count(":") == 5, schema


def test_development_filter_reaches_the_scan(spark, data_root):
    df = census.census_class_balance(spark, os.path.join(data_root, "sf0.001"))
    assert "EqualTo(source_file,adult.data)" in _plan(df)


def test_knn_plan_has_no_pair_join(spark):
    rng = np.random.default_rng(0)
    # Made-up vectors; only the plan shape matters here.
    t = spark.createDataFrame(pd.DataFrame({"row_id": np.arange(50), "features": list(rng.normal(size=(50, 3))),
                                            "label": np.arange(50) % 2}))
    q = spark.createDataFrame(pd.DataFrame({"row_id": np.arange(10), "features": list(rng.normal(size=(10, 3)))}))
    plan = _plan(neighbors.knn_join(q, t, 3, train_block_rows=10))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "FlatMapCoGroupsInPandas" in plan


def test_neighbour_search_ships_packed_rows(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0], i % 2) for i in range(40)], "row_id long, features array<double>, label int")
    plan = _plan(neighbors.knn_join(rows, rows, 3, train_block_rows=10))
    assert "features" not in plan and "data#" in plan


def test_census_vectors_are_computed_without_moving_rows(spark, data_root):
    plan = _plan(census.census_distance_features(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_test_rows_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    # Made-up people; those of the test file come last, as in one file of both.
    person = [F.lit("1").alias(c) for c in census.FIELDS if c != "income"]
    rows = spark.range(0, 400, 1, 4).select(F.col("id").alias("row_id"), F.when(F.col("id") < 300, census.DEV_FILE).otherwise(census.TEST_FILE).alias("source_file"),
                                            *person, F.when(F.col("id") % 3 == 0, ">50K").otherwise("<=50K").alias("income"))
    rows.write.parquet(f"{tmp_path}/census_rows.parquet")
    monkeypatch.setattr(census, "ROWS_PER_FILE", 10)
    found = census.CensusWorkflow(spark, str(tmp_path)).labelled.where("split = 'test'")
    assert found.count() == 100 and found.select(F.spark_partition_id()).distinct().count() >= 4


def test_splits_neither_sort_nor_shuffle_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for rows in (census.census_stratified_split(spark, folder), loans.loan_stratified_split(spark, folder), loans.loan_sample(spark, folder, 100)):
        plan = _plan(rows)
        assert "Window" not in plan and "Sort" not in plan and "hashpartitioning" not in plan


def test_roles_scaling_and_leakage_fit_only_what_they_report(spark, data_root, monkeypatch):
    def fitted(train):
        raise AssertionError("the whole preprocessing was fitted")

    monkeypatch.setattr(loans, "fit_preprocessing", fitted)
    session, folder = spark.newSession(), f"{data_root}/sf0.001"
    assert loans.loan_role_inference(session, folder).count() == len(loans.CANDIDATES)
    assert loans.loan_numeric_scaling(session, folder).count() > 0
    assert loans.loan_leakage_audit(session, folder).count() > 0


def test_distance_summary_sorts_no_query_in_one_task(spark):
    train = spark.createDataFrame([(float(x),) for x in range(10)], "x double").select(F.array("x").alias("features"))
    found = neighbors.sample_distance_summary(train, [(7, [0.0]), (8, [20.0])], nearest_rank=3)
    assert "Window" not in _plan(found)
    assert {tuple(r) for r in found.collect()} == {(7, 2.0, 4.5, 9.0), (8, 13.0, 15.5, 20.0)}


def test_matrix_check_reads_the_matrix_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.createDataFrame([("train", [1.0, 2.0]), ("train", [0.0, 1.0]), ("test", [1.0]), ("test", [1.0, float("nan")])], "split string, features array<double>")
    checked = census.matrix_check(rows.mapInPandas(counted, rows.schema), ["split"], F.col("split") == "train")
    assert checked.count() == 2
    assert {tuple(r) for r in checked.collect()} == {("train", 2, 2, True, False), ("test", 2, 2, False, True)}
    assert read.value == 4


def test_votes_on_the_test_file_are_searched_once(spark, data_root):
    workflow = census.CensusWorkflow(spark, f"{data_root}/sf0.001")
    assert "CoGroups" in _plan(workflow.predictions("test", [3], ("euclidean",)))
    assert "CoGroups" not in _plan(workflow.test_predictions) + _plan(workflow.sweep)
