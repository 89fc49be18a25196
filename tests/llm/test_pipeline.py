from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_apply_their_decisions(spark, docs, tmp_path):
    # Made-up address.
    private = spark.createDataFrame([(70, "Please write to ann@mail.example.com in the morning because the garden is little", None, "s1", 0)], docs.schema)
    docs.union(private).write.parquet(str(tmp_path / "documents.parquet"))
    found = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns
        found.write.parquet(str(tmp_path / str(k)))
        found = spark.read.parquet(str(tmp_path / str(k)))
        ids = [r["doc_id"] for r in found.collect()]
        if k < 3:
            assert not {60, 61, 62, 63} & set(ids) and {70, 64, 1} <= set(ids)
        if k == 1:
            assert 65 not in ids and len(ids) == len(set(ids))
        if k == 2:
            text = found.where("doc_id = 70").first()
            assert "<email>" in text["text"] and "@" not in text["text"] and text["n_chars"] == len(text["text"]) and text["lang"] == "en"


def test_stages_leave_other_columns_alone(spark, docs, tmp_path):
    named = ["place", "whole", "budget", "target", "language", "copies", "source_size", "row", "key"]
    found = docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in named})
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stage(spark, found, str(tmp_path))
        found.write.parquet(str(tmp_path / str(k)))
        found = spark.read.parquet(str(tmp_path / str(k)))
    assert found.columns == [*docs.columns, *named]
    rows = found.collect()
    assert rows and all(r[c] == f"{c} of {r['doc_id']}" for r in rows for c in named)


def test_no_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
