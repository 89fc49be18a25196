from __future__ import annotations

from pyspark.sql import functions as F

from leakless.llm.language import hashed_ngrams, identify_languages


def test_held_out_documents_get_their_language(docs):
    held_out = F.col("doc_id") % 5 == 0
    found = identify_languages(docs.withColumn("language", F.lit("clash")), ~held_out).where(held_out & F.col("lang").isNotNull() & F.col("text").rlike("[a-z]"))
    rows = found.select("lang", "language.*").collect()
    assert len(rows) >= 10 and all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(docs):
    found = {r["doc_id"]: r["language"] for r in identify_languages(docs).where("doc_id >= 60").collect()}
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (60, 61, 62, 63))
    assert found[64]["lang_pred"] == "en"


def test_no_rows_and_no_labels(docs, no_docs):
    assert identify_languages(no_docs).count() == 0
    unlabelled = identify_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["language"]["lang_pred"] for r in unlabelled.collect()} == {"und"}


def test_runs_of_other_characters_count_as_one_blank():
    assert sorted(hashed_ngrams("Ab,  12 c!")) == sorted(hashed_ngrams("ab c"))
