from __future__ import annotations

import random

from leakless.llm.lines import LineRuns, drop_repeated_lines, document_lines, line_hashes

BLANKS = " \t\n\v\f\r"
CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_repeats(rows: list[tuple]) -> dict:
    """Brute force: doc_id -> (lines, dropped lines, text left)."""
    owner: dict[str, int] = {}
    keys = lambda text: [line.strip(BLANKS).translate(CASE) for line in (text or "").split("\n")]
    for doc_id, text in rows:
        for key in keys(text):
            owner[key] = min(doc_id, owner.get(key, doc_id))
    found = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        left = [line for line, key in zip(lines, keys(text), strict=True) if len(key) < 10 or owner[key] == doc_id]
        found[doc_id] = len(lines), len(lines) - len(left), "\n".join(left)
    return found


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    pool = [f"Line number {i} of many" for i in range(30)] + ["short", "", "  Ämter in Köln ", "ämter in köln", "ÄMTER IN KÖLN", "\tLINE NUMBER 1 OF MANY \r"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12)))) for i in range(80)]
    return rows + [(80, None), (81, ""), (82, "\n\n"), (83, "Line number 1 of many"), (84, "exactly 10"), (85, "exactly 10\nexactly 10"), (86, "nine char\nnine char")]


def as_found(frame) -> dict:
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in frame.collect()}


def test_equal_to_brute_force_in_one_batch_and_in_many(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for batches in (1, 7):
        runs = LineRuns(spark, per_level=2)
        assert as_found(drop_repeated_lines(docs, runs, batches=batches)) == without_repeats(rows)
        assert len(runs.runs) <= 3
        held = runs.held()
        assert held.count() == held.select("high", "low").distinct().count()


def test_later_batches_lose_what_earlier_ones_hold(spark):
    first = spark.createDataFrame([(5, "a line of the first batch\nand another one")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "A line of the first batch \nnot seen before"), (2, "not seen before")], "doc_id long, text string")
    runs = LineRuns(spark)
    drop_repeated_lines(first, runs)
    again = LineRuns(spark, runs.runs)
    assert as_found(drop_repeated_lines(second, again)) == {1: (2, 1, "not seen before"), 2: (1, 1, "")}


def test_clashing_columns_repeated_rows_and_null_keys(spark):
    rows = [(1, "the same long line", 7, 8), (1, "the same long line", 7, 8), (None, "the same long line", 7, 8), (None, "only here, twice", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, lost int")
    found = drop_repeated_lines(docs, LineRuns(spark), batches=3)
    assert found.columns == ["doc_id", "text", "lost", "n_lines", "n_dropped"]
    assert sorted((r["doc_id"] or 0, r["text"], r["lost"], r["n_dropped"]) for r in found.collect()) == [
        (0, "", 8, 1), (0, "only here, twice", 8, 0), (1, "the same long line", 8, 0), (1, "the same long line", 8, 0)]
    assert drop_repeated_lines(docs.limit(0), LineRuns(spark), batches=2).count() == 0
    assert line_hashes(docs).columns == ["doc", "text_hash", "at", "high", "low"]


def test_digest_of_all_documents(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = document_lines(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    import hashlib
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in found.collect()} == {
        k: (n, d, hashlib.sha256(t.encode()).hexdigest()) for k, (n, d, t) in without_repeats(rows).items()}
