from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from leakless.llm.search import BLOCK, Postings, benchmark_matches, build_index, impact, length_norm, search, text_terms

CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(CASE))


def ranked(docs: list[tuple], queries: list[tuple], k: int = 20) -> dict:
    """Brute force over all documents: query -> [(rank, key, score)]."""
    counts = {key: Counter(terms_of(text)) for key, text in docs}
    n = sum(bool(c) for c in counts.values())
    total = sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    found = {}
    for query, text in queries:
        scored = []
        for key, c in counts.items():
            norm = 75 + 25 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                        for t in terms_of(text) if t in c)
            if score:
                scored.append((-score, key))
        found[query] = [(i + 1, key, -score) for i, (score, key) in enumerate(sorted(scored)[:k])]
    return {q: rows for q, rows in found.items() if rows}


def made_up_docs(n: int = 3000) -> list[tuple]:
    rng = random.Random(4)
    words = ["the", "of", "and"] * 30 + [f"w{i}" for i in range(400)] + ["Ünder", "ÜNDER", "naïve", "x2"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 40)))) for i in range(n)]
    docs[7] = (7, "the the the w3 " * 3000)
    return docs + [(n, None), (n + 1, ""), (n + 2, "!!! ,,"), (n + 3, docs[5][1]), (n + 4, docs[5][1])]


QUERIES = [(1, "The w3, the W5 and w3 of naïve!"), (2, "w1 w2 w3 w4 w5 w6 w7 w8 w9 the of and"), (3, "unknown"), (4, None), (5, ""), (6, "ünder the"), (7, "the"), (8, "w17")]


def test_terms_follow_the_character_classes():
    text = "Ab-c_d \x7f\x80é, 12³ Straße　x\tÀÉ"
    assert [t.decode() for t in text_terms(text)] == terms_of(text)


def test_equal_to_brute_force(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    queries = spark.createDataFrame([*QUERIES, QUERIES[0]], "item_id long, text string")
    for parts, k in ((1, 20), (7, 3)):
        found: dict = {}
        for r in sorted(search(frame.repartition(parts), queries, k).collect()):
            found.setdefault(r["query"], []).append((r["rank"], r["key"], r["score"]))
        assert found == ranked(docs, QUERIES, k)


def test_blocks_survive_packing_and_bound_their_postings():
    rng = np.random.default_rng(1)
    docs = np.flatnonzero(rng.random(5000) < 0.3)
    counts, lengths = rng.integers(1, 400, len(docs)) // rng.integers(1, 300, len(docs)) + 1, rng.integers(1, 3000, len(docs))
    postings = Postings.unpack(Postings.build(docs, counts, lengths).pack())
    assert all((a == b).all() for a, b in zip(postings.read(), (docs, counts), strict=True))
    norm = length_norm(5000, 900_000)
    worth = impact(counts, norm(lengths))
    assert (postings.bounds(norm)[np.arange(len(docs)) // BLOCK] >= worth).all()
    some = postings.read(np.array([1, 3]))[0]
    assert (some == np.r_[docs[BLOCK:2 * BLOCK], docs[3 * BLOCK:4 * BLOCK]]).all()


def test_index_of_all_terms_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two two"), (2, "two")], "doc_id long, text string")
    assert {r["term"] and bytes(r["term"]) for r in build_index(docs).collect()} == {None, b"one", b"two"}
    queries = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert search(docs.limit(0), queries).count() == 0 and search(docs, queries.limit(0)).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    queries.write.parquet(str(tmp_path / "benchmark.parquet"))
    found = benchmark_matches(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 2
