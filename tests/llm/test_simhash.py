from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from leakless.llm import simhash as module
from leakless.llm.components import connected_components
from leakless.llm.simhash import drop_near_duplicates, link_buckets, near_duplicates, simhash


def plain_groups(values: list[int], buckets: list[int], radius: int = 4) -> list[int]:
    """First member of each value's group, comparing every pair."""
    parent = list(range(len(values)))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if buckets[i] == buckets[j] and (values[i] ^ values[j]).bit_count() <= radius:
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return [top(i) for i in range(len(values))]


def near_values(rng: np.random.Generator, n: int, centres: int = 5, flips: int = 6) -> np.ndarray:
    values = rng.integers(0, 2**63, centres, dtype=np.uint64)[rng.integers(0, centres, n)]
    for _ in range(flips):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
    return values


def test_fingerprint_equals_its_definition():
    rng = random.Random(1)
    for n in (0, 1, 3, 4, 5, 300):
        words = [rng.choice(["The", "a", "É", "tree", "x,"]) for _ in range(n)]
        lowered = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        shingles = [" ".join(lowered[i:i + 4]) for i in range(max(1, n - 3))] if n else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash("\x0b".join(words)) % 2**64 == expected
    assert simhash(None) == 0


def test_bit_sliced_links_equal_every_pair_compared():
    rng = np.random.default_rng(0)
    for _ in range(25):
        n = int(rng.integers(1, 300))
        buckets, values = np.sort(rng.integers(0, rng.integers(1, 40), n)), near_values(rng, n)
        assert link_buckets(buckets, values).tolist() == plain_groups(values.tolist(), buckets.tolist())


def test_groups_equal_every_pair_compared_also_in_split_buckets(spark, monkeypatch):
    values = np.unique(near_values(np.random.default_rng(4), 400)).view(np.int64)
    table = spark.createDataFrame([(int(v),) for v in values], "value long")
    expected = plain_groups(values.view(np.uint64).tolist(), [0] * len(values))
    for part in (1 << 13, 7):
        monkeypatch.setattr(module, "PART", part)
        roots = dict(tuple(r) for r in connected_components(module.fingerprint_links(table)).collect())
        found = [roots.get(int(v), int(v)) for v in values]
        pairs = {(a, b) for a, b in zip(found, expected, strict=True)}
        assert len(pairs) == len(set(found)) == len(set(expected))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(chain, "u long, v long")).collect())
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)}


def test_one_document_of_each_group_stays(docs, no_docs):
    groups = {r["key"]: r["component"] for r in near_duplicates(docs).collect()}
    assert groups[65] == groups[1] == 1 and groups[60] == groups[61] == groups[62] == 60
    odd = docs.union(docs.limit(3)).unionByName(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    kept = drop_near_duplicates(odd)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))
    assert drop_near_duplicates(no_docs).count() == 0
