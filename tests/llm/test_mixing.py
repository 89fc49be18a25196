from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from leakless.llm.common import words
from leakless.llm.mixing import fit_lengths, mix_sources, source_targets


def test_targets_stop_at_three_times_the_source():
    targets = source_targets({"b": 10, "a": 1000, None: 500, "c": 5, "d": 0})
    assert list(targets) == ["a", "b", "c", "d", None] and targets["b"] == 30 and targets["c"] == 15 and targets["d"] == 0
    assert abs(sum(targets.values()) - 1515) < 1e-6 and abs(targets[None] - 2 * targets["a"]) < 1e-6


def test_small_budgets_are_fitted_as_well_as_can_be():
    rng = np.random.default_rng(1)
    for _ in range(100):
        lengths = np.unique(rng.integers(1, 40, 4))
        counts = rng.integers(1, 4, len(lengths))
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        taken = fit_lengths(lengths, counts, budget)
        best = max(s for k in product(*(range(c + 1) for c in counts)) if (s := int((lengths * k).sum())) <= budget)
        assert (taken <= counts).all() and (taken >= 0).all() and (lengths * taken).sum() == best


def test_awkward_lengths_are_fitted_over_the_whole_budget():
    """Few long lengths: the last words only fit if documents taken before are exchanged."""
    lengths, counts = np.array([3001, 4999, 5003]), np.array([40, 40, 40])
    for budget in (200_003, 250_000, 311_111):
        taken = fit_lengths(lengths, counts, budget)
        sums = (lengths[0] * np.arange(41))[:, None, None] + (lengths[1] * np.arange(41))[:, None] + lengths[2] * np.arange(41)
        assert (lengths * taken).sum() == sums[sums <= budget].max() and (taken <= counts).all()
    assert fit_lengths(np.array([700]), np.array([10**6]), 350_000_123).tolist() == [500_000]


def test_other_columns_keep_their_values(docs):
    named = {c: F.lit(f"own {c}") for c in ("place", "whole", "budget", "row", "key", "spread", "quota")}
    sized = docs.withColumn("size", F.size(words(F.col("text")))).withColumns(named)
    found = mix_sources(sized)
    assert found.columns == [*sized.columns, "source_size", "target", "copies"]
    assert {tuple(r[c] for c in named) for r in found.collect()} == {tuple(f"own {c}" for c in named)}


def test_sources_come_near_their_targets_and_reruns_agree(docs, no_docs):
    sized = docs.withColumn("size", F.size(words(F.col("text")))).withColumn("copies", F.lit("clash"))
    rows = mix_sources(sized).collect()
    assert len(rows) == docs.count() and all(0 <= r["copies"] <= 3 for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        if source != "s2":  # most of s2 is one text of 30,000 words, which fits whole or not at all
            assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 20
    key = lambda found: sorted((r["doc_id"], r["copies"]) for r in found)
    assert key(mix_sources(sized.repartition(3)).collect()) == key(rows)
    assert mix_sources(no_docs.withColumn("size", F.lit(0))).count() == 0
