from __future__ import annotations

import random

import numpy as np

from leakless.llm.fingerprints import LONGEST, as_text, chunk_ends, fingerprint, fingerprint_pair, from_text, gear_hashes, likeness
from leakless.llm.fingerprints import _GEAR


def text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randrange(1, 9))) for _ in range(n))


def test_rolling_hash_equals_its_definition():
    data = np.frombuffer(text(1, 60).encode(), np.uint8)
    rolled, expected = 0, []
    for byte in data.tolist():
        rolled = ((rolled << 1) + int(_GEAR[byte])) & 0xFFFFFFFF
        expected.append(rolled)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_the_text():
    data = np.frombuffer(text(2, 5000).encode(), np.uint8)
    sizes = np.diff([0, *chunk_ends(data)])
    assert sizes.sum() == len(data) and sizes.min() > 0 and sizes.max() <= LONGEST


def test_inserted_text_changes_few_chunks():
    one = text(3, 3000)
    own = fingerprint(one)
    assert likeness(own, fingerprint("New start. " + one)) > 0.98
    assert likeness(own, fingerprint(one[: len(one) // 2])) > 0.98  # contained
    assert likeness(own, fingerprint(text(4, 3000))) < 0.02
    assert (from_text(as_text(own)) == own).all()
    assert likeness(fingerprint(None), fingerprint("")) == 1 and likeness(own, fingerprint("")) == 0


def test_table_with_odd_rows(docs, no_docs):
    rows = fingerprint_pair(docs, "text", ("source", "text")).select("text", "prints.*").collect()
    assert len(rows) == docs.count() and all(r["likeness_1"] == 1 and r["other_1"] == r["fingerprint"] for r in rows)
    assert len({r["fingerprint"] for r in rows}) == len({r["text"] or "" for r in rows})
    assert fingerprint_pair(no_docs, "text", ("source",)).count() == 0
