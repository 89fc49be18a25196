"""Fixtures of the corpus tests: made-up documents with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = {
    "en": "the of and to in is that for it was on with river table window garden morning because people water little".split(),
    "de": "der die und in den von zu das mit ist für im garten wasser fenster morgen leute weil kleine straße über".split(),
}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY[lang]) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """60 made-up documents, then odd ones: null, empty, blank, without letters, very long, repeated, without language or source."""
    rng = random.Random(5)
    rows = [(i, sentence(rng, "de" if i % 3 == 0 else "en", rng.randrange(20, 120)), "de" if i % 3 == 0 else "en", f"s{i % 4}") for i in range(60)]
    rows += [(60, None, "en", "s0"), (61, "", "de", None), (62, " \n\t ", None, "s1"), (63, "123 !!! 456", "en", "s1"),
             (64, sentence(rng, "en", 30_000), None, "s2"), (65, rows[1][1], "en", "s3"), (1, rows[1][1], "en", rows[1][3])]
    return spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
