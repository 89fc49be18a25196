from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from leakless.llm.bpe import RANK_FILE, Codec, read_ranks
from leakless.llm.token_counts import CountedText, count_edited_tokens


@pytest.fixture(scope="module")
def codec():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Codec(read_ranks(os.path.join(folder, RANK_FILE)))


def test_counts_follow_random_edits(codec):
    rng = random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "'s", "1", "!", "\x1c", "é", " ", "word"]
    draw = lambda most: "".join(rng.choices(parts, k=rng.randrange(most)))
    for _ in range(500):
        text = draw(rng.choice([3, 50, 800]))
        counted = CountedText(text, codec)
        for _ in range(6):
            start = rng.randrange(len(text) + 1)
            end, new = min(len(text), start + rng.choice([0, 1, 3, 200])), draw(rng.choice([2, 60]))
            text = text[:start] + new + text[end:]
            assert counted.replace(start, end, new) == len(codec.encode(text)) // 4 and counted.text() == text


def test_a_small_edit_of_a_long_text_encodes_little(codec):
    counted = CountedText("some words here, " * 20_000, codec)
    counted.replace(100_000, 100_003, "new")
    assert counted.encoded_chars < 1000


def test_many_edits_in_one_place_stay_cheap(codec):
    counted, text = CountedText("some words here, " * 500, codec), "some words here, " * 500
    for k in range(400):
        new, before = f"inserted text number {k} with more words in it, " * 8, counted.encoded_chars
        text = text[:4000] + new + text[4000:]
        counted.replace(4000, 4000, new)
        assert counted.encoded_chars - before < 2000
    assert counted.text() == text and counted.n_tokens == len(codec.encode(text)) // 4


def test_table_with_odd_rows(codec, docs, no_docs):
    edits = F.expr("""case when doc_id % 5 = 0 then null else array(struct(2L as start, 9L as end, 'new words' as text), null,
                      struct(null as start, 1L as end, 'x' as text), struct(-5L as start, 0L as end, null as text)) end""")
    rows = count_edited_tokens(docs.withColumn("edits", edits)).select("doc_id", "text", "counts.*").collect()
    for r in rows:
        text = r["text"] or ""
        edited = text if r["doc_id"] % 5 == 0 else text[:2] + "new words" + text[9:]
        assert (r["n_tokens"], r["n_tokens_edited"]) == (len(codec.encode(text)) // 4, len(codec.encode(edited)) // 4)
    assert count_edited_tokens(no_docs.withColumn("edits", edits)).count() == 0
