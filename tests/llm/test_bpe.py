from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from leakless.llm.bpe import PRE_TOKEN, RANK_FILE, Codec, encode_texts, read_ranks


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(folder, RANK_FILE))


def test_ids_equal_those_of_a_merge_by_rank_and_decode_to_the_text(vocabulary):
    own = Codec(vocabulary)
    other = tiktoken.Encoding("same", pat_str=PRE_TOKEN.pattern, mergeable_ranks={b: i for i, b in enumerate(vocabulary)}, special_tokens={})
    rng = random.Random(3)
    pieces = ["the", " and", "  ", "\n", "'s", "'ll", "é", "日本", "\x1c", "\x85", "123", "!?", "<unk>", "▁", "\x00", " ", "🙂", "ſ"]
    texts = ["", "a" * 20_000, " " * 3000 + "x", *("".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(500))]
    for text in texts:
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == other.encode_ordinary(text)
        assert own.decode(packed) == text.encode()


def test_table_with_odd_rows(vocabulary, docs, no_docs):
    rows = encode_texts(docs, decode=True).select("text", "tokens.*").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert bytes(r["decoded"]).decode() == (r["text"] or "") and r["n_tokens"] == len(r["ids"]) // 4
    assert encode_texts(no_docs).count() == 0


def test_ranks_with_gaps_are_refused(tmp_path):
    path = tmp_path / "ranks"
    path.write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        read_ranks(str(path))
