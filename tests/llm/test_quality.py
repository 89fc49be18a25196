from __future__ import annotations

import re
from collections import Counter

from leakless.llm.quality import judge_quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = re.findall(WORD, text), [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_the_plain_ones(spark, docs):
    extra = spark.createDataFrame([(900, "a b c d e a b c d e\na b\na b\n\n", "en"), (901, "x x x x x x x", "xx"), (902, "a\x0bb\x85c #*$ <&>", None)],
                                  "doc_id long, text string, lang string")
    both = docs.select("doc_id", "text", "lang").union(extra)
    texts = {r["doc_id"]: r["text"] for r in both.collect()}
    rows = judge_quality(both).collect()
    assert len(rows) == both.count()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(texts[r["key"]])
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])


def test_divergent_texts_are_dropped_and_usual_ones_kept(spark, docs):
    usual = docs.where("doc_id < 60 and n_chars > 500").select("doc_id", "text", "lang")
    shouted = usual.selectExpr("doc_id + 1000", "upper(text)", "lang").limit(3)
    symbols = usual.selectExpr("doc_id + 2000", "replace(text, ' ', '%%% ')", "lang").limit(3)
    kept = {r["key"]: r["kept"] for r in judge_quality(usual.dropDuplicates(["doc_id"]).union(shouted).union(symbols)).collect()}
    assert all(kept[i] == (i < 1000) for i in kept) and len(kept) > 10


def test_copies_of_one_junk_text_do_not_set_the_reference(spark, docs):
    usual = docs.where("doc_id < 60 and n_chars > 500").select("doc_id", "text", "lang").dropDuplicates(["doc_id"])
    # Made-up junk without a repeated window, in more copies than there are other texts.
    junk = " ".join(f"%%{i}$$ #{i * 7}#" for i in range(100))
    copies = usual.select("lang").distinct().crossJoin(spark.range(1000, 1100)).selectExpr("id as doc_id", f"'{junk}' as text", "lang")
    rows = judge_quality(usual.union(copies)).collect()
    assert not any(r["base_failed"] for r in rows)
    assert all(r["kept"] == (r["key"] < 1000) for r in rows) and len(rows) > 110


def test_no_rows(no_docs):
    assert judge_quality(no_docs).count() == 0
