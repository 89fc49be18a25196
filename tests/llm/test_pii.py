from __future__ import annotations

import random
import re

import numpy as np

from leakless.llm.pii import KINDS, candidates, estimate_truth, find_personal_data, fit_span_model, fixed_spans, passes_luhn, redact, redact_personal_data


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """The fixed patterns as written down, without any care for speed."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or kind == "phone" and 10 <= len(digits) <= 15 \
                    or kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_fixed_patterns_equal_the_plain_ones():
    rng = random.Random(1)
    parts = [*"0123456789" * 2, *"a@@..-+ _%()é", "b.c", "@x.y", "4111111111111111", "+1 (555) 010-9999"]  # made-up numbers
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(40)))
        assert fixed_spans(text) == plain_spans(text), text


def test_reliable_labelers_are_recognised():
    rng = np.random.default_rng(2)
    true = rng.random(20_000) < 0.4
    rates = [(0.95, 0.05), (0.8, 0.3), (0.9, 0.1), (0.6, 0.5)]
    votes = np.stack([np.where(true, rng.random(len(true)) < a, rng.random(len(true)) < b) for a, b in rates], axis=1).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, found = estimate_truth(patterns, counts.astype(float))
    assert np.abs(found - np.array(rates)).max() < 0.06


def test_classifier_adds_spelled_out_addresses_and_keeps_the_fixed_spans(spark):
    # Made-up people and numbers.
    rows = [(i, f"Contact a{i}@mail.example.com or phone +1 (555) 010-{1000 + i}.") for i in range(60)]
    rows += [(100 + i, f"Please write an email: ann{i} (at) example (dot) com, or call phone (555) 010-{2000 + i}") for i in range(60)]
    rows += [(300, "pages 10-12, order 1234-5678 of 2019-2020"), (301, None), (302, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(docs, fit_span_model(docs)).collect()}
    assert [s["kind"] for s in found[5]] == ["email", "phone"] and all(s["fixed"] for s in found[5])
    assert [s["kind"] for s in found[105]] == ["email", "phone"] and not any(s["fixed"] for s in found[105])
    assert found[300] == found[301] == found[302] == []


def test_an_address_or_number_is_judged_alike_in_every_document(spark):
    # Made-up people and numbers.
    rows = [(i, f"Contact a{i}@mail.example.com or phone +1 (555) 010-{1000 + i}.") for i in range(60)]
    rows += [(100 + i, f"Please write an email: ann{i} (at) example (dot) com, or call phone (555) 010-{2000 + i}") for i in range(60)]
    model = fit_span_model(spark.createDataFrame(rows, "doc_id int, text string"))
    for text, hidden in [("Write to anna @ example.com. She answers.", "Write to <email>. She answers."),
                         ("Write to anna@ example.com", "Write to <email>"), ("Send an email to anna @ example . com", "Send an email to <email>"),
                         ("Contact anna at example.com", "Contact <email>"), ("Read more at example.com",) * 2,
                         ("Phone: 5550101234.", "Phone: <phone>."), ("Telefon 03055501012", "Telefon <phone>"),
                         ("We write at noon. It rains at home. Then 5550101234 drops fell.",) * 2]:
        assert redact(text, model.find(text)) == hidden
    for text in ("anna @ example.com", "anna at example dot com", "anna@example .com", "anna [at] example.com", "anna @ example. com"):
        assert [c[:3] for c in candidates(text, [])] == [(0, len(text), "email")]


def test_a_rare_kind_is_learned_from_a_large_table(spark):
    # One made-up card number among 200,000 documents.
    docs = spark.range(200_000).selectExpr("if(id = 77, 'Visa card 4111 1111 1111 1111', concat('text ', id)) as text")
    assert set(fit_span_model(docs).weights) == {"card"}


def test_redaction(docs, no_docs):
    assert redact("ab cd", [{"kind": "email", "start": 0, "end": 2}, {"kind": "ip", "start": 1, "end": 4}]) == "<email>d"
    assert redact(None, []) is None
    model = fit_span_model(docs)
    assert redact_personal_data(docs, model).exceptAll(docs).count() == 0  # nothing personal in them
    assert redact_personal_data(no_docs, fit_span_model(no_docs)).count() == 0
