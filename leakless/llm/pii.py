"""Personal data found by fixed patterns and by a span classifier trained without labels.

Looser candidates than the fixed patterns accept are voted on by labelers: a strict pattern, a list
of known endings and prefixes, the words before the span and its grouping. Expectation-maximisation
estimates how reliable each labeler is, and the resulting probabilities train a classifier on the
candidates' features. What it accepts is added to the fixed patterns' spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.llm.common import read_table, row_function

KINDS = ("email", "ip", "card", "phone")
#: Characters before a span in which cue words count.
CONTEXT = 40

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Endings of domains and starts of phone and card numbers that are in common use.
KNOWN_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "us", "it", "nl", "ch", "at", "ca", "au"}
KNOWN_STARTS = {"phone": re.compile(r"00[1-9]|\(?0[1-9]|\(?[2-9][0-9]{2}\)?(?:[ .-]|[0-9]{7}$)"), "card": re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65")}

#: Loose candidates: an address with blanks or with "at" and "dot" spelled out, and digits with any usual separators.
#: A dot before a blank ends a sentence, unless a known ending follows.
_AT = r"(?:@|\(at\)|\[at\]| at ) ?"
_DOT = rf" ?(?:\.(?! )|\. (?=(?-i:{'|'.join(sorted(KNOWN_ENDINGS))})\b)|(?:\(dot\)|\[dot\]| dot ) ?)"
_SPELLED = re.compile(rf"(?i)(?<![a-z0-9._%+-])[a-z0-9][a-z0-9._%+-]{{0,63}} ?{_AT}[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{2,63}}){{1,4}}")
#: What every match of _SPELLED holds; quicker to look for.
_MAY_BE_SPELLED = re.compile(rf"(?i){_AT}[a-z0-9-]{{1,63}}{_DOT}")
_NAMES_SITE = re.compile(r"(?i) at (?!.*(?: dot |[(\[]dot[)\]]))")
_NUMBER = re.compile(r"(?<![\w.+$€£-])\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,18}+(?!\w)")

CUES = {
    "email": re.compile(r"(?i)e-?mail|contact|write|reach|correo|courriel|adresse|kontakt"),
    "phone": re.compile(r"(?i)phone|\btel\b|\bcall|mobile|\bcell\b|\bfax|telefon|teléfono|téléphone|móvil|handy|whatsapp"),
    "card": re.compile(r"(?i)card|visa|master|amex|credit|karte|tarjeta|carte"),
}
COUNTER_CUES = re.compile(r"(?i)\bid\b|order|invoice|isbn|issn|version|\bno\b|\bnr\b|token|key|page|pages|year|serial|ref|=\s*\"?$|#$")
_GROUPED = {"phone": re.compile(r"[0-9(]{2,6}\)?[ ./-][0-9]{2,4}(?:[ ./-][0-9]{2,4})*"), "card": re.compile(r"[0-9]{4}(?:\W{1,2}[0-9]{4}){2,3}|[0-9]{4}\W{1,2}[0-9]{6}\W{1,2}[0-9]{5}")}

LABELERS = ("strict", "known", "context", "grouped")
#: How reliable labelers are taken to be at first: chance of a yes for true and for false spans, worth PRIOR_SPANS observations.
FIRST_GUESS, PRIOR_SPANS = {"strict": (0.9, 0.02), "known": (0.8, 0.3), "context": (0.8, 0.1), "grouped": (0.8, 0.3)}, 50


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all spans of the fixed patterns: by kind leftmost and without overlap; failing ones are dropped."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > free and _LOCAL.match(text, begin - 1):
            begin -= 1
        domain = _DOMAIN.match(text, at) if begin < at else None
        if domain:
            free = domain.end()
            found.append((begin, free, "email"))
        else:
            free = max(free, at + 1)
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if 14 <= len(m[0]) - m[0].count(" ") - m[0].count("-") <= 19 and passes_luhn(_digits(m[0])):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= sum(map(m[0].count, "0123456789")) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _vote(yes: bool, no: bool) -> int:
    return 1 if yes else 0 if no else -1


def candidates(text: str, fixed: list[tuple[int, int, str]]) -> list[tuple[int, int, str, tuple[int, ...], tuple[int, ...]]]:
    """Start, end, kind, votes (1 yes, 0 no, -1 none) and features of loose candidates, and of the fixed spans of the same kinds."""
    spans = [(s, e, kind, True) for s, e, kind in fixed if kind != "ip"]
    loose = [(*m.span(), "email") for m in _SPELLED.finditer(text)] if _MAY_BE_SPELLED.search(text) else []
    # "Read more at example.com" names a site: with a bare "at" and a plain dot, only a cue before it makes an address.
    loose = [x for x in loose if not _NAMES_SITE.search(text[x[0]:x[1]]) or CUES["email"].search(text, max(0, x[0] - CONTEXT), x[0])]
    for m in _NUMBER.finditer(text):
        n = len(_digits(m[0]))
        if n >= 13 and passes_luhn(_digits(m[0])):
            loose.append((*m.span(), "card"))
        elif n <= 15 and (n != len(m[0]) or CUES["phone"].search(text, max(0, m.start() - CONTEXT), m.start())):
            loose.append((*m.span(), "phone"))
    taken = iter([*fixed, (len(text) + 1, len(text) + 1, "")])
    near = next(taken)
    for start, end, kind in sorted(loose):
        while near[1] <= start:
            near = next(taken)
        if end <= near[0]:
            spans.append((start, end, kind, False))
    out = []
    for start, end, kind, strict in spans:
        span, before = text[start:end], text[max(0, start - CONTEXT):start]
        cue, counter = bool(CUES[kind].search(before)), bool(COUNTER_CUES.search(before))
        if kind == "email":
            known = re.split(r"\W+", span)[-1].lower() in KNOWN_ENDINGS
            grouped = " at " not in span.lower() or " dot " in span.lower()
        else:
            known = span[0] == "+" or bool(KNOWN_STARTS[kind].match(span))
            grouped = span[0] == "+" or bool(_GROUPED[kind].fullmatch(span)) or kind == "phone" and span.isdigit()  # plain digits have no grouping to be wrong
        n = len(_digits(span))
        votes = (_vote(strict, kind != "email"), int(known), _vote(cue and not counter, counter), int(grouped))
        out.append((start, end, kind, votes, (1, int(strict), int(known), int(cue), int(counter), int(grouped), int(n >= 9), int(n >= 12), int("(" in span))))
    return out


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each vote pattern is true, and each labeler's chance of a yes for true and false spans, by expectation-maximisation."""
    guess = np.array([FIRST_GUESS[name] for name in LABELERS])
    rate, share = guess.copy(), 0.5
    for _ in range(rounds):
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for k in range(votes.shape[1]):
            odds += np.where(votes[:, k] == 1, np.log(rate[k, 0] / rate[k, 1]), np.where(votes[:, k] == 0, np.log((1 - rate[k, 0]) / (1 - rate[k, 1])), 0))
        true = 1 / (1 + np.exp(-odds))
        share = float(np.clip((counts @ true + 1) / (counts.sum() + 2), 0.01, 0.99))
        for k in range(votes.shape[1]):
            for side, weight in enumerate((counts * true, counts * (1 - true))):
                yes, cast = weight[votes[:, k] == 1].sum(), weight[votes[:, k] >= 0].sum()
                rate[k, side] = np.clip((yes + PRIOR_SPANS * guess[k, side]) / (cast + PRIOR_SPANS), 0.001, 0.999)
    return true, rate


def _fit_classifier(features: np.ndarray, true: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on soft labels."""
    weights, seen = np.zeros(features.shape[1]), 1e-8
    for _ in range(steps):
        slope = features.T @ (counts * (1 / (1 + np.exp(-features @ weights)) - true)) / counts.sum() + 1e-3 * weights
        seen = seen + slope ** 2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


@dataclass(frozen=True)
class SpanModel:
    """Classifier weights and labeler reliabilities by kind; kinds without candidates add no spans."""

    weights: dict[str, np.ndarray]
    reliability: dict[str, np.ndarray]

    def find(self, text: str | None) -> list[dict]:
        """All spans in order. ``fixed`` tells the fixed patterns' spans from those the classifier adds."""
        text = text or ""
        fixed = fixed_spans(text)
        spans = [(s, e, kind, True) for s, e, kind in fixed]
        for start, end, kind, votes, features in candidates(text, fixed):
            if votes[0] != 1 and kind in self.weights and float(np.dot(self.weights[kind], features)) > 0:
                spans.append((start, end, kind, False))
        spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        return [{"kind": kind, "start": start, "end": end, "fixed": base} for start, end, kind, base in spans]


def _vote_batches(batches):
    for batch in batches:
        rows = [(kind, list(votes), list(features)) for text in batch.column(0).to_pylist() for _, _, kind, votes, features in candidates(text, fixed_spans(text))]
        kinds, votes, features = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(votes, pa.list_(pa.int32())), pa.array(features, pa.list_(pa.int32()))],
                                         ["kind", "votes", "features"])


def fit_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Train on the candidates of all documents.

    Only counts of distinct vote and feature patterns, of which there are few, reach the Spark driver.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    rows = (texts.mapInArrow(_vote_batches, "kind string, votes array<int>, features array<int>")
            .groupBy("kind", "votes", "features").agg(F.count("*").alias("n")).orderBy("kind", "votes", "features").collect())
    weights, reliability = {}, {}
    for kind in sorted({r["kind"] for r in rows}):
        own = [r for r in rows if r["kind"] == kind]
        counts = np.array([r["n"] for r in own], float)
        true, reliability[kind] = estimate_truth(np.array([r["votes"] for r in own]), counts)
        weights[kind] = _fit_classifier(np.array([r["features"] for r in own], float), true, counts)
    return SpanModel(weights, reliability)


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Every column of ``docs`` plus ``spans``: array of kind, start, end (code points, end exclusive) and ``fixed``.

    Null and empty texts have no spans. A column named ``spans`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    find = row_function(lambda: lambda text: (sent.value.find(text),), "spans array<struct<kind: string, start: int, end: int, fixed: boolean>>")
    return docs.withColumn("__found", find(F.col(text_col))).withColumn("spans", F.col("__found.spans")).drop("__found")


def redact(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind, such as ``<email>``; of overlapping spans the first names the whole stretch."""
    if not text or not spans:
        return text
    parts, at, open_end = [], 0, -1
    for span in spans:
        if span["start"] >= open_end:
            parts += [text[at:span["start"]], f"<{span['kind']}>"]
        open_end = at = max(open_end, span["end"])
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind; other columns, and texts without any, stay as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    clean = row_function(lambda: lambda text: (redact(text, sent.value.find(text)),), "text string")
    return docs.withColumn("__clean", clean(F.col(text_col))).withColumn(text_col, F.col("__clean.text")).drop("__clean")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed patterns' spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("spans", lambda s: s["fixed"])
    counts = [F.expr(f"cast(size(filter(spans, s -> s.fixed and s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(as_text(fixed), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
