"""URL filter: allow and block rules first, then logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakless.llm.common import row_function

BITS, SIZES = 15, (3, 4, 5)
#: Labelled URLs read at most; the first ones by a hash of the URL.
MOST_LABELLED = 5000
STEPS, RATE, PENALTY = 300, 0.5, 1e-4

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and where ``://`` is missing."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


@dataclass(frozen=True)
class Rules:
    """Verdicts by host and the start of the path, as ``{"org/": "allow", "example.org/es/": "block"}``."""

    verdicts: dict[str, str]

    def find(self, host: str, path: str) -> str | None:
        """The longest rule for the host or a domain above it whose path the given one starts with."""
        fits = []
        for rule in self.verdicts:
            domain, slash, start = rule.partition("/")
            if (host == domain or host.endswith("." + domain)) and path.startswith(slash + start):
                fits.append(rule)
        return max(fits, key=lambda rule: (len(rule), rule), default=None)


def url_features(host: str, path: str) -> np.ndarray:
    """Distinct buckets of the 3- to 5-grams of host and path, which are told apart. Digits count as one character."""
    found = set()
    for part in (f"h^{host}$", f"p^{path}$" if path else ""):
        part = re.sub(r"[0-9]+", "0", part)
        found.update(part[0] + part[i:i + n] for n in SIZES for i in range(1, len(part) - n + 1))
    return np.array(sorted({zlib.crc32(gram.encode("utf-8", "surrogatepass")) & ((1 << BITS) - 1) for gram in found}), np.int64)


@dataclass(frozen=True)
class UrlModel:
    """Weights of the hashed n-grams; a positive sum speaks for blocking."""

    weights: np.ndarray
    bias: float

    def block_probability(self, host: str, path: str) -> float:
        at = url_features(host, path)
        z = self.bias + self.weights[at].sum() / max(1.0, len(at) ** 0.5)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked", most: int = MOST_LABELLED) -> UrlModel:
    """Fit on a table of URLs and labels (1 or true: block). Rows with a null are left out.

    The table is meant to be small; of a larger one, the ``most`` distinct rows with the least hashes are used.
    Without rows of both labels nothing can be learned and every URL gets the share of blocked ones, or 0.
    """
    rows = (labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("int").alias("y")).dropna().distinct()
            .orderBy(F.xxhash64("url"), "url", "y").limit(most).collect())
    y = np.array([r["y"] for r in rows], float)
    weights = np.zeros(1 << BITS)
    if len(set(y.tolist())) < 2:
        return UrlModel(weights, 30.0 if len(y) and y[0] else -30.0)
    at = [url_features(*split_url(r["url"])) for r in rows]
    sizes = np.array([len(a) for a in at])
    columns, owner = np.concatenate(at), np.repeat(np.arange(len(at)), sizes)
    values = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    bias, seen, seen_bias = 0.0, np.full(1 << BITS, 1e-8), 1e-8
    for _ in range(STEPS):
        z = bias + np.bincount(owner, values * weights[columns], len(at))
        error = balance * (1 / (1 + np.exp(-z)) - y) / len(y)
        slope = np.bincount(columns, values * error[owner], 1 << BITS) + PENALTY * weights
        seen += slope ** 2
        seen_bias += error.sum() ** 2
        weights -= RATE * slope / np.sqrt(seen)
        bias -= RATE * error.sum() / seen_bias ** 0.5
    return UrlModel(weights, float(bias))


def filter_urls(pages: DataFrame, model: UrlModel, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """Every column of ``pages`` plus ``judged``: ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` (0 to 1).

    A rule's verdict holds; the model judges URLs without one. A column named ``judged`` is replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast((model, Rules(rules)))

    def start():
        own, listed = sent.value

        def work(url):
            host, path = split_url(url)
            rule, score = listed.find(host, path), own.block_probability(host, path)
            return host, path, rule, listed.verdicts[rule] if rule else ("block" if score >= 0.5 else "allow"), score

        return work

    returns = "host string, path string, rule string, verdict string, block_score double"
    return pages.withColumn("judged", row_function(start, returns)(F.col(url_col)))
