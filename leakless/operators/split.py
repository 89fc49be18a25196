"""Exact, reproducible samples and splits.

Rows are ordered by ``md5('<seed>:<id>')`` within each class.  A split needs no
ranks, only the keys at its borders: counts by leading hex digits (uniform
whatever the data) narrow each border down to a few thousand keys, from which
it is picked exactly.  The split is then a comparison of a row's own key with
one or two borders, so no row is shuffled or sorted.

Where every row's rank is wanted, ``ordered_position`` adds the number of rows
in earlier buckets of leading digits to the rank inside the bucket.

Split sizes follow integer quota arithmetic, so any engine reproduces them:
a held-out share is ``ceil(fraction * n)``; stratified quotas use the largest
remainder method with ties to the smaller label.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakless.functions.hashing import hash_bucket, order_key

POSITION = "_pos"
_KEY = "_okey"
_BUCKET = "_obkt"
_OFFSET = "_ooff"
# Offsets tables up to this many rows are broadcast; their size is fixed by
# classes x buckets, never by the data.
_BROADCAST_OFFSETS_MAX = 1 << 20
# Keys from which a border is picked on the driver.
_FEW_KEYS = 4096


def bucket_digits(n_rows: int, rows_per_bucket: int = 250_000) -> int:
    """Hex digits of the MD5 prefix so that a bucket holds about ``rows_per_bucket`` rows."""
    if n_rows <= rows_per_bucket:
        return 1
    return max(1, min(6, math.ceil(math.log(n_rows / rows_per_bucket, 16))))


def ordered_position(df: DataFrame, id_col: str, seed: int = 42, by: tuple[str, ...] = (),
                     n_rows: int | None = None, n_groups: int = 1) -> DataFrame:
    """Add ``_pos``: the 0-based rank of each row within ``by`` in ``(md5 key, id)`` order.

    ``by`` columns must be non-null.  ``n_rows`` (if known) saves a count.
    """
    by = tuple(by)
    if n_rows is None:
        n_rows = df.count()
    digits = bucket_digits(n_rows)
    keyed = df.withColumn(_KEY, order_key(id_col, seed)).withColumn(_BUCKET, hash_bucket(F.col(_KEY), digits))
    counts = keyed.groupBy(*by, _BUCKET).count()
    running = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, _BUCKET, F.coalesce(F.sum("count").over(running), F.lit(0)).alias(_OFFSET))
    if n_groups * 16 ** digits <= _BROADCAST_OFFSETS_MAX:
        offsets = F.broadcast(offsets)
    joined = keyed.join(offsets, [*by, _BUCKET])
    inside = Window.partitionBy(*by, _BUCKET).orderBy(_KEY, id_col)
    return (joined.withColumn(POSITION, F.col(_OFFSET) + F.row_number().over(inside) - 1)
            .drop(_KEY, _BUCKET, _OFFSET))


def largest_remainder(total: int, counts: dict) -> dict:
    """Share ``total`` units over classes in proportion to ``counts``.

    Each class gets ``floor(total * n_c / n)``; leftover units go one each to
    the largest fractional parts, ties to the smaller label.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    quotas = {c: (total * k) // n for c, k in counts.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((total * counts[c]) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class (one small aggregate; classes are few)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def border_keys(df: DataFrame, id_col: str, sizes: dict, ranks: dict, label: str | None = None, seed: int = 42) -> dict:
    """The MD5 key at each wanted 0-based rank of each class: ``{class: {rank: key}}``.

    ``sizes`` and ``ranks`` go by class; without ``label`` there is one class, ``None``. A rank past the last
    row has no key. Each pass over the keys counts the rows by up to four more hex digits, for all borders at once.
    """
    key = order_key(id_col, seed)
    rows = df.select(F.lit(None).cast("string").alias("class") if label is None else F.col(label).alias("class"), key.alias("key"))

    def inside(borders) -> Column:
        places = {(c, prefix) for c, _, prefix, *_ in borders}
        return reduce(Column.__or__, [F.col("class").eqNullSafe(F.lit(c)) & F.col("key").startswith(prefix) for c, prefix in places])

    # A border: class, rank, leading digits of its key, rank among the rows with those digits, how many they are.
    borders = [(c, r, "", r, sizes[c]) for c, wanted in ranks.items() for r in set(wanted) if 0 <= r < sizes[c]]
    while any(n > _FEW_KEYS for *_, n in borders):
        known = len(borders[0][2])
        digits = known + min(4, max(math.ceil(math.log(n / _FEW_KEYS, 16)) for *_, n in borders if n > _FEW_KEYS))
        counts = rows.where(inside(borders)).groupBy("class", F.substring("key", 1, digits).alias("prefix")).count().collect()
        by_class: dict = {}
        for r in sorted(counts, key=lambda r: r["prefix"]):
            by_class.setdefault(r["class"], []).append((r["prefix"], r["count"]))
        narrower = []
        for c, rank, prefix, left, _ in borders:
            for longer, n in by_class[c]:
                if longer.startswith(prefix):
                    if left < n:
                        narrower.append((c, rank, longer, left, n))
                        break
                    left -= n
        borders = narrower
    found: dict = {c: {} for c in ranks}
    if borders:
        near: dict = {}
        for r in rows.where(inside(borders)).collect():
            near.setdefault(r["class"], []).append(r["key"])
        for c, rank, prefix, left, _ in borders:
            found[c][rank] = sorted(k for k in near[c] if k.startswith(prefix))[left]
    return found


def _assign(df: DataFrame, id_col: str, seed: int, sizes: dict, parts: list[tuple[str, dict]], rest: str, label: str | None = None) -> DataFrame:
    """Add ``split``: the first rows of each class go to the first part, up to the rank it ends at, and so on."""
    borders = border_keys(df, id_col, sizes, {c: [ends[c] for _, ends in parts] for c in sizes}, label, seed)
    key, split = F.col(_KEY), F.lit(rest)
    for name, ends in reversed(parts):
        before = [(F.lit(True) if label is None else F.col(label) == F.lit(c)) & (key < borders[c][ends[c]] if ends[c] in borders[c] else F.lit(True))
                  for c in sizes if ends[c] > 0]
        split = F.when(reduce(Column.__or__, before, F.lit(False)), F.lit(name)).otherwise(split)
    return df.withColumn(_KEY, order_key(id_col, seed)).withColumn("split", split).drop(_KEY)


def stratified_holdout(df: DataFrame, label: str, id_col: str, fraction: float = 0.25, seed: int = 42,
                       held_name: str = "validation", kept_name: str = "train") -> DataFrame:
    """Add ``split``: ``ceil(fraction * n)`` rows held out, shared by class with largest remainder."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    held = math.ceil(round(fraction * n, 9))
    quotas = largest_remainder(held, counts)
    return _assign(df, id_col, seed, counts, [(held_name, quotas)], kept_name, label)


def stratified_split3(df: DataFrame, label: str, id_col: str, holdout: float = 0.30, test_share: float = 0.5,
                      seed: int = 42) -> DataFrame:
    """Add ``split``: stratified held-out share, then stratified halving into test and validation.

    Within each class the first ``s_c`` ranked rows are test, the next
    ``h_c - s_c`` validation and the rest train.
    """
    counts = class_counts(df, label)
    n = sum(counts.values())
    h = math.ceil(round(holdout * n, 9))
    held = largest_remainder(h, counts)
    s = math.ceil(round(test_share * h, 9))
    test = largest_remainder(s, held)
    return _assign(df, id_col, seed, counts, [("test", test), ("validation", held)], "train", label)


def random_split3(df: DataFrame, id_col: str, test: float = 0.20, validation: float = 0.20,
                  seed: int = 42) -> DataFrame:
    """Add ``split``: ``ceil(test * n)`` test rows first, then ``ceil(validation * rest)`` validation."""
    n = df.count()
    n_test = math.ceil(round(test * n, 9))
    n_val = math.ceil(round(validation * (n - n_test), 9))
    return _assign(df, id_col, seed, {None: n}, [("test", {None: n_test}), ("validation", {None: n_test + n_val})], "train")


def sample_n(df: DataFrame, id_col: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the first in MD5 key order; ids must be unique."""
    border = border_keys(df, id_col, {None: df.count()}, {None: [n]}, seed=seed)[None].get(n)
    return df if border is None else df.where(order_key(id_col, seed) < border)


def first_n(df: DataFrame, id_col: str, n: int, seed: int = 42) -> DataFrame:
    """The first ``n`` rows in ``(md5 key, id)`` order, for a fixed-size sample."""
    return (df.withColumn(_KEY, order_key(id_col, seed)).orderBy(_KEY, id_col).limit(n).drop(_KEY))
