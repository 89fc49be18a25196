"""Reproducible row orderings.

Rows are ordered by the lower-case hex MD5 of ``'<seed>:<id>'`` and then by
the id.  The order depends only on the id and the seed, never on partitioning
or input order, and any engine with MD5 reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_key(id_col: str, seed: int = 42) -> Column:
    """Hex MD5 of ``'<seed>:<id>'``; ties (impossible in practice) break on the id."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def hash_bucket(key: Column, hex_digits: int) -> Column:
    """Bucket number from the leading hex digits of an MD5 key (uniform, skew-free)."""
    return F.conv(F.substring(key, 1, hex_digits), 16, 10).cast("int")
