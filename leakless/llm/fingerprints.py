"""Document fingerprints that survive inserted and removed text: sets of content-defined chunks.

A rolling gear hash sets the borders, so that they move with the content and not with its offset.
Up to the normal size a stricter mask applies and beyond it a looser one, which keeps chunk
lengths close together. Likeness is the shared part of the smaller set, weighted by length.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakless.llm.common import row_function

#: Shortest, normal and longest chunk in bytes of UTF-8.
SHORTEST, NORMAL, LONGEST = 12, 40, 192
#: Bits of the gear hash that must be 0 at a border, before and after the normal size.
STRICT_BITS, LOOSE_BITS = 6, 4
#: The gear hash depends on so many last bytes.
REACH = 32
#: Bytes hashed at once, which bounds the memory taken by one very long text.
BLOCK = 1 << 20

_GEAR = np.random.default_rng(2016).integers(0, 1 << 32, 256, dtype=np.uint32)
_BASE = 0x9E3779B97F4A7C15
_LENGTH_BITS = 16


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte the 32-bit gear hash of it and the 31 bytes before."""
    total, width = _GEAR[data], 1
    while width < REACH:
        total[width:] += total[:-width] << np.uint32(width)
        width *= 2
    return total


def chunk_ends(data: np.ndarray) -> list[int]:
    """Offsets after the last byte of each chunk."""
    strict, loose = [], []
    for start in range(0, len(data), BLOCK):
        lead = min(start, REACH - 1)
        top = gear_hashes(data[start - lead:start + BLOCK])[lead:] >> np.uint32(32 - STRICT_BITS)
        at = np.flatnonzero(top < 1 << (STRICT_BITS - LOOSE_BITS))
        loose += (at + start + 1).tolist()
        strict += (at[top[at] == 0] + start + 1).tolist()
    ends, begin, n = [], 0, len(data)
    while begin < n:
        i = bisect_left(strict, begin + SHORTEST)
        end = strict[i] if i < len(strict) else n
        if end > begin + NORMAL:
            i = bisect_left(loose, begin + NORMAL)
            end = min(loose[i] if i < len(loose) else n, begin + LONGEST, n)
        ends.append(end)
        begin = end
    return ends


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(0, n - 1), _BASE, np.uint64)], dtype=np.uint64)[:n]


_WEIGHTS = _powers(LONGEST)


def fingerprint(text: str | None) -> np.ndarray:
    """Sorted distinct chunks of a text, each as 48 digest bits and 16 length bits; none for a null or empty text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    ends = np.array(chunk_ends(data))
    sizes = np.diff(ends, prepend=0)
    digests = []
    for first in range(0, len(ends), BLOCK // LONGEST):
        own, to = sizes[first:first + BLOCK // LONGEST], ends[first:first + BLOCK // LONGEST]
        starts = np.cumsum(own) - own
        part = _GEAR[data[to[0] - own[0]:to[-1]]].astype(np.uint64) + np.uint64(1)
        part *= _WEIGHTS[np.arange(len(part)) - np.repeat(starts, own)]
        digests.append(np.add.reduceat(part, starts))
    digest = np.concatenate(digests)
    digest = (digest ^ (digest >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    digest ^= digest >> np.uint64(32)
    return np.unique((digest << np.uint64(_LENGTH_BITS)) | sizes.astype(np.uint64))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Bytes in chunks of both over the bytes of the smaller: 1 if one contains the other. Two empty texts are alike."""
    lengths = [int((x & np.uint64((1 << _LENGTH_BITS) - 1)).sum()) for x in (a, b, np.intersect1d(a, b, assume_unique=True))]
    if not min(lengths[:2]):
        return float(lengths[0] == lengths[1])
    return lengths[2] / min(lengths[:2])


def as_text(chunks: np.ndarray) -> str:
    """A fingerprint as text: 16 hexadecimal digits for each chunk."""
    return chunks.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    """The chunks of a fingerprint given as text."""
    return np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64)


def fingerprint_pair(docs: DataFrame, text_col: str = "text", other_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every column of ``docs`` plus ``prints``: the text's ``fingerprint`` and, for the i-th other text, ``other_i`` and ``likeness_i``.

    Null texts count as empty. A column named ``prints`` is replaced.
    """
    def start():
        recent: dict[str | None, np.ndarray] = {}  # in ordered rows, one row's other text is often the next row's own

        def of(text):
            if text not in recent:
                if len(recent) > len(other_cols):
                    del recent[next(iter(recent))]
                recent[text] = fingerprint(text)
            return recent[text]

        def work(text, *others):
            own = of(text)
            rest = [of(other) for other in others]
            return (as_text(own), *(x for other in rest for x in (as_text(other), likeness(own, other))))

        return work

    returns = "fingerprint string" + "".join(f", other_{i} string, likeness_{i} double" for i in range(len(other_cols)))
    return docs.withColumn("prints", row_function(start, returns)(*[F.col(c) for c in (text_col, *other_cols)]))
