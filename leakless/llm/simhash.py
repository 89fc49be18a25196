"""Near-duplicates by SimHash, compared bit-sliced.

Fingerprints that may be close share some of their bits exactly; such candidates are gathered
and stored as vertical bit planes. Distances of many pairs are then counted at once with
carry-save adders on the planes, and words in which every pair exceeds the radius are dropped.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.llm.common import read_table, row_function, stored
from leakless.llm.components import connected_components

SHINGLE_WORDS, RADIUS = 4, 4
#: Fingerprints are cut into RADIUS + SPARE blocks; two within the radius agree in at least SPARE of them.
SPARE = 2
#: Fingerprints of one bucket that are compared in one cell; larger buckets are split into cells of two parts.
PART = 1 << 13
#: Rows gathered before their whole buckets are compared, and bit planes added between checks of the radius.
ROWS_AT_ONCE, PLANES_AT_ONCE = 1 << 18, 8


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint, as a signed number: a bit is set if it is set in over half of the shingle hashes.

    Words are lower-cased (A-Z) and repeats count. A text shorter than a shingle is one shingle;
    a null text and a text without words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n], ends[min(shingle, len(words)) - 1:], strict=True)], np.uint64)
    counts = sum(np.unpackbits(hashes[i:i + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                 for i in range(0, n, ROWS_AT_ONCE))
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit b of all values as row b, 64 values to a word, with two empty words at the end."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    return np.pad(planes, ((0, 0), (0, 2)))


def _exceeds(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, over: np.ndarray, radius: int) -> np.ndarray:
    """Where the counted number (``over``: 8 or more) is greater than ``radius``."""
    greater, equal = over, ~over
    for bit, digit in ((4, fours), (2, twos), (1, ones)):
        if radius & bit:
            equal = equal & digit
        else:
            greater, equal = greater | (equal & digit), equal & ~digit
    return greater


def close_at_shift(planes: np.ndarray, shift: int, valid: np.ndarray, radius: int) -> np.ndarray:
    """Positions i, of those set in the packed ``valid``, whose value differs from that at i + shift in up to ``radius`` bits."""
    skip, bits = divmod(shift, 64)
    live = np.flatnonzero(valid)
    alive = valid[live]
    ones, twos, fours, over = (np.zeros(len(live), np.uint64) for _ in range(4))

    def differing(b: int) -> np.ndarray:
        other = planes[b][live + skip] >> np.uint64(bits)
        if bits:
            other |= planes[b][live + skip + 1] << np.uint64(64 - bits)
        return planes[b][live] ^ other

    for b in range(0, 64, 2):
        x, y = differing(b), differing(b + 1)
        either = ones ^ x
        carry = (ones & x) | (either & y)
        ones = either ^ y
        more = twos & carry
        twos = twos ^ carry
        over = over | (fours & more)
        fours = fours ^ more
        if b % PLANES_AT_ONCE == PLANES_AT_ONCE - 2:
            alive = alive & ~_exceeds(ones, twos, fours, over, radius)
            keep = np.flatnonzero(alive)
            if len(keep) < len(live):
                live, alive, ones, twos, fours, over = (a[keep] for a in (live, alive, ones, twos, fours, over))
            if not len(live):
                return live
    word, bit = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return live[word] * 64 + bit


def link_buckets(buckets: np.ndarray, values: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each value, the index of the first one it is linked to, directly or through others of its bucket.

    ``buckets`` is sorted. Pairs are compared at shift 1, 2, ... within their bucket, all buckets at once.
    """
    n = len(values)
    root = np.arange(n)
    if not n:
        return root
    first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[first, n])
    after = np.repeat(first + sizes, sizes) - np.arange(n)  # values from here to the bucket's end
    open_size = np.repeat(sizes, sizes)  # 0 once a bucket is linked throughout
    rows, planes, shift = np.empty(0, np.int64), None, 1
    while shift < open_size.max():
        if planes is None or (open_size[rows] > shift).sum() < 0.7 * len(rows):
            rows = np.flatnonzero(open_size > shift)
            planes = np.pad(bit_planes(values[rows].astype(np.uint64)), ((0, 0), (0, int(open_size.max()) // 64 + 2)))
        here = np.flatnonzero((after[rows] > shift) & (open_size[rows] > shift))
        here = here[root[rows[here]] != root[rows[here + shift]]]
        inside = np.zeros(-(-len(rows) // 64) * 64, np.uint8)
        inside[here] = 1
        at = close_at_shift(planes, shift, np.packbits(inside, bitorder="little").view(np.uint64), radius)
        if len(at):
            for x, y in np.unique(np.stack([root[rows[at]], root[rows[at + shift]]]), axis=1).T.tolist():
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                root[max(x, y)] = min(x, y)
            while not np.array_equal(further := root[root], root):
                root = further
            linked = np.maximum.reduceat(root, first) == np.minimum.reduceat(root, first)
            open_size[np.repeat(linked, sizes)] = 0
        shift += 1
    return root


def _link_batches(radius: int):
    """A function over Arrow batches of sorted ``(bucket, cell, value)`` giving links ``(u, v)`` as a star for each group."""

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.r_[0, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else np.empty(0, np.int64)
        root = link_buckets(group, values.view(np.uint64), radius)
        at = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(values[at]), pa.array(values[root[at]])], ["u", "v"])

    def run(batches):
        keys, values = np.empty((0, 2), np.int64), np.empty(0, np.int64)
        waiting, rows = [], 0
        for batch in batches:
            waiting.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += batch.num_rows
            if rows < ROWS_AT_ONCE:
                continue
            keys = np.concatenate([keys, *(np.stack(w[:2], axis=1) for w in waiting)])
            values, waiting, rows = np.concatenate([values, *(w[2] for w in waiting)]), [], 0
            last = np.flatnonzero((keys != keys[-1]).any(axis=1))  # the last group may go on in the next batch
            whole = last[-1] + 1 if len(last) else 0
            if whole:
                yield links(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
        keys = np.concatenate([keys, *(np.stack(w[:2], axis=1) for w in waiting)])
        yield links(keys, np.concatenate([values, *(w[2] for w in waiting)]))

    return run


def _bucket_keys(value: Column, radius: int) -> Column:
    """Array of bucket numbers: for each choice of SPARE blocks, the bits of those blocks."""
    blocks = radius + SPARE
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), SPARE)):
        key = F.lit(number).cast("long")
        for i in chosen:
            width = edges[i + 1] - edges[i]
            key = F.shiftleft(key, width).bitwiseOR(F.shiftrightunsigned(value, edges[i]).bitwiseAND((1 << width) - 1))
        keys.append(key)
    return F.array(*keys)


def fingerprint_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct ``value``s within ``radius`` bits of each other, as few stars.

    Buckets over PART values are split into cells, one for each two parts, so that no task holds
    a bucket that grows with the data and every pair still meets.
    """
    keyed = values.select("value", F.explode(_bucket_keys(F.col("value"), radius)).alias("bucket"))
    crowded = stored(keyed.groupBy("bucket").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1"), "crowded")
    cells = keyed.join(crowded, "bucket", "left").withColumn("part", F.expr("pmod(xxhash64(value), parts)")).select(
        "bucket", F.expr("""explode(if(parts is null, array(0L),
            transform(sequence(0L, parts - 1), p -> least(p, part) * parts + greatest(p, part))))""").alias("cell"), "value")
    return (cells.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
            .mapInArrow(_link_batches(radius), "u long, v long"))


def near_duplicates(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``key``, ``text_hash``, ``value`` (fingerprint), ``root`` and ``component`` for every row.

    ``root`` names the group of near-duplicates by one of its fingerprints, ``component`` by its smallest key.

    Documents are linked if their fingerprints differ in up to ``radius`` bits. Null and wordless texts
    have fingerprint 0 and link like any other. Null keys are never the smallest unless a component has
    no other; repeated rows are all returned. Equal fingerprints are compared once, however many share them.
    """
    value = row_function(lambda: lambda text: (simhash(text, shingle),), "value long")
    rows = stored(docs.select(F.col(key_col).alias("key"), F.xxhash64(text_col).alias("text_hash"), value(F.col(text_col)).alias("f"))
                  .select("key", "text_hash", "f.value"), "fingerprints")
    distinct = stored(rows.groupBy("value").agg(F.min("key").alias("least_key")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("value"), radius))
    placed = distinct.join(roots.withColumnRenamed("u", "value"), "value", "left").withColumn("root", F.coalesce("root", "value"))
    least = placed.groupBy("root").agg(F.min("least_key").alias("component"))
    return rows.join(placed.select("value", "root").join(least, "root"), "value").select("key", "text_hash", "value", "root", "component")


def drop_near_duplicates(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates: that of the smallest key, then text hash.

    Columns stay as they are. Of rows equal in key and text, one stays.
    """
    groups = near_duplicates(docs, key_col, text_col, shingle, radius)
    chosen = groups.groupBy("root").agg(F.min(F.struct(F.isnull("key").alias("unknown"), "key", "text_hash")).alias("first")).select("first.*")
    hashed = docs.withColumn("__text_hash", F.xxhash64(text_col))
    kept = hashed.join(chosen, hashed[key_col].eqNullSafe(chosen["key"]) & (hashed["__text_hash"] == chosen["text_hash"]), "left_semi")
    return kept.dropDuplicates([key_col, "__text_hash"]).drop("__text_hash")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(F.col("key").alias("doc_id"), F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
