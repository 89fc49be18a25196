"""Ranked lexical search over an inverted index in shards, by Block-Max MaxScore.

A shard holds the posting lists of some thousand documents, compressed in blocks. Every block keeps the
shortest document for each class of term frequency, which bounds the score of its postings whatever
the corpus-wide counts turn out to be. For each query the lists are sorted by their greatest possible
score: the essential ones are read whole, and documents found there are checked against the block
bounds of the others before any of those blocks is decompressed. The best of each shard are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakless.llm.common import read_table, stored

BEST = 20
#: Documents and term occurrences of a shard, whichever is reached first, and postings of a block.
SHARD_DOCS, SHARD_TERMS, BLOCK = 1 << 14, 1 << 22, 128
#: Queries that are answered together; their terms and weights are sent to all tasks.
QUERIES_AT_ONCE = 4096
#: Greatest term frequency of each class but the last, which takes all above.
CLASSES = (1, 2, 4)
#: Bytes of a text to term bytes: A-Z in lower case, all but letters, digits and bytes beyond ASCII to a blank.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def text_terms(text: str | bytes | None) -> list[bytes]:
    """Terms of a text in order: runs of ASCII letters and digits and of characters beyond ASCII."""
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    return raw.translate(TERM_BYTES).split()


def _packed(values: np.ndarray) -> np.ndarray:
    """``values`` in the narrowest unsigned type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class Postings:
    """One term's documents in a shard, in blocks: each holds offsets from its first document, and term frequencies."""

    def __init__(self, firsts: np.ndarray, shortest: np.ndarray, most: np.ndarray, offsets: np.ndarray, counts: np.ndarray):
        self.firsts, self.shortest, self.most, self.offsets, self.counts = firsts, shortest, most, offsets, counts

    @classmethod
    def build(cls, docs: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> Postings:
        """From ascending document numbers, term frequencies and the lengths of those documents."""
        starts = np.arange(0, len(docs), BLOCK)
        edges = np.searchsorted(CLASSES, counts)
        none = np.iinfo(np.int64).max
        shortest = np.stack([np.minimum.reduceat(np.where(edges == k, lengths, none), starts) for k in range(len(CLASSES) + 1)])
        firsts = docs[starts]
        return cls(firsts, shortest, np.maximum.reduceat(counts, starts), _packed(docs - np.repeat(firsts, BLOCK)[: len(docs)]), _packed(counts))

    def pack(self) -> bytes:
        """The whole list as bytes; each array is preceded by its type and size."""
        arrays = [self.firsts, self.shortest.ravel(), self.most, self.offsets, self.counts]
        return b"".join(np.array([a.dtype.itemsize, len(a)], np.int64).tobytes() + a.tobytes() for a in arrays)

    @classmethod
    def unpack(cls, raw: bytes) -> Postings:
        arrays, at = [], 0
        for k in range(5):
            width, n = np.frombuffer(raw, np.int64, 2, at)
            arrays.append(np.frombuffer(raw, np.int64 if k < 3 else f"u{width}", n, at + 16))
            at += 16 + int(width * n)
        return cls(arrays[0], arrays[1].reshape(len(CLASSES) + 1, -1), *arrays[2:])

    def bounds(self, norm) -> np.ndarray:
        """For each block, a number that no posting of it exceeds in ``impact``."""
        most = np.stack([np.minimum(top, self.most) for top in (*CLASSES, np.iinfo(np.int64).max)])
        empty = self.shortest == np.iinfo(np.int64).max
        return np.where(empty, 0, impact(most, norm(np.where(empty, 0, self.shortest)))).max(axis=0)

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Decompress some blocks (default: all): document numbers and term frequencies."""
        if blocks is None:
            return np.repeat(self.firsts, BLOCK)[: len(self.offsets)] + self.offsets, self.counts.astype(np.int64)
        at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        at = at[at < len(self.offsets)]
        return self.firsts[at // BLOCK] + self.offsets[at], self.counts[at].astype(np.int64)


def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences in a document of length ``norm`` are worth: rises with the count up to a million."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


def length_norm(docs: int, terms: int):
    """Lengths to norms: 100 is a document of average length."""
    return lambda n: 75 + 25 * n * docs // max(terms, 1)


def build_index(docs: DataFrame, terms: list[bytes] | None = None, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(shard, term, docs, lengths, postings)``: one for each term of a shard, and one without a term for its documents.

    Documents are indexed where they are read, without a shuffle. ``terms`` limits the posting lists to those terms; lengths
    count all terms. Null and wordless texts are left out.
    """
    wanted = None if terms is None else docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})
    schema = "shard long, term binary, docs long, keys binary, lengths binary, postings binary"

    def shard_rows(number: int, keys: list, lengths: list, found: list, names: dict) -> pa.RecordBatch:
        n = np.array(lengths, np.int64)
        places = np.repeat(np.arange(len(found)), [len(f) for f in found])
        pairs, counts = np.unique(np.concatenate(found).astype(np.int64) * len(found) + places, return_counts=True)
        term, doc = np.divmod(pairs, len(found))
        edges = np.flatnonzero(np.r_[True, term[1:] != term[:-1], True]) if len(term) else np.zeros(1, np.int64)
        spelled = list(names)
        rows = [(number, None, len(keys), np.array(keys, np.int64).tobytes(), n.tobytes(), None)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            rows.append((number, spelled[term[a]], int(b - a), None, None, Postings.build(doc[a:b], counts[a:b], n[doc[a:b]]).pack()))
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["shard", "term", "docs", "keys", "lengths", "postings"])

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        keys, lengths, found, size = [], [], [], 0
        names = {} if wanted is None else wanted.value
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = text_terms(text.as_py())
                if not words:
                    continue
                if wanted is None:
                    for word in words:
                        names.setdefault(word, len(names))
                known = np.array([i for i in map(names.get, words) if i is not None], np.int32)
                keys.append(key)
                lengths.append(len(words))
                found.append(known)
                size += len(known)
                if len(keys) == SHARD_DOCS or size >= SHARD_TERMS:
                    yield shard_rows(number, keys, lengths, found, names)
                    number, keys, lengths, found, size = number + 1, [], [], [], 0
                    names = {} if wanted is None else names
        if keys:
            yield shard_rows(number, keys, lengths, found, names)

    slim = docs.select(F.col(key_col).cast("long").alias("key"), F.col(text_col).cast("binary").alias("text")).where("key is not null")
    return stored(slim.mapInArrow(run, schema), "search-index")


class Shard:
    """The posting lists of one shard, with those that were read whole kept for the next query."""

    def __init__(self, table: pa.Table, norm):
        rows = table.select(["term", "keys", "lengths", "postings"]).to_pylist()
        head = next(r for r in rows if r["term"] is None)
        self.keys, self.norm = np.frombuffer(head["keys"], np.int64), norm
        self.norms = norm(np.frombuffer(head["lengths"], np.int64))
        self.lists = {r["term"]: Postings.unpack(r["postings"]) for r in rows if r["term"] is not None}
        self.bounds = {term: postings.bounds(norm) for term, postings in self.lists.items()}
        self.whole: dict[bytes, tuple] = {}

    def impacts(self, term: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of a whole list."""
        if term not in self.whole:
            docs, counts = self.lists[term].read()
            self.whole[term] = docs, impact(counts, self.norms[docs])
        return self.whole[term]

    def best(self, weights: dict[bytes, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``k`` highest-scoring documents; the smaller keys of equal scores.

        Documents that could only tie with the k-th are kept until the end, so ties are decided by key.
        """
        terms = sorted((t for t in weights if weights[t] > 0 and t in self.lists), key=lambda t: weights[t] * int(self.bounds[t].max()), reverse=True)
        rest = np.cumsum([0, *(weights[t] * int(self.bounds[t].max()) for t in reversed(terms))])[::-1]  # best score from the lists still to come
        scores = np.zeros(len(self.keys), np.int64)
        at, least = 0, 1
        while at < len(terms) and rest[at] >= least:  # essential lists: a document in none of them can't be among the best
            docs, worth = self.impacts(terms[at])
            scores[docs] += weights[terms[at]] * worth
            at += 1
            if at % 4 == 0 or at == len(terms):
                least = max(least, _kth(scores, k))
        found = np.flatnonzero(scores + rest[at] >= least)
        found = found[scores[found] > 0]
        others, points = terms[at:], scores[found]
        if others and len(found):
            blocks = [np.searchsorted(self.lists[t].firsts, found, side="right") - 1 for t in others]
            limits = [np.where(b >= 0, weights[t] * self.bounds[t][b], 0) for t, b in zip(others, blocks, strict=True)]
            open_points = np.sum(limits, axis=0)
            alive = np.ones(len(found), bool)
            for term, block, limit in zip(others, blocks, limits, strict=True):
                alive &= points + open_points >= least  # rejected by block bounds, before their blocks are read
                open_points = open_points - limit
                check = np.flatnonzero(alive & (limit > 0))
                if not len(check):
                    continue
                docs, counts = self.lists[term].read(np.unique(block[check]))
                place = np.minimum(np.searchsorted(docs, found[check]), len(docs) - 1)
                here = docs[place] == found[check]
                hit, place = check[here], place[here]
                points[hit] += weights[term] * impact(counts[place], self.norms[found[hit]])
                least = max(least, _kth(points[alive], k))
            found, points = found[alive], points[alive]
        order = np.lexsort((self.keys[found], -points))[:k]
        return self.keys[found[order]], points[order]


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th highest score, 1 if there are fewer."""
    return max(1, int(np.partition(scores, -k)[-k])) if len(scores) >= k else 1


def term_weight(docs: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``docs`` documents have: a thousand times the logarithm of how rare it is."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


def search(docs: DataFrame, queries: DataFrame, k: int = BEST, key_col: str = "doc_id", text_col: str = "text", query_key: str = "item_id",
           query_text: str = "text") -> DataFrame:
    """``query``, ``rank``, ``key`` and ``score`` of the ``k`` best documents for each query text, fewer if fewer score above 0.

    Terms are matched exactly but for the case of A to Z; repeated query terms count each time. Equal scores rank by ascending key.
    Repeated query rows are one query; texts that share a key are ranked apart. Queries without terms and documents with a null key
    have no rows. Queries are answered in lots, each with an index of its own terms.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_key).alias("query"), F.col(query_text).alias("text")).where("text is not null").distinct()
    lots = -(-asked.count() // QUERIES_AT_ONCE)
    kind = queries.schema[query_key].dataType.simpleString()
    found = spark.createDataFrame([], f"query {kind}, number long, key long, score long")
    for lot in range(lots):
        rows = asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(lots)) == lot).collect()
        found = found.union(_search_lot(docs, rows, k, key_col, text_col, kind, lot))
    order = Window.partitionBy("query", "number").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "key", "score")


def _search_lot(docs: DataFrame, rows: list, k: int, key_col: str, text_col: str, kind: str, lot: int) -> DataFrame:
    """Up to ``k`` rows ``(query, number, key, score)`` of every shard for each query of one lot."""
    spark = docs.sparkSession
    asked = [Counter(text_terms(r["text"])) for r in rows]
    index = build_index(docs, sorted(set().union(*asked)), key_col, text_col)
    totals = index.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow().to_pydict()
    holding = dict(zip(totals["term"], totals["docs"], strict=True))
    n = holding.pop(None, 0)
    length = index.where("term is null").select(F.explode(F.array("lengths"))).mapInArrow(_added_lengths, "n long").agg(F.sum("n")).first()[0] or 0
    weights = {term: term_weight(n, count) for term, count in holding.items()}
    sent = spark.sparkContext.broadcast([{t: times * weights[t] for t, times in terms.items() if t in weights} for terms in asked])
    kinds = pa.schema([("place", pa.int32()), ("key", pa.int64()), ("score", pa.int64())])

    def best_of_shard(table: pa.Table) -> pa.Table:
        shard = Shard(table, length_norm(n, length))
        places, keys, scores = [], [], []
        for place, terms in enumerate(sent.value):
            key, score = shard.best(terms, k)
            places.append(np.full(len(key), place, np.int32))
            keys.append(key)
            scores.append(score)
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in (places, keys, scores)], schema=kinds)

    heaps = index.groupBy("shard").applyInArrow(best_of_shard, "place int, key long, score long")
    names = spark.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)], f"place int, query {kind}")
    return heaps.join(F.broadcast(names), "place").select("query", F.lit(lot << 32).cast("long").bitwiseOR(F.col("place").cast("long")).alias("number"), "key", "score")


def _added_lengths(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([int(np.frombuffer(raw.as_py(), np.int64).sum()) for raw in batch.column(0)], pa.int64())], ["n"])


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The best matching documents of every benchmark item."""
    found = search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
