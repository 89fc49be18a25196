"""Lines repeated across documents, found with levelled sorted runs of line hashes.

Each run is a sorted table of line hashes and the document that keeps the line. A new batch of documents
is anti-joined with the runs by merging: lines held there are repeats, the others become a run of their
own. When a level has several runs, they are merged into one run of the next level, so few runs remain
however many batches came before. Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.llm.common import read_table, stored
from leakless.session import scratch_path

#: Characters dropped at both ends of a line before it is compared.
BLANKS = "\t\n\v\f\r "
#: Shorter lines are never dropped.
LEAST_CHARS = 10
#: Runs of one level that are merged into a run of the next.
RUNS_PER_LEVEL = 3
#: Batches in which a whole table is taken.
BATCHES = 4


def line_key(line: Column) -> Column:
    """What two lines must share to be the same: all but outer blanks and the case of A to Z."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def text_lines(text: Column) -> Column:
    """The lines of a text as an array; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc``, ``text_hash``, ``at`` (place in the text) and a 128-bit hash ``(high, low)`` of each line of ``least_chars`` or more."""
    lines = docs.select(F.col(key_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(text_lines(F.col(text_col))).alias("at", "line"))
    keyed = lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= least_chars)
    return keyed.select("doc", "text_hash", "at", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low"))


class LineRuns:
    """Which document keeps which line, as sorted runs ``(high, low, owner)`` in levels.

    ``runs`` lists the level and path of every live run. A later job goes on from there by handing the list
    to a new object. Merged runs are left in place; their tables are no longer read.
    """

    def __init__(self, spark: SparkSession, runs: list[tuple[int, str]] | None = None, per_level: int = RUNS_PER_LEVEL):
        self.spark, self.runs, self.per_level = spark, list(runs or []), per_level

    def held(self, level: int | None = None) -> DataFrame | None:
        """All lines held in the runs, or in those of one level; None without runs."""
        paths = [path for at, path in self.runs if level in (None, at)]
        return reduce(DataFrame.union, [self.spark.read.parquet(path) for path in paths]) if paths else None

    def _write(self, level: int, lines: DataFrame) -> None:
        path = scratch_path(self.spark, f"line-run-{level}")
        lines.sortWithinPartitions("high", "low").write.parquet(path)
        self.runs.append((level, path))

    def add(self, hashes: DataFrame) -> None:
        """Take in a batch of line hashes: lines that no run holds go to the smallest document of the batch that has them.

        A batch is reduced to its different lines before it is joined, so a very common line is one row there.
        """
        fresh = hashes.groupBy("high", "low").agg(F.min("doc").alias("owner"))
        held = self.held()
        if held is not None:
            fresh = fresh.join(held.select("high", "low").hint("merge"), ["high", "low"], "left_anti")
        self._write(0, fresh)
        level = 0
        while sum(at == level for at, _ in self.runs) >= self.per_level:
            whole = self.held(level).repartition("high", "low")
            self.runs = [(at, path) for at, path in self.runs if at != level]
            level += 1
            self._write(level, whole)


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, key_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS,
                        batches: int = 1) -> DataFrame:
    """``docs`` with repeated lines cut from the text, plus ``n_lines`` (before) and ``n_dropped``, replaced if present.

    A line goes if an earlier batch holds it, or another document of its own batch with a smaller key; in the
    document that keeps it, it stays as often as it stands there. ``batches`` takes the table in so many batches by
    ascending key. Rows that share a key are one document; null keys count as one document after all others. A null
    text becomes an empty one. An empty table gives an empty result and adds an empty run.
    """
    slim = line_hashes(docs, key_col, text_col, least_chars)
    if batches > 1:
        cuts = docs.agg(F.percentile_approx(key_col, [i / batches for i in range(1, batches)], 1000)).first()[0] or []
        later = [F.when(F.col("doc") <= cut, 0).otherwise(1) for cut in cuts]
        slim = slim.withColumn("batch", reduce(Column.__add__, later, F.lit(0)))
    else:
        slim = slim.withColumn("batch", F.lit(0))
    hashes = stored(slim, "line-hashes")
    for batch in range(batches):
        runs.add(hashes.where(F.col("batch") == batch))
    # The document is part of the join key, so a line that very many documents share is dealt to all tasks.
    owned = runs.held().withColumnRenamed("high", "h").withColumnRenamed("low", "l").hint("merge")
    repeats = hashes.join(owned, (F.col("high") == F.col("h")) & (F.col("low") == F.col("l")) & F.col("doc").eqNullSafe(F.col("owner")), "left_anti")
    lost = repeats.groupBy("doc", "text_hash").agg(F.collect_set("at").alias("lost"))

    whole = docs.select(F.struct("*").alias("row"), F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    found = whole.join(lost, F.col("key").eqNullSafe(F.col("doc")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    found = found.select("row", text_lines(F.col("text")).alias("lines"), F.coalesce("lost", F.expr("cast(array() as array<int>)")).alias("lost"))
    kept = F.expr("array_join(transform(array_except(sequence(0, size(lines) - 1), lost), i -> lines[i]), '\\n')")
    columns = [kept.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*columns, F.size("lines").cast("long").alias("n_lines"), F.size("lost").cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them an earlier document holds, and a digest of the text without those."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = drop_repeated_lines(docs, LineRuns(spark), batches=BATCHES)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
