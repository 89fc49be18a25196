"""Shared pieces of the corpus operators: the word rule, table access and text functions run in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leakless.session import scratch_path, table_path

#: Characters between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new folder of the shared checkpoint storage and read back.

    Cuts lineage like ``checkpoint()`` but keeps columns compressed and sizes known to the optimizer.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def row_function(start: Callable[[], Callable], returns: str) -> Callable[..., Column]:
    """A column function from plain Python: ``start()`` runs once per task and gives ``work(*values) -> tuple``.

    ``returns`` is the DDL of the resulting struct. Marked non-deterministic so that a filter on the
    result is never pushed below it, which would run the work twice.
    """
    kind = StructType.fromDDL(returns)
    names, types = kind.names, [to_arrow_type(f.dataType) for f in kind.fields]

    def batch_result(rows: list[tuple]) -> pa.StructArray:
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            yield batch_result([work(value.as_py()) for value in batch])

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            yield batch_result([work(*(v.as_py() for v in row)) for row in zip(*batch, strict=True)])

    single, multiple = (F.arrow_udf(f, kind).asNondeterministic() for f in (one, several))
    return lambda *columns: (single if len(columns) == 1 else multiple)(*columns)


#: Keys with more than one in so many rows are joined by broadcast; there are fewer than this many of them.
FREQUENT = 4096


def join_by_frequency(rows: DataFrame, lookup: DataFrame, on: list[str], count_col: str = "copies") -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row for each key and, as ``count_col``, its number of rows.

    Keys with over a 4096th of all rows go to every task, the others by a shuffle, so no task gets the rows of a frequent key.
    """
    total = lookup.agg(F.sum(count_col)).first()[0] or 0
    frequent = F.col(count_col) * FREQUENT > total
    often, seldom = F.broadcast(lookup.where(frequent)), lookup.where(~frequent)
    return rows.join(often, on).unionByName(rows.join(often, on, "left_anti").join(seldom, on))
