"""Records of comma files whose quoted fields may hold line breaks, read by many tasks.

Spark splits a large text file into stretches, each read by one task. Whether a stretch starts inside quotes
follows from the number of quotes before it, so they are counted first, for all stretches at once. Each task
then joins the lines of its own records; a record that goes on in the next stretch is joined from its pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text that stands for a missing value in files with a header.
MISSING_TEXT = ("", "NA", "null", "NaN")


def text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_records(spark: SparkSession, paths: str | list[str], header: bool = False) -> DataFrame:
    """``value``: each record of the comma files as text, whole even where quoted fields hold line breaks.

    With ``header`` the first record of every file is left out. Blank lines between records are, too. A file that
    ends inside quotes ends its last record there. Quotes within a field must be doubled, as usual.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stretches = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).withColumn("before", F.coalesce(F.sum("quotes").over(before), F.lit(0)))
    # One entry for each stretch, that is for about 128 MB of text.
    inside = spark.sparkContext.broadcast({(r["file"], r["start"]): r["before"] % 2 == 1 for r in stretches.select("file", "start", "before").collect()})

    def batch(values, file=None, start=None, place=None) -> pa.RecordBatch:
        """Whole records, or with a file one piece of a record that a stretch's border cuts."""
        n = len(values)
        columns = [pa.array(values, pa.string()), pa.array([file] * n, pa.string()), pa.array([start] * n, pa.int64()), pa.array([place] * n, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["value", "file", "start", "place"])

    def join_lines(batches):
        here, waiting, is_open, cut, skip = None, [], False, False, False
        for lot in batches:
            files, starts = lot.column("file"), lot.column("start").to_numpy()
            edges = np.flatnonzero(np.r_[True, (starts[1:] != starts[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False), True]) if len(starts) else []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                stretch, values = (files[int(a)].as_py(), int(starts[a])), lot.column("value").slice(a, b - a)
                if stretch != here:
                    if waiting:
                        yield batch(["\n".join(waiting)], *here, 0 if cut else 1)
                    if stretch not in inside.value:
                        raise RuntimeError("the files were split in another way than when their quotes were counted; read them again")
                    is_open = cut = inside.value[stretch]
                    here, waiting, skip = stretch, [], header and stretch[1] == 0
                odd = pc.count_substring(values, '"').to_numpy() % 2
                if not is_open and not odd.any():
                    yield batch(values.slice(1) if skip else values)
                    skip = False
                    continue
                whole = []
                for value, flips in zip(values.to_pylist(), odd.tolist(), strict=True):
                    waiting.append(value)
                    is_open ^= bool(flips)
                    if is_open:
                        continue
                    if cut:
                        yield batch(["\n".join(waiting)], *here, 0)
                    elif not skip:
                        whole.append("\n".join(waiting))
                    waiting, cut, skip = [], False, False
                yield batch(whole)
        if waiting:
            yield batch(["\n".join(waiting)], *here, 0 if cut else 1)

    found = lines.mapInArrow(join_lines, "value string, file string, start long, place int")
    if any(inside.value.values()):
        # A record's first piece ends its stretch (place 1); the pieces that follow start theirs (place 0).
        number = F.sum("place").over(Window.partitionBy("file").orderBy("start", "place"))
        pieces = found.where("file is not null").withColumn("number", number).groupBy("file", "number").agg(
            F.array_sort(F.collect_list(F.struct("start", "place", "value"))).alias("pieces"))
        joined = pieces.select(F.array_join(F.transform("pieces", lambda p: p["value"]), "\n").alias("value"))
        records = found.where("file is null").select("value").union(joined)
    else:
        records = found.select("value")
    return records.select(F.regexp_replace("value", "\r$", "").alias("value")).where("value <> ''")


def split_fields(records: DataFrame, names: list[str], **options: str) -> DataFrame:
    """The fields of each record as text columns; fields that a short record lacks, and empty ones, are null."""
    parsed = F.from_csv("value", text_schema(names).toDDL(), {"escape": '"', "nullValue": "", "emptyValue": "", **options})
    return records.select(parsed.alias("fields")).select("fields.*")


def read_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Names in the first record of a comma file; an empty name becomes ``_c`` and its place."""
    first = spark.read.option("lineSep", "\n").text(path).first()
    fields = [] if first is None else spark.range(1).select(F.lit(first["value"].rstrip("\r")).alias("value"))
    return [] if first is None else [v or f"_c{i}" for i, v in enumerate(split_fields(fields, [f"f{i}" for i in range(first["value"].count(",") + 1)]).first())]


def read_headed(spark: SparkSession, path: str | list[str], missing: tuple[str, ...] = MISSING_TEXT) -> DataFrame:
    """A comma file with a header as text columns; any spelling in ``missing`` is null. Several files share one header."""
    names = read_header(spark, path)
    rows = split_fields(read_records(spark, path, header=True), names)
    return rows.select([F.when(~F.col(f"`{c}`").isin(*missing), F.col(f"`{c}`")).alias(c) for c in names])
