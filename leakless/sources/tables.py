"""Reading raw inputs and writing result tables.

Inputs arrive as Parquet tables, as headerless or headed comma files, or as
zipped comma files.  All readers return lazy DataFrames with explicit schemas,
so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import io
import json
import os
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakless.session import checkpoint_root
from leakless.sources.records import MISSING_TEXT, read_headed, read_records, split_fields, text_schema


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, and spread over the cluster's cores if it came to rest in fewer partitions.

    The partitions are counted on the stored result, so the plan runs once.
    """
    checkpoint_root(df.sparkSession)
    done = df.checkpoint()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return done if done.rdd.getNumPartitions() >= cores else done.repartition(cores).checkpoint()


def in_id_order(df: DataFrame, id_col: str) -> DataFrame:
    """``df`` with its rows dealt and ordered by id.

    Sums of fractions depend on the order in which they are added. Ordered by id, what is fitted on some rows comes
    out the same to the last digit whatever the others hold.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    width = max(cores, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(width, id_col).sortWithinPartitions(id_col)


def settled(df: DataFrame, id_col: str) -> DataFrame:
    """``df`` checkpointed with its rows in the order of their ids."""
    return checkpointed(in_id_order(df, id_col))


def balanced(df: DataFrame) -> DataFrame:
    """Spread a plain file scan over the cluster's cores when it arrives in fewer partitions.

    A table stored as one large row group scans as a single task, and every
    narrow step after it would run on one core.  Inputs that already split
    into at least ``defaultParallelism`` partitions are left untouched (no
    shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``, spread over the cluster's cores."""
    return balanced(spark.read.parquet(os.path.join(folder, f"{name}.parquet")))


def read_delimited(spark: SparkSession, path: str, names: list[str], comment: str | None = None) -> DataFrame:
    """Headerless comma file read as all-text columns with the given names.

    Leading blanks after each comma are dropped; marker values such as ``?``
    stay literal.  Records starting with ``comment`` (for example a metadata line
    opening with a pipe) are skipped.
    """
    records = read_records(spark, path)
    if comment:
        records = records.where(~F.col("value").startswith(comment))
    return split_fields(records, names, ignoreLeadingWhiteSpace="true")


def typed(name: str, kind: str) -> Column:
    """A text column as a type, null where it does not parse; whole numbers may be written like ``7.0``."""
    if kind in ("int", "bigint"):
        return F.expr(f"coalesce(try_cast(`{name}` as {kind}), try_cast(regexp_extract(`{name}`, '^ *(-?[0-9]+)[.]0* *$', 1) as {kind}))").alias(name)
    return F.expr(f"try_cast(`{name}` as {kind})").alias(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: tuple[str, ...] = MISSING_TEXT) -> DataFrame:
    """Comma file with a header.  Tokens for missing values become null before types are applied.

    Without a schema, a column is ``bigint`` or ``double`` if all its other
    values are, else text; that takes one more pass over the file.
    """
    text = read_headed(spark, path, null_tokens)
    if schema is not None:
        kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    else:
        fails = lambda i, c, kind: F.expr(f"count_if(`{c}` is not null and try_cast(`{c}` as {kind}) is null) as {kind}_{i}")
        found = text.agg(F.lit(0), *[f for i, c in enumerate(text.columns) for f in (
            F.count(f"`{c}`").alias(f"n_{i}"), fails(i, c, "bigint"), fails(i, c, "double"))]).first()
        kinds = {c: next((k for k in ("bigint", "double") if found[f"n_{i}"] and not found[f"{k}_{i}"]), "string")
                 for i, c in enumerate(text.columns)}
    return text.select([typed(c, kind) for c, kind in kinds.items()])


def read_zipped_csv(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.csv*",
                    exclude: str = "holdout") -> DataFrame:
    """Read every ``.csv`` or ``.csv.zip`` file under ``folder`` whose name lacks ``exclude``.

    Large plain files are read by many tasks; plain files must share one header.  Zip archives can't be split: each is
    unpacked by one task, some rows at a time.  Columns that a file lacks are null, as are empty fields and ``NA``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path")
    paths = sorted(r["path"] for r in files.filter(~F.lower(F.element_at(F.split("path", "/"), -1)).contains(exclude.lower())).collect())
    names = [f.name for f in schema.fields]

    def unpack(batches):
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as archive:
                    for member in sorted(m for m in archive.namelist() if m.lower().endswith(".csv")):
                        for rows in pd.read_csv(archive.open(member), dtype=str, keep_default_na=False, chunksize=100_000):
                            out = pd.DataFrame({n: rows[n] if n in rows.columns else None for n in names}, index=rows.index)
                            yield out.astype(object).where(~out.isin(MISSING_TEXT), None)

    raw = spark.createDataFrame([], text_schema(names))
    zipped = [p for p in paths if p.lower().endswith(".zip")]
    plain = [p for p in paths if p not in zipped]
    if zipped:
        raw = raw.union(spark.read.format("binaryFile").load(zipped).select("content").mapInPandas(unpack, text_schema(names)))
    if plain:
        found = read_headed(spark, plain)
        raw = raw.union(found.select([F.col(f"`{n}`") if n in found.columns else F.lit(None).cast("string").alias(n) for n in names]))
    return raw.select([typed(f.name, f.dataType.simpleString()) for f in schema.fields])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a result table (Parquet by default, CSV with a header on request)."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", "true").option("escape", '"').csv(path)
    else:
        writer.parquet(path)
    return path


def write_json_document(spark: SparkSession, record: dict, path: str) -> str:
    """Write one small report record as a JSON document through Spark."""
    text = json.dumps(record, sort_keys=True, default=float)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path
