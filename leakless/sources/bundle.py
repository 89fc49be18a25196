"""Model bundles: fitted state saved as JSON parameters plus Parquet lookup tables.

A bundle is a folder holding ``params.json`` (scalars, level lists, feature
order, coefficients, thresholds, seed) and one Parquet table per lookup
(target encodings can hold many levels, so they stay tables, never driver
dictionaries).  Everything is written through Spark, so the folder may live
on any storage the cluster shares.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def save_bundle(spark: SparkSession, path: str, params: dict, tables: dict[str, DataFrame]) -> str:
    """Write ``params`` and every lookup table below ``path``."""
    text = json.dumps(params, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/params")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/tables/{name}")
    return path


def has_bundle(spark: SparkSession, path: str) -> bool:
    """Whether a bundle was saved at ``path``."""
    try:
        return bool(spark.read.text(f"{path}/params").take(1))
    except AnalysisException:
        return False


def load_bundle(spark: SparkSession, path: str) -> tuple[dict, dict[str, DataFrame]]:
    """Read a bundle written by ``save_bundle``: ``(params, tables)``."""
    text = "".join(r["value"] for r in spark.read.text(f"{path}/params").collect())
    params = json.loads(text)
    tables = {name: spark.read.parquet(f"{path}/tables/{name}") for name in params.get("tables", [])}
    return params, tables
