"""One spelling for each place, bank and car name, so that encodings don't treat its variants as different levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.operators.spellings import respelled, spellings
from leakless.plans.loans import ID
from leakless.session import scratch_path, table_path
from leakless.sources.tables import read_table, write_table

LOAN_NAMES = ["City", "State", "Bank", "BankState"]
CAR_NAMES = ["mark", "model", "generation_name", "city", "province"]


def name_spelling_cleanup_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every spelling of the names that loans and car listings write in several ways, with the one to use.

    Loans and applications to score share their names; an application delivered twice counts once. Writes the three tables
    with canonical spellings to ``<out_dir>/tables``, a folder that every workflow can read, and the result to ``<out_dir>/spellings``.
    """
    out_dir = out_dir or scratch_path(spark, "name-spellings")
    tables = {name: read_table(spark, folder, name) for name in ("loan_applications", "loan_holdout", "car_listings")}
    loans = tables["loan_applications"].select(ID, *LOAN_NAMES).union(tables["loan_holdout"].select(ID, *LOAN_NAMES)).dropDuplicates([ID])
    found = spellings(loans, LOAN_NAMES).select(F.lit("loans").alias("source"), "*").union(
        spellings(tables["car_listings"], CAR_NAMES).select(F.lit("cars").alias("source"), "*"))
    found = spark.read.parquet(write_table(found, f"{out_dir}/spellings"))
    for name, df in tables.items():
        source, columns = ("cars", CAR_NAMES) if name == "car_listings" else ("loans", LOAN_NAMES)
        write_table(respelled(df, found.where(F.col("source") == source), columns), table_path(f"{out_dir}/tables", name))
    return found
