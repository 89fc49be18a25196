"""Exact positions in any order, without one task that sorts a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakless.session import checkpoint_root


def ranked(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """Add ``position``, from 1, in ``order`` within each group, and ``group_rows``, the group's size.

    Rows are dealt to ranges of about equal size. A row's position is the number of rows in earlier ranges plus
    its place in its own. ``order`` must leave no ties. The ranges are checkpointed: cuts drawn anew would move rows.
    """
    checkpoint_root(df.sparkSession)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(ranges, *by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*by)
    before = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy(*by, "_range").agg(F.count("*").alias("_n")).select(
        *[F.col(c).alias(f"_by_{c}") for c in by], F.col("_range").alias("_at"), F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("group_rows"))
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
    place = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order))
    return (placed.join(sizes, [F.col("_range") == F.col("_at"), *same]).withColumn("position", F.col("_before") + place)
            .drop("_range", "_at", "_before", *[f"_by_{c}" for c in by]))
