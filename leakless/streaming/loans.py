"""Structured Streaming loan jobs: continuous scoring and running rule counts.

Both read new Parquet files of a folder as they arrive (the file source keeps
the set of files already processed in its checkpoint) and write through sinks
that commit per micro-batch, so a job stopped at any point and restarted from
the same checkpoint neither loses nor repeats rows.

* Scoring is a stateless map plus stream-static joins against the bundle's
  lookup tables; the Parquet file sink appends predictions exactly once.
* Rule counts are one global streaming aggregate whose running totals live in
  the state store; each micro-batch rewrites the small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.plans.loans import LABEL, LoanScorer, rule_counts


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its (possibly remote) Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``table`` in ``folder`` (schema taken from the files).

    The table is either a folder of part files (new files are new input) or a
    single ``<table>.parquet`` file inside ``folder``.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def start_scoring(spark: SparkSession, folder: str, bundle_dir: str, model_type: str, out_path: str,
                  checkpoint: str, available_now: bool = True):
    """Start the scoring stream of ``loan_holdout`` files; predictions append to ``out_path``."""
    scorer = LoanScorer.load(spark, bundle_dir)
    scored = scorer.score(read_stream(spark, folder, "loan_holdout"), model_type)
    writer = (scored.writeStream.format("parquet").outputMode("append").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_rule_counts(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                      available_now: bool = True):
    """Start the running validity-rule and label counts over ``loan_applications`` files."""
    stream = read_stream(spark, folder, "loan_applications")
    counts = stream.agg(F.count(F.lit(1)).alias("rows"), *rule_counts(),
                        F.count_if(F.col(LABEL) == 1).alias("defaults"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def loan_stream_scoring(spark: SparkSession, folder: str, model_type: str = "logistic",
                        bundle_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score ``loan_holdout`` as a stream until the available files are exhausted; returns the predictions.

    Without a bundle, one is trained from ``loan_applications`` first; a restart with the same ``out_dir``
    goes on with that one, so that all its predictions come from one model.
    """
    from leakless.plans.loans import MODEL_TYPES, train_and_save
    from leakless.session import scratch_path
    from leakless.sources.bundle import has_bundle

    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}")
    out_dir = out_dir or scratch_path(spark, "loan-stream-scoring")
    if bundle_dir is None:
        bundle_dir = f"{out_dir}/bundle"
        if not has_bundle(spark, bundle_dir):
            train_and_save(spark, folder, bundle_dir)
    query = start_scoring(spark, folder, bundle_dir, model_type, f"{out_dir}/predictions", f"{out_dir}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/predictions")


def loan_stream_rule_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Running rule and default counts over ``loan_applications`` read as a stream; returns the final totals."""
    from leakless.session import scratch_path

    out_dir = out_dir or scratch_path(spark, "loan-stream-rules")
    query = start_rule_counts(spark, folder, f"{out_dir}/counts", f"{out_dir}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/counts")
