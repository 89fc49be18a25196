"""Census income workflow: nearest-neighbour classification of income above 50K.

Steps: ingest raw census lines (quarantining metadata lines), profile the
development file, split it 75/25 stratified by label, learn imputation,
encoding and scaling from training rows only, search exact nearest neighbours,
tune ``k`` and the distance, and evaluate the chosen setting on the test file.

Each public function takes ``(spark, folder)`` where ``folder`` holds the
``census_rows`` table, and returns a DataFrame.  The ``CensusWorkflow`` object
shares fitted state between steps inside one job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakless.functions.clean import binarize_label, clean_label_text, strip, to_number
from leakless.operators import encode, metrics, neighbors, split
from leakless.operators.quantiles import exact_quantiles, long_form
from leakless.session import checkpoint_root, scratch_path, shared, table_path
from leakless.sources.tables import checkpointed, in_id_order, read_delimited, read_table, write_table

FIELDS = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
          "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country",
          "income"]
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
               "native_country"]
TEXT = CATEGORICAL + ["income"]
SUBGROUPS = ["sex", "race", "native_country"]
MISSING_MARKER = "?"
POSITIVE = ">50K"
DEV_FILE, TEST_FILE = "adult.data", "adult.test"
SEED = 42
WEIGHTINGS = ["uniform", "distance"]
SCORE_MARGIN = 1e-9  # scores this close to a threshold count as equal to it
ROWS_PER_FILE = 25_000
SWEEP_METRICS = ["euclidean", "manhattan"]
SWEEP_KS = [1, 3, 5, 7, 9, 11, 15, 21, 31, 51]


# ---------------------------------------------------------------- ingest

def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean raw census lines; returns ``(records, quarantine)``.

    A line whose stripped age starts with ``|`` is a metadata line and goes to
    quarantine.  Text loses surrounding white space, numbers that do not parse
    become null, and the income label becomes 0/1.
    """
    is_meta = F.coalesce(strip(F.col("age")).startswith("|"), F.lit(False))
    quarantine = raw.filter(is_meta)
    cols = [F.col("row_id"), F.col("source_file")]
    for f in FIELDS:
        if f in NUMERIC:
            cols.append(to_number(F.col(f)).alias(f))
        elif f == "income":
            cols.append(clean_label_text(F.col(f)).alias(f))
        else:
            cols.append(strip(F.col(f)).alias(f))
    cols.append(binarize_label(F.col("income"), POSITIVE).alias("label"))
    return raw.filter(~is_meta).select(*cols), quarantine


def read_text_files(spark: SparkSession, development: str, test: str) -> DataFrame:
    """The fields of both headerless comma files as they stand, with ``source_file``; fields that a record lacks are null."""
    files = [read_delimited(spark, path, FIELDS).withColumn("source_file", F.lit(name)) for path, name in ((development, DEV_FILE), (test, TEST_FILE))]
    return files[0].union(files[1])


def ingest_text_files(spark: SparkSession, development: str, test: str, out_dir: str | None = None) -> DataFrame:
    """Typed, clean records straight from the two comma files; blank text is null.

    Metadata lines go to ``<out_dir>/quarantine``; the records are written to ``<out_dir>/records`` and returned.
    """
    out_dir = out_dir or scratch_path(spark, "census-text-files")
    records, quarantine = ingest(read_text_files(spark, development, test).withColumn("row_id", F.lit(None).cast("long")))
    write_table(quarantine.drop("row_id"), f"{out_dir}/quarantine")
    blank_is_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if c in TEXT else F.col(c) for c in records.columns if c != "row_id"]
    return spark.read.parquet(write_table(records.select(blank_is_null), f"{out_dir}/records"))


def import_text(spark: SparkSession, development: str, test: str, folder: str) -> None:
    """Write the two headerless comma files of census records as the ``census_rows`` table of ``folder``.

    Fields stay text.  Line numbers don't survive a distributed read, so rows get unique ids of their own.
    """
    write_table(read_text_files(spark, development, test).select(F.monotonically_increasing_id().alias("row_id"), "source_file", *FIELDS),
                table_path(folder, "census_rows"), mode="error")


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The census lines with the fixed all-text schema (ids and file name kept)."""
    raw = read_table(spark, folder, "census_rows")
    return raw.select(F.col("row_id").cast("long"), F.col("source_file").cast("string"),
                      *[F.col(f).cast("string") for f in FIELDS])


class CensusWorkflow:
    """Shared state of one census job; everything fitted comes from training rows."""

    tables = ("census_rows",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def records(self) -> DataFrame:
        return ingest(read_raw(self.spark, self.folder))[0]

    @cached_property
    def quarantine(self) -> DataFrame:
        return ingest(read_raw(self.spark, self.folder))[1]

    @cached_property
    def development(self) -> DataFrame:
        return self.records.filter(F.col("source_file") == DEV_FILE)

    @cached_property
    def assigned(self) -> DataFrame:
        """Development rows with their split (train / validation)."""
        return split.stratified_holdout(self.development, "label", "row_id", 0.25, SEED)

    @cached_property
    def split_assignment(self) -> DataFrame:
        return self.assigned.select("row_id", "label", "split")

    @cached_property
    def labelled(self) -> DataFrame:
        """Every record with its split (test-file rows are 'test'), stored by column: every fit reads some of them.

        Each split has files of its own, small enough that all cores share in reading it.
        """
        test = self.records.filter(F.col("source_file") == TEST_FILE).withColumn("split", F.lit("test"))
        path = scratch_path(self.spark, "census-labelled")
        rows = self.assigned.unionByName(test)
        rows.write.partitionBy("split").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    @cached_property
    def train(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "train")

    @cached_property
    def medians(self) -> dict:
        return encode.fit_medians(self.train, NUMERIC)

    @cached_property
    def modes(self) -> dict:
        return encode.fit_modes(self.train, CATEGORICAL, markers=(MISSING_MARKER,))

    def imputed(self, df: DataFrame) -> DataFrame:
        """Numeric nulls -> train median; categorical null or '?' -> train mode."""
        out = df
        for c in NUMERIC:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(self.medians[c])))
        for c in CATEGORICAL:
            v = F.col(c)
            out = out.withColumn(c, F.when(v.isNull() | (v == MISSING_MARKER), F.lit(self.modes[c])).otherwise(v))
        return out

    @cached_property
    def imputed_train(self) -> DataFrame:
        return self.imputed(self.train)

    @cached_property
    def country_stats(self) -> DataFrame:
        """Rows and labels of each country, stored: as a file of known size it can be broadcast."""
        stats = encode.level_stats(self.imputed_train, F.col("native_country"), "label")
        return self.spark.read.parquet(write_table(stats, scratch_path(self.spark, "census-countries")))

    @cached_property
    def label_mean(self) -> float:
        return self.train.agg(F.avg(F.col("label").cast("double"))).collect()[0][0]

    @cached_property
    def levels(self) -> dict:
        return encode.fit_levels(self.imputed_train, CATEGORICAL)

    def raw_features(self, encoding: str) -> tuple[DataFrame, list[str]]:
        """Imputed and encoded columns (before scaling) with their names, for every row."""
        df = self.imputed(self.labelled)
        names = list(NUMERIC)
        cols = [F.col(c).cast("double") for c in NUMERIC]
        if encoding == "target":
            lookup = self.country_stats.select("level", "level_mean")
            df = encode.apply_lookup(df, F.col("native_country"), lookup, "level_mean", "country_te",
                                     self.label_mean)
            names.append("native_country_target_enc")
            cols.append(F.col("country_te"))
            onehot = [c for c in CATEGORICAL if c != "native_country"]
        elif encoding == "onehot":
            onehot = list(CATEGORICAL)
        else:
            raise ValueError(f"unknown encoding {encoding!r}")
        for c in onehot:
            for level in self.levels[c]:
                names.append(f"{c}_{level}")
            cols += encode.onehot_columns(F.col(c), self.levels[c])
        wide = df.select("row_id", "split", "label", *[e.alias(f"_f{i}") for i, e in enumerate(cols)])
        return wide, names

    def features(self, encoding: str = "target", scaled: bool = True) -> DataFrame:
        """``row_id, split, label, features`` with train-fitted standardisation of every column."""
        key = (encoding, scaled)
        cache = self.__dict__.setdefault("_features", {})
        if key in cache:
            return cache[key]
        wide, names = self.raw_features(encoding)
        fcols = [f"_f{i}" for i in range(len(names))]
        if scaled:
            train, plain = wide.filter(F.col("split") == "train"), len(NUMERIC) + (encoding == "target")
            stats = encode.fit_mean_std(in_id_order(train.select("row_id", *fcols[:plain]), "row_id"), {c: F.col(c) for c in fcols[:plain]}, ddof=0)
            stats |= encode.fit_indicator_stats(train, fcols[plain:])
            vals = [encode.standardize(F.col(c), *stats[c]) for c in fcols]
        else:
            vals = [F.col(c) for c in fcols]
        out = wide.select("row_id", "split", F.col("label").cast("int"), F.array(*vals).alias("features"))
        cache[key] = out
        return out

    def neighbours(self, queries: str, k: int, metrics_: tuple[str, ...], encoding: str = "target") -> DataFrame:
        feats = self.features(encoding)
        return neighbors.knn_join(feats.filter(F.col("split") == queries), feats.filter(F.col("split") == "train"),
                                  k, metrics_)

    def predictions(self, queries: str, ks: list[int], metrics_: tuple[str, ...], encoding: str = "target"):
        """Votes for each (metric, k) joined to the query labels."""
        nb = self.neighbours(queries, max(ks), metrics_, encoding)
        votes = neighbors.vote(nb, ks)
        labels = self.labelled.filter(F.col("split") == queries).select(F.col("row_id").alias("query_id"), F.col("label").cast("int"))
        return votes.join(labels, "query_id")

    @cached_property
    def sweep(self) -> DataFrame:
        preds = self.predictions("validation", SWEEP_KS, tuple(SWEEP_METRICS))
        checkpoint_root(self.spark)
        # Stored, as the setting is read from it and it is a report of its own: the search behind it runs once.
        scored = metrics.binary_metrics(preds, "label", "prediction", by=["metric", "k"]).checkpoint()
        grid = self.spark.createDataFrame(
            [(m, k, i) for i, (m, k) in enumerate((m, k) for m in SWEEP_METRICS for k in SWEEP_KS)],
            "metric string, k int, grid_order int")
        scored = grid.join(scored, ["metric", "k"], "left")
        # 20 grid rows: a single ordered window over the grid is bounded.
        w = Window.orderBy(F.round("f1", 4).desc(), F.round("accuracy", 4).desc(), "grid_order")
        return (scored.withColumn("is_best", F.row_number().over(w) == 1)
                .select("metric", F.col("k").cast("int"), "accuracy", "precision", "recall", "f1", "is_best",
                        "grid_order"))

    @cached_property
    def chosen(self) -> tuple[int, str]:
        row = self.sweep.filter("is_best").select("k", "metric").collect()[0]
        return int(row["k"]), row["metric"]

    @cached_property
    def test_predictions(self) -> DataFrame:
        """Votes on the test file at the chosen setting, stored for all reports on them."""
        k, metric = self.chosen
        return checkpointed(self.predictions("test", [k], (metric,)))


# ---------------------------------------------------------------- queries

def census_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed, whitespace-clean census records with a 0/1 income label.

    Metadata lines are left out and written to ``<out_dir>/quarantine``; the
    cleaned table is written to ``<out_dir>/records`` and returned.
    """
    out_dir = out_dir or scratch_path(spark, "census-ingest")
    wf = shared(spark, CensusWorkflow, folder)
    write_table(wf.quarantine, f"{out_dir}/quarantine")
    write_table(wf.records, f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/records")


def census_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each numeric column (development rows)."""
    return numeric_profile(shared(spark, CensusWorkflow, folder).development, NUMERIC)


def numeric_profile(df: DataFrame, cols: list[str], with_skew: bool = False) -> DataFrame:
    """One row per column: count, mean, std (n-1), min, q25, q50, q75, max (and bias-corrected skew)."""
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if with_skew:
            aggs += [F.skewness(x).alias(f"k{i}")]
    row = df.agg(*aggs).collect()[0]
    quart = exact_quantiles(long_form(df, cols), ["feature"], [0.25, 0.5, 0.75])
    out = []
    for i, c in enumerate(cols):
        q = quart.get((c,), {})
        rec = [c, row[f"n{i}"], row[f"m{i}"], row[f"s{i}"] if row[f"n{i}"] >= 2 else None, row[f"lo{i}"],
               q.get(0.25), q.get(0.5), q.get(0.75), row[f"hi{i}"]]
        if with_skew:
            n, g1 = row[f"n{i}"], row[f"k{i}"]
            skew = None
            if n is not None and n >= 3 and g1 is not None and g1 == g1:
                skew = (n * (n - 1)) ** 0.5 / (n - 2) * g1
            rec.append(skew)
        out.append(tuple(rec))
    schema = ("feature string, count long, mean double, std double, min double, q25 double, q50 double, "
              "q75 double, max double" + (", skew double" if with_skew else ""))
    return spark.createDataFrame(out, schema)


def census_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of each income class on development rows, minority share and majority accuracy."""
    dev = shared(spark, CensusWorkflow, folder).development
    counts = dev.groupBy("label").count()
    # At most two label rows: the global window below covers the tiny aggregate only.
    w = Window.partitionBy()
    total = F.sum("count").over(w)
    return counts.select(
        F.col("label").cast("int"), F.col("count").alias("n"),
        F.round(F.col("count") * 100.0 / total, 2).alias("pct"),
        (F.min("count").over(w) / total).alias("minority_share"),
        (F.max("count").over(w) / total).alias("majority_accuracy"))


def census_missing_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Null-or-'?' count per census field on development rows."""
    dev = shared(spark, CensusWorkflow, folder).development
    aggs = []
    for f in FIELDS:
        miss = F.col(f).isNull() if f in NUMERIC else (F.col(f).isNull() | (F.col(f) == MISSING_MARKER))
        aggs.append(F.count_if(miss).alias(f))
    return dev.agg(*aggs).unpivot([], FIELDS, "feature", "missing")


def _level_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in cols])).alias("kv"))
    stacked = stacked.select("kv.feature", "kv.level")
    per_level = stacked.groupBy("feature", "level").count()
    return per_level.groupBy("feature").agg(
        F.count("level").alias("n_unique"),
        F.sum(F.when(F.col("level").isNull(), F.col("count")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("level") == MISSING_MARKER, F.col("count")).otherwise(0)).alias("n_marker"))


def census_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct levels ('?' counted) and null-or-'?' count per text column, development rows."""
    dev = shared(spark, CensusWorkflow, folder).development
    return _level_counts(dev, TEXT).select(
        "feature", F.col("n_unique").cast("long"), (F.col("n_null") + F.col("n_marker")).cast("long").alias("n_missing"))


def census_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per field: kind, distinct count, missing markers, and range for numeric fields."""
    dev = shared(spark, CensusWorkflow, folder).development
    text = _level_counts(dev, TEXT).select(
        "feature", F.lit("categorical").alias("dtype"), F.col("n_unique").cast("long"),
        (F.col("n_null") + F.col("n_marker")).cast("long").alias("missing_markers"),
        F.lit(None).cast("double").alias("min"), F.lit(None).cast("double").alias("max"))
    stacked = dev.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in NUMERIC])).alias("kv"))
    num = stacked.select("kv.feature", "kv.value").groupBy("feature").agg(
        F.lit("numeric").alias("dtype"), F.count_distinct("value").cast("long").alias("n_unique"),
        F.count_if(F.col("value").isNull()).cast("long").alias("missing_markers"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return num.unionByName(text)


def census_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Development rows assigned to train or validation (25%, stratified, seed 42)."""
    return shared(spark, CensusWorkflow, folder).split_assignment


def census_split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and positive share per split: train, validation and the test file."""
    wf = shared(spark, CensusWorkflow, folder)
    return wf.labelled.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                            F.avg(F.col("label").cast("double")).alias("positive_share"))


def census_imputation_values(spark: SparkSession, folder: str) -> DataFrame:
    """Train-fitted median per numeric field and mode per categorical field."""
    wf = shared(spark, CensusWorkflow, folder)
    rows = [(c, "median", wf.medians[c], None) for c in NUMERIC] + \
           [(c, "mode", None, wf.modes[c]) for c in CATEGORICAL]
    return spark.createDataFrame(rows, "feature string, kind string, value_num double, value_text string")


def census_country_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Mean train label per native country (after mode imputation), with the global train mean as fallback."""
    wf = shared(spark, CensusWorkflow, folder)
    return wf.country_stats.select(F.col("level").alias("native_country"), F.col("n").cast("long"),
                                   F.col("level_mean").alias("target_mean"),
                                   F.lit(float(wf.label_mean)).alias("fallback"))


def census_distance_features(spark: SparkSession, folder: str, encoding: str = "target") -> DataFrame:
    """Every census row as a standardized vector, with all state learned from train rows."""
    return shared(spark, CensusWorkflow, folder).features(encoding)


def census_knn_neighbors(spark: SparkSession, folder: str, k: int = 5, metric: str = "euclidean") -> DataFrame:
    """The k nearest train rows of each validation row; ties to the smaller train id."""
    nb = shared(spark, CensusWorkflow, folder).neighbours("validation", k, (metric,))
    return nb.select("query_id", "rank", "train_id", "distance", "train_label")


def census_knn_validation_metrics(spark: SparkSession, folder: str, k: int = 5,
                                  metric: str = "euclidean") -> DataFrame:
    """Validation accuracy, precision, recall, F1 and confusion counts of the k-NN vote."""
    preds = shared(spark, CensusWorkflow, folder).predictions("validation", [k], (metric,))
    scored = metrics.binary_metrics(preds, "label", "prediction")
    return scored.select(F.lit(k).alias("k"), F.lit(metric).alias("metric"), "accuracy", "precision", "recall",
                         "f1", "tn", "fp", "fn", "tp")


def census_knn_agreement(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """How often the k-NN vote on validation rows is the same under Euclidean and Manhattan distance."""
    preds = shared(spark, CensusWorkflow, folder).predictions("validation", [k], ("euclidean", "manhattan"))
    votes = preds.groupBy("query_id").agg(*[F.max(F.when(F.col("metric") == m, F.col("prediction"))).alias(m) for m in ("euclidean", "manhattan")])
    counts = votes.agg(F.count("*").alias("rows"), F.count_if(F.col("euclidean") == F.col("manhattan")).alias("same_vote"),
                       F.count_if(F.col("euclidean") > F.col("manhattan")).alias("euclidean_only"),
                       F.count_if(F.col("euclidean") < F.col("manhattan")).alias("manhattan_only"))
    return counts.withColumn("agreement", F.expr("same_vote / nullif(rows, 0)"))


def census_encoding_comparison(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """One-hot against target encoding of native_country under 5-NN, on validation rows."""
    wf = shared(spark, CensusWorkflow, folder)
    parts = []
    for strategy in ("onehot", "target"):
        n_features = len(wf.raw_features(strategy)[1])
        preds = wf.predictions("validation", [k], ("euclidean",), encoding=strategy)
        scored = metrics.binary_metrics(preds, "label", "prediction")
        parts.append(scored.select(F.lit(strategy).alias("strategy"), F.lit(n_features).alias("n_features"),
                                   F.col("accuracy").alias("val_accuracy"), F.col("f1").alias("val_f1")))
    return parts[0].unionByName(parts[1])


def census_knn_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Validation metrics over 10 neighbour counts x 2 distances, with the best setting marked."""
    return shared(spark, CensusWorkflow, folder).sweep.drop("grid_order")


def census_final_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test-file metrics of the chosen k and distance, with train-only state and train-only candidates."""
    return final_test(shared(spark, CensusWorkflow, folder))


def final_test(wf: CensusWorkflow) -> DataFrame:
    k, metric = wf.chosen
    scored = metrics.binary_metrics(wf.test_predictions, "label", "prediction")
    return scored.select(F.lit(k).alias("k"), F.lit(metric).alias("metric"), "rows", "accuracy", "precision",
                         "recall", "f1", "tn", "fp", "fn", "tp")


def census_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the final test predictions, with averages."""
    wf = shared(spark, CensusWorkflow, folder)
    return metrics.classification_report(wf.test_predictions, "label", "prediction")


def census_subgroup_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the final test predictions for each sex, race and country, as recorded; a missing value is a group of its own."""
    wf = shared(spark, CensusWorkflow, folder)
    people = wf.labelled.select(F.col("row_id").alias("query_id"), *SUBGROUPS)
    return subgroup_errors(wf.test_predictions.join(people, "query_id"), SUBGROUPS, "label", "prediction")


def subgroup_errors(rows: DataFrame, attributes: list[str], label: str, prediction: str) -> DataFrame:
    """Rows, label and prediction shares, accuracy, recall and false-positive rate for each level of each attribute, from one aggregate."""
    y, p = F.col(label), F.col(prediction)
    share = lambda column, where: F.avg(F.when(where, column.cast("double")))
    found = rows.groupingSets([[a] for a in attributes], *attributes).agg(
        F.grouping_id().alias("other"), F.count("*").alias("rows"), F.avg(y.cast("double")).alias("positive_share"),
        F.avg(p.cast("double")).alias("predicted_share"), F.avg((y == p).cast("double")).alias("accuracy"),
        share(p, y == 1).alias("recall"), share(p, y == 0).alias("false_positive_rate"))
    # A bit of ``other`` is 0 for the attribute that the row was grouped by.
    whole, last = 2 ** len(attributes) - 1, len(attributes) - 1
    chosen = [F.when(F.col("other") == whole - 2 ** (last - i), F.struct(F.lit(a).alias("attribute"), F.col(a).alias("level"))) for i, a in enumerate(attributes)]
    return found.select(F.coalesce(*chosen).alias("group"), "*").select("group.*", "rows", "positive_share", "predicted_share", "accuracy", "recall", "false_positive_rate")


def census_distance_diagnostics(spark: SparkSession, folder: str, n_sample: int = 25,
                                nearest_rank: int = 1) -> DataFrame:
    """Mean nearest, median and farthest train distance of a fixed validation sample, unscaled and scaled."""
    wf = shared(spark, CensusWorkflow, folder)
    parts = []
    for variant, scaled in (("unscaled", False), ("scaled", True)):
        feats = wf.features("target", scaled)
        sample = split.first_n(feats.filter(F.col("split") == "validation"), "row_id", n_sample, SEED)
        vectors = [(r["row_id"], list(r["features"])) for r in sample.select("row_id", "features").collect()]
        summary = neighbors.sample_distance_summary(feats.filter(F.col("split") == "train"), vectors,
                                                    nearest_rank=nearest_rank)
        ratio = F.when(F.col("farthest") == 0, F.lit(0.0)).otherwise(F.col("nearest") / F.col("farthest"))
        parts.append(summary.agg(F.lit(variant).alias("variant"), F.avg("nearest").alias("mean_nearest"),
                                 F.avg("median").alias("mean_median"), F.avg("farthest").alias("mean_farthest"),
                                 F.avg(ratio).alias("mean_ratio")))
    return parts[0].unionByName(parts[1])


def census_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows identical to a train row, and held-out levels never seen in train."""
    wf = shared(spark, CensusWorkflow, folder)
    rows = wf.labelled
    held_splits = ["validation", "test"]
    train_rows = rows.filter(F.col("split") == "train").select(*FIELDS).distinct()
    held = rows.filter(F.col("split").isin(*held_splits))
    cond = [held[f].eqNullSafe(train_rows[f]) for f in FIELDS]
    shared_counts = held.join(train_rows, cond, "left_semi").groupBy("split").count()
    grid = spark.createDataFrame([(s,) for s in held_splits], "split string")
    shared_rows = grid.join(shared_counts, "split", "left").select(
        F.lit("shared_rows").alias("check"), "split", F.lit(None).cast("string").alias("feature"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"))
    imputed = wf.imputed(rows)
    stacked = imputed.select("row_id", "split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in CATEGORICAL])).alias("kv")) \
        .select("row_id", "split", "kv.feature", "kv.level")
    seen = stacked.filter(F.col("split") == "train").select("feature", "level").distinct()
    unseen = stacked.filter(F.col("split").isin(*held_splits)).join(seen, ["feature", "level"], "left_anti")
    per_feature = unseen.groupBy("split", "feature").count()
    fgrid = spark.createDataFrame([(s, c) for s in held_splits for c in CATEGORICAL], "split string, feature string")
    unseen_level = fgrid.join(per_feature, ["split", "feature"], "left").select(
        F.lit("unseen_level").alias("check"), "split", "feature",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"))
    fallback = unseen.groupBy("split").agg(F.count_distinct("row_id").alias("count"))
    fallback_rows = grid.join(fallback, "split", "left").select(
        F.lit("fallback_rows").alias("check"), "split", F.lit(None).cast("string").alias("feature"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"))
    return shared_rows.unionByName(unseen_level).unionByName(fallback_rows)


def matrix_check(feats: DataFrame, by: list[str], train_filter) -> DataFrame:
    """rows, vector length, same-length and any-missing flags per group; raises on a bad matrix."""
    bad = F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    checkpoint_root(feats.sparkSession)
    # One pass over the matrix; all else comes from its few different lengths.
    lengths = feats.groupBy(*by, F.size("features").alias("length"), train_filter.alias("fitted")).agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(bad).alias("bad")).checkpoint()
    train_len = lengths.filter("fitted").agg(F.max("length")).collect()[0][0]
    return lengths.groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.max("length").cast("int").alias("n_features"),
        F.coalesce(F.bool_and(F.col("length") == F.lit(train_len)), F.lit(True)).alias("same_length"),
        F.coalesce(F.bool_or("bad"), F.lit(False)).alias("any_missing"))


def census_matrix_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per encoding and split: rows, vector length and completeness; fails on an inconsistent matrix."""
    wf = shared(spark, CensusWorkflow, folder)
    parts = []
    for enc in ("onehot", "target"):
        feats = wf.features(enc)
        parts.append(matrix_check(feats, ["split"], F.col("split") == "train")
                     .select(F.lit(enc).alias("encoding"), "*"))
    out = parts[0].unionByName(parts[1])
    problems = out.filter(~F.col("same_length") | F.col("any_missing")).count()
    if problems:
        raise ValueError(f"census feature matrix is inconsistent or incomplete in {problems} split(s)")
    return out


def census_level_counts_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null levels per text column (HyperLogLog++), both files."""
    recs = shared(spark, CensusWorkflow, folder).records
    row = recs.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in TEXT])
    return row.unpivot([], TEXT, "feature", "n_unique_approx").select(
        "feature", F.col("n_unique_approx").cast("long"))


def neighbour_scores(found: DataFrame) -> DataFrame:
    """``query_id, weighting, score``: the share of each query's neighbours with label 1, all alike or weighted by 1 / distance.

    Where neighbours lie at distance 0, the weighted score counts only those.
    """
    near, y = F.col("distance"), F.col("train_label").cast("double")
    weighted = F.coalesce(F.avg(F.when(near == 0, y)), F.try_divide(F.sum(F.try_divide(y, near)), F.sum(F.try_divide(F.lit(1.0), near))))
    scores = found.groupBy("query_id").agg(F.avg(y).alias("uniform"), weighted.alias("distance"))
    return scores.unpivot(["query_id"], WEIGHTINGS, "weighting", "score")


def cut_off_curve(scored: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of each weighting at the 99 thresholds 0.01 to 0.99."""
    bins = scored.groupBy("weighting", metrics.threshold_bins(F.col("score") + SCORE_MARGIN).alias("bin")).agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    over = lambda name, inside: F.sum(F.when(inside, F.col(name)).otherwise(0))
    above = F.col("bin") >= F.col("i")
    at = F.explode(F.sequence(F.lit(1), F.lit(99))).alias("i")  # a hundred bins at most for each weighting
    counts = bins.select("*", at).groupBy("weighting", "i").agg(over("neg", ~above).alias("tn"), over("neg", above).alias("fp"), over("pos", ~above).alias("fn"), over("pos", above).alias("tp"))
    return metrics.with_binary_metrics(counts).withColumn("threshold", F.col("i") / 100).drop("i")


def compare_votes(scored: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Metrics of the majority vote and of each weighting's tuned threshold on every split of ``scored``."""
    tuned = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])[F.col("weighting")]
    rules = F.array(F.struct(F.lit("majority").alias("rule"), F.lit(0.5).alias("threshold"), (F.col("score") > 0.5 + SCORE_MARGIN).cast("int").alias("prediction")),
                    F.struct(F.lit("tuned").alias("rule"), tuned.alias("threshold"), (F.col("score") >= tuned - SCORE_MARGIN).cast("int").alias("prediction")))
    votes = scored.select("weighting", "split", "label", F.explode(rules).alias("r")).select("*", "r.*")
    by = ["weighting", "rule", "split", "threshold"]
    return metrics.binary_metrics(votes, "label", "prediction", by).select(*by, "accuracy", "precision", "recall", "f1")


def census_recall_tuning_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whether weighting neighbours by distance and tuning the vote's threshold finds more high incomes.

    Thresholds have the highest F1 on validation rows and are then confirmed on the test file. Writes the validation
    metrics at every threshold to ``<out_dir>/thresholds`` and the comparison to ``<out_dir>/comparison``.
    """
    out_dir = out_dir or scratch_path(spark, "census-recall-tuning")
    wf = shared(spark, CensusWorkflow, folder)
    k, metric = wf.chosen
    labels = wf.labelled.select(F.col("row_id").alias("query_id"), "split", F.col("label").cast("int"))
    scores = [neighbour_scores(wf.neighbours(part, k, (metric,))) for part in ("validation", "test")]
    scored = checkpointed(scores[0].union(scores[1]).join(labels, "query_id"))
    curve = spark.read.parquet(write_table(cut_off_curve(scored.where("split = 'validation'")), f"{out_dir}/thresholds"))
    best = curve.groupBy("weighting").agg(F.max_by("threshold", F.struct("f1", -F.col("threshold"))).alias("threshold"))
    thresholds = {r["weighting"]: r["threshold"] for r in best.collect()}
    return spark.read.parquet(write_table(compare_votes(scored, thresholds), f"{out_dir}/comparison"))


def census_income_knn_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End to end: ingest, profile, split, compare encodings, tune k-NN, test; writes every table.

    Returns the final test metrics row.  Tables go to ``out_dir`` (a new folder
    below the session's checkpoint folder when not given).
    """
    out_dir = out_dir or scratch_path(spark, "census-income-knn")
    wf = shared(spark, CensusWorkflow, folder)
    write_table(wf.quarantine, f"{out_dir}/quarantine")
    write_table(wf.records, f"{out_dir}/records")
    for name, fn in (("numeric_profile", census_numeric_profile), ("class_balance", census_class_balance),
                     ("missing_markers", census_missing_markers), ("quality_summary", census_quality_summary)):
        write_table(fn(spark, folder), f"{out_dir}/{name}")
    write_table(wf.split_assignment, f"{out_dir}/split")
    write_table(census_encoding_comparison(spark, folder), f"{out_dir}/encoding_comparison")
    write_table(wf.sweep.drop("grid_order"), f"{out_dir}/knn_sweep")
    final = final_test(wf)
    write_table(final, f"{out_dir}/final_test")
    write_table(metrics.confusion(wf.test_predictions, "label", "prediction"), f"{out_dir}/confusion")
    return spark.read.parquet(f"{out_dir}/final_test")
