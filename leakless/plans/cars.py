"""Car price workflow: linear regression of used-car prices.

Steps: ingest listings (dropping id-only duplicates), profile them, split
64/16/20 reproducibly, learn medians, frequency, target and rare-level
encodings and scaling from training rows, build the regression matrix, and fit
least squares, ridge and lasso models from one distributed Gram matrix; pick
the best on validation and report it on the test split.  A factor model with
every categorical fully expanded (thousands of indicator columns) is fitted by
eliminating its largest factor.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from leakless.operators import encode, linear, metrics, split
from leakless.operators.factors import FactorDesign, FactorFit
from leakless.operators.rank import ranked
from leakless.plans.census import matrix_check, numeric_profile
from leakless.session import checkpoint_root, scratch_path, shared, table_path
from leakless.sources.records import read_headed
from leakless.sources.tables import checkpointed, read_table, settled, typed, write_table

ID = "listing_id"
LABEL = "price"
NUMERIC = ["year", "mileage", "vol_engine"]
CATEGORICAL = ["mark", "model", "generation_name", "fuel", "city", "province"]
REQUIRED = ["mark", "model", "generation_name", "year", "mileage", "vol_engine", "fuel", "city", "province", "price"]
ENGINEERED = ["car_age", "log_mileage", "engine_liters", "age_x_liters", "mileage_per_year"]
FREQUENCY = ["model", "generation_name", "city"]
ONEHOT = ["mark", "fuel", "province"]
SCALED = NUMERIC + ENGINEERED + ["mark_price_mean"] + [f"{c}_freq" for c in FREQUENCY]
MISSING = "__MISSING__"
RARE = "__RARE__"
SEED = 42
ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
ZERO_COEF = 1e-8
FACTOR_PENALTY = 0.001


# ---------------------------------------------------------------- ingest

def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """A comma file of adverts with its types; the first, unnamed column is the row number.

    Fails if a required column is absent, and, once it is read, if a price is neither missing nor a number.
    """
    text = read_headed(spark, path)
    text = text.withColumnRenamed(text.columns[0], ID)
    missing = [c for c in REQUIRED if c not in text.columns]
    if missing:
        raise ValueError(f"the file lacks required columns: {missing}")
    price = F.expr(f"try_cast({LABEL} as double)")
    price = F.when(F.col(LABEL).isNotNull() & price.isNull(), F.raise_error(F.concat(F.lit("not a price: "), F.col(LABEL)))).otherwise(price)
    return text.select(typed(ID, "bigint"), *[typed(c, "bigint") if c in NUMERIC else price.alias(c) if c == LABEL else F.col(c) for c in REQUIRED])


def import_text(spark: SparkSession, path: str, folder: str) -> None:
    """Write a comma file of adverts as the ``car_listings`` table of ``folder``."""
    write_table(read_text_file(spark, path), table_path(folder, "car_listings"), mode="error")


def ingest_text_file(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Listings straight from a comma file, checked and without repeats; writes what ``car_listing_ingest`` writes."""
    return write_listings(spark, deduplicate(read_text_file(spark, path)), out_dir or scratch_path(spark, "car-text-file"))


def validate(df: DataFrame) -> None:
    """Fail unless every required column is present and the price is numeric."""
    missing = [c for c in REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"car listings lack required columns: {missing}")
    if not isinstance(df.schema[LABEL].dataType, NumericType):
        raise ValueError("car price column is not numeric")


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per group of listings equal in every column but the id (null equals null).

    Keeps the smallest id and the group size as ``copies``; a hash aggregate
    with map-side combining, so a heavily repeated listing is no hot spot.
    """
    others = [c for c in df.columns if c != ID]
    return df.groupBy(*others).agg(F.min(ID).alias(ID), F.count(F.lit(1)).alias("copies")).select(
        ID, *others, "copies")


class CarWorkflow:
    """Shared state of one car job; all fitted state comes from training rows."""

    tables = ("car_listings",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def raw(self) -> DataFrame:
        df = read_table(self.spark, self.folder, "car_listings")
        validate(df)
        return df.select(ID, *REQUIRED)

    @cached_property
    def listings(self) -> DataFrame:
        return deduplicate(self.raw)

    @cached_property
    def dropped(self) -> int:
        return self.listings.agg(F.sum(F.col("copies") - 1)).collect()[0][0] or 0

    @cached_property
    def rows(self) -> DataFrame:
        """Deduplicated listings, checkpointed as every fit reads them, with their split."""
        checkpoint_root(self.spark)
        return split.random_split3(settled(self.listings, ID), ID, 0.20, 0.20, SEED)

    @cached_property
    def split_assignment(self) -> DataFrame:
        return self.rows.select(ID, "split")

    @cached_property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @cached_property
    def medians(self) -> dict:
        return encode.fit_medians(self.train, NUMERIC)

    @cached_property
    def ref_year(self) -> float:
        return self.imputed(self.train).agg(F.max("year")).collect()[0][0]

    def imputed(self, df: DataFrame) -> DataFrame:
        out = df
        for c in NUMERIC:
            out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])))
        for c in CATEGORICAL:
            out = out.withColumn(c, encode.fill_text(F.col(c), MISSING))
        return out

    def engineered(self, df: DataFrame) -> DataFrame:
        """car_age, log_mileage, engine_liters, age_x_liters, mileage_per_year (after imputation)."""
        age = F.col("_age_raw")
        return (df.withColumn("_age_raw", F.lit(float(self.ref_year)) - F.col("year"))
                .withColumn("car_age", F.when(age < 0, F.lit(0.0)).otherwise(age))
                .withColumn("log_mileage", F.log1p(F.col("mileage")))
                .withColumn("engine_liters", F.col("vol_engine") / 1000.0)
                .withColumn("age_x_liters", F.col("car_age") * F.col("engine_liters"))
                .withColumn("mileage_per_year", F.col("mileage") / (F.col("car_age") + 1.0))
                .drop("_age_raw"))

    @cached_property
    def prepared(self) -> DataFrame:
        return self.engineered(self.imputed(self.rows))

    @cached_property
    def train_prepared(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "train")

    @cached_property
    def n_train(self) -> int:
        return self.train.count()

    @cached_property
    def price_mean(self) -> float:
        return self.train.agg(F.avg(LABEL)).collect()[0][0]

    def lookup(self, name: str, table: DataFrame) -> DataFrame:
        """``table`` stored: every transform joins it, and its size is then known, so that it is broadcast while small."""
        return self.spark.read.parquet(write_table(table, scratch_path(self.spark, f"cars-{name}")))

    def frequency_table(self, c: str) -> DataFrame:
        stats = encode.level_stats(self.train_prepared, F.col(c))
        return stats.select("level", "n", (F.col("n") / F.lit(float(self.n_train))).alias("freq"))

    def target_table(self, c: str, m: float) -> DataFrame:
        stats = encode.level_stats(self.train_prepared, F.col(c), LABEL)
        return encode.smoothed_lookup(stats, self.price_mean, m)

    @cached_property
    def onehot_levels(self) -> dict:
        return encode.fit_levels(self.train_prepared, ONEHOT)

    @cached_property
    def encoded(self) -> DataFrame:
        """Prepared rows plus mark_price_mean and the three frequency encodings."""
        df = encode.apply_lookup(self.prepared, F.col("mark"), self.lookup("mark", self.target_table("mark", 0.0)), "encoded",
                                 "mark_price_mean", self.price_mean)
        for c in FREQUENCY:
            df = encode.apply_lookup(df, F.col(c), self.lookup(c, self.frequency_table(c)), "freq", f"{c}_freq", 0.0)
        return df

    @cached_property
    def feature_names(self) -> list[str]:
        names = list(SCALED)
        for c in ONEHOT:
            names += [f"{c}_{lv}" for lv in self.onehot_levels[c]]
        return names

    @cached_property
    def matrix(self) -> DataFrame:
        """``listing_id, split, price, features``: 12 standardized columns, then unscaled indicators."""
        enc = self.encoded
        stats = encode.fit_mean_std(enc.filter(F.col("split") == "train"), {c: F.col(c) for c in SCALED}, ddof=0)
        cols = [encode.standardize(F.col(c), *stats[c]) for c in SCALED]
        for c in ONEHOT:
            cols += encode.onehot_columns(F.col(c), self.onehot_levels[c])
        return enc.select(ID, "split", F.col(LABEL).cast("double").alias(LABEL), F.array(*cols).alias("features"))

    @cached_property
    def stored_matrix(self) -> DataFrame:
        """The matrix checkpointed once: the Gram pass and every scoring pass read it."""
        checkpoint_root(self.spark)
        return checkpointed(self.matrix)

    @cached_property
    def gram(self) -> linear.GramStats:
        return linear.dense_gram(self.stored_matrix.filter(F.col("split") == "train"), "features", LABEL,
                                 self.feature_names)

    @cached_property
    def candidates(self) -> list[dict]:
        """OLS, then ridge and lasso over ALPHAS ascending, all solved from one Gram."""
        g = self.gram
        out = [dict(family="ols", alpha=None, fit=linear.ols_min_norm(g))]
        out += [dict(family="ridge", alpha=a, fit=linear.ridge(g, a)) for a in ALPHAS]
        path = linear.lasso_path(g, ALPHAS)
        out += [dict(family="lasso", alpha=a, fit=path[a]) for a in ALPHAS]
        return out

    @cached_property
    def candidate_metrics(self) -> DataFrame:
        """Metrics of every candidate on train and validation, from one scoring pass."""
        rows = self.stored_matrix.filter(F.col("split").isin("train", "validation"))
        scored = linear.score_candidates(rows, "features", [c["fit"] for c in self.candidates], ["split", LABEL])
        return metrics.regression_metrics(scored, LABEL, "prediction", by=["candidate", "split"])

    @cached_property
    def selection(self) -> DataFrame:
        val = {r["candidate"]: r["rmse"] for r in
               self.candidate_metrics.filter(F.col("split") == "validation").select("candidate", "rmse").collect()}
        rows, winners = [], {}
        for i, c in enumerate(self.candidates):
            rmse = val.get(i)
            best = winners.get(c["family"])
            if best is None or (rmse is not None and rmse < val[best]):
                winners[c["family"]] = i
        overall = None
        for fam in ("ols", "ridge", "lasso"):
            i = winners.get(fam)
            if i is not None and (overall is None or val[i] < val[overall]):
                overall = i
        for i, c in enumerate(self.candidates):
            rows.append((c["family"], c["alpha"], val.get(i), winners.get(c["family"]) == i, overall == i, i))
        return self.spark.createDataFrame(rows, "family string, alpha double, val_rmse double, family_best boolean, "
                                                "overall_best boolean, candidate int")

    @cached_property
    def selected(self) -> int:
        return self.selection.filter("overall_best").collect()[0]["candidate"]

    @cached_property
    def factor_model(self) -> FactorModel:
        return FactorModel(self)

    def predictions(self, splits: list[str], candidate: int) -> DataFrame:
        w, b = self.candidates[candidate]["fit"]
        return self.stored_matrix.filter(F.col("split").isin(*splits)).select(
            ID, "split", LABEL, linear.dot(F.col("features"), w, b).alias("prediction"))


# ---------------------------------------------------------------- queries

def car_listing_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validated listings with id-only duplicates collapsed (smallest id kept, ``copies`` counted).

    Writes the deduplicated table to ``<out_dir>/listings`` and the number of
    dropped duplicates to ``<out_dir>/dropped_duplicates``; returns the table.
    """
    out_dir = out_dir or scratch_path(spark, "car-listing-ingest")
    return write_listings(spark, shared(spark, CarWorkflow, folder).listings, out_dir)


def write_listings(spark: SparkSession, found: DataFrame, out_dir: str) -> DataFrame:
    """Write deduplicated listings and how many repeats were dropped; returns the listings."""
    listings = spark.read.parquet(write_table(found, f"{out_dir}/listings"))
    dropped = listings.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("dropped"))
    write_table(dropped, f"{out_dir}/dropped_duplicates")
    return listings


def car_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, quartiles, extremes and bias-corrected skew of year, mileage, vol_engine, price."""
    return numeric_profile(shared(spark, CarWorkflow, folder).listings, NUMERIC + [LABEL], with_skew=True)


def car_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null values and nulls per categorical column of the deduplicated listings."""
    df = shared(spark, CarWorkflow, folder).listings
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in CATEGORICAL])).alias("kv"))
    per = stacked.select("kv.feature", "kv.level").groupBy("feature", "level").count()
    return per.groupBy("feature").agg(
        F.count("level").cast("long").alias("n_unique"),
        F.sum(F.when(F.col("level").isNull(), F.col("count")).otherwise(0)).cast("long").alias("n_missing"))


def car_price_histogram(spark: SparkSession, folder: str, bins: int = 60) -> DataFrame:
    """Equal-width price histogram, raw and log1p, every bin listed (empty bins have n = 0)."""
    df = shared(spark, CarWorkflow, folder).listings
    vals = df.select(F.col(LABEL).alias("raw"), F.log1p(LABEL).alias("log1p"))
    ext = vals.agg(F.min("raw"), F.max("raw"), F.min("log1p"), F.max("log1p")).collect()[0]
    parts = []
    for i, variant in enumerate(("raw", "log1p")):
        lo, hi = ext[2 * i], ext[2 * i + 1]
        width = (hi - lo) / bins
        counts = vals.groupBy(metrics.equal_width_bins(F.col(variant), lo, hi, bins).alias("bin")).count()
        grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        parts.append(grid.join(counts, "bin", "left").select(
            F.lit(variant).alias("variant"), "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n")))
    return parts[0].unionByName(parts[1])


def car_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated listings assigned to train, validation (20% of the rest) and test (20%)."""
    return shared(spark, CarWorkflow, folder).split_assignment


def car_engineered_features(spark: SparkSession, folder: str) -> DataFrame:
    """Car age (against the train maximum year), log mileage, litres, their product, mileage per year."""
    wf = shared(spark, CarWorkflow, folder)
    return wf.prepared.select(ID, "split", *ENGINEERED)


def car_frequency_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Train level counts and shares of model, generation_name and city (null as '__MISSING__')."""
    wf = shared(spark, CarWorkflow, folder)
    parts = [wf.frequency_table(c).select(F.lit(c).alias("feature"), "level", F.col("n").cast("long"), "freq")
             for c in FREQUENCY]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def car_target_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per mark (m = 0) and smoothed mean price per model (m = 10), fitted on train."""
    wf = shared(spark, CarWorkflow, folder)
    parts = [wf.target_table(c, m).select(F.lit(c).alias("feature"), "level", F.col("n").cast("long"),
                                          "level_mean", "encoded", "fallback")
             for c, m in (("mark", 0.0), ("model", 10.0))]
    return parts[0].unionByName(parts[1])


def rare_grouping(wf: CarWorkflow, column: str = "model", min_count: int = 50) -> tuple[DataFrame, list[str]]:
    """Rows with ``grouped`` (level kept if seen >= min_count times in train, else '__RARE__') and the groups."""
    kept = encode.level_stats(wf.train_prepared, F.col(column)).filter(F.col("n") >= min_count).select(
        F.col("level").alias("_kept"))
    df = wf.prepared.join(kept, F.col(column) == F.col("_kept"), "left")
    df = df.withColumn("grouped", F.when(F.col("_kept").isNotNull(), F.col(column)).otherwise(F.lit(RARE))).drop(
        "_kept")
    groups = encode.fit_levels(df.filter(F.col("split") == "train"), ["grouped"])["grouped"]
    return df, groups


def car_rare_level_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's model level, with levels seen fewer than 50 times in train grouped as '__RARE__'."""
    df, _ = rare_grouping(shared(spark, CarWorkflow, folder))
    return df.select(ID, "split", "grouped")


def car_regression_features(spark: SparkSession, folder: str) -> DataFrame:
    """The regression matrix: 12 standardized numeric and encoded columns, then make/fuel/province indicators."""
    return shared(spark, CarWorkflow, folder).matrix


def car_mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and R^2 of predicting the mean train price, per split."""
    wf = shared(spark, CarWorkflow, folder)
    preds = wf.rows.withColumn("prediction", F.lit(float(wf.price_mean)))
    return metrics.regression_metrics(preds, LABEL, "prediction", by=["split"])


def car_ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum-norm least squares on the regression matrix; error on train and validation."""
    wf = shared(spark, CarWorkflow, folder)
    return wf.candidate_metrics.filter(F.col("candidate") == 0).select("split", "rows", "mae", "rmse", "r2")


def _fit_and_score(wf: CarWorkflow, df: DataFrame, features: DataFrame) -> tuple[int, DataFrame]:
    """Min-norm OLS on train rows of a small dense design; validation MAE and RMSE."""
    g = linear.dense_gram(features.filter(F.col("split") == "train"), "features", LABEL)
    w, b = linear.ols_min_norm(g)
    val = features.filter(F.col("split") == "validation").select(
        LABEL, linear.dot(F.col("features"), w, b).alias("prediction"))
    return len(w), metrics.regression_metrics(val, LABEL, "prediction")


def car_high_cardinality_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency, rare-level one-hot and smoothed target encodings of model under least squares."""
    wf = shared(spark, CarWorkflow, folder)
    base = [F.col(c).cast("double") for c in NUMERIC]
    parts = []
    freq = encode.apply_lookup(wf.prepared, F.col("model"), wf.frequency_table("model"), "freq", "enc", 0.0)
    target = encode.apply_lookup(wf.prepared, F.col("model"), wf.target_table("model", 10.0), "encoded", "enc",
                                 wf.price_mean)
    rare_df, groups = rare_grouping(wf)
    designs = [
        ("frequency", freq.select("split", LABEL, F.array(*base, F.col("enc")).alias("features"))),
        ("rare_onehot", rare_df.select("split", LABEL, F.array(*base, *encode.onehot_columns(
            F.col("grouped"), groups)).alias("features"))),
        ("smoothed_target", target.select("split", LABEL, F.array(*base, F.col("enc")).alias("features"))),
    ]
    for name, design in designs:
        n_features, scored = _fit_and_score(wf, wf.prepared, design)
        parts.append(scored.select(F.lit(name).alias("strategy"), F.lit(n_features).alias("n_features"),
                                   F.col("mae").alias("val_mae"), F.col("rmse").alias("val_rmse")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def car_feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares validation error without and with the six engineered columns (one Gram, two fits)."""
    wf = shared(spark, CarWorkflow, folder)
    g = wf.gram
    dropped = set(ENGINEERED + ["mark_price_mean"])
    keep = [i for i, n in enumerate(wf.feature_names) if n not in dropped]
    fits = [("without", linear.ols_min_norm(g.subset(keep)), keep),
            ("with", linear.ols_min_norm(g), list(range(len(wf.feature_names))))]
    val = wf.stored_matrix.filter(F.col("split") == "validation")
    parts = []
    for name, (w, b), idx in fits:
        full = np.zeros(len(wf.feature_names))
        full[idx] = w
        scored = metrics.regression_metrics(val.select(LABEL, linear.dot(F.col("features"), full, b).alias("p")),
                                            LABEL, "p")
        parts.append(scored.select(F.lit(name).alias("variant"), F.lit(len(idx)).alias("n_features"),
                                   F.col("mae").alias("val_mae"), F.col("rmse").alias("val_rmse")))
    return parts[0].unionByName(parts[1])


def car_regularization_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge and lasso over six alphas: train and validation error and zero coefficients."""
    wf = shared(spark, CarWorkflow, folder)
    info = [(i, c["family"], c["alpha"], int(np.sum(np.abs(c["fit"][0]) < ZERO_COEF)))
            for i, c in enumerate(wf.candidates) if c["family"] != "ols"]
    meta = spark.createDataFrame(info, "candidate int, family string, alpha double, n_zero_coef int")
    return wf.candidate_metrics.join(meta, "candidate").select(
        "family", "alpha", "split", "mae", "rmse", "r2", "n_zero_coef")


def car_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest validation RMSE per family (OLS, ridge, lasso) and overall; earlier candidates win ties."""
    return shared(spark, CarWorkflow, folder).selection.drop("candidate")


def car_residual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Largest over- and under-prediction and residual spread of the selected model on validation."""
    wf = shared(spark, CarWorkflow, folder)
    return metrics.residual_summary(wf.predictions(["validation"], wf.selected), LABEL, "prediction")


def car_residual_grid(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """2-D bin counts of (prediction, price) and (prediction, residual) for the selected model."""
    wf = shared(spark, CarWorkflow, folder)
    preds = wf.predictions(["validation"], wf.selected).select(
        F.col("prediction").alias("x"), F.col(LABEL).alias("actual"),
        (F.col(LABEL) - F.col("prediction")).alias("residual"))
    ext = preds.agg(F.min("x"), F.max("x"), F.min("actual"), F.max("actual"), F.min("residual"),
                    F.max("residual")).collect()[0]
    parts = []
    for i, plot in enumerate(("actual", "residual")):
        xb = metrics.equal_width_bins(F.col("x"), ext[0], ext[1], bins)
        yb = metrics.equal_width_bins(F.col(plot), ext[2 + 2 * i], ext[3 + 2 * i], bins)
        parts.append(preds.groupBy(xb.alias("x_bin"), yb.alias("y_bin")).count().select(
            F.lit(plot).alias("plot"), "x_bin", "y_bin", F.col("count").alias("n")))
    return parts[0].unionByName(parts[1])


def car_coefficient_table(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The five most negative and five most positive coefficients of the selected model."""
    wf = shared(spark, CarWorkflow, folder)
    w, _ = wf.candidates[wf.selected]["fit"]
    return coefficient_table(spark, wf.feature_names, w, top)


def coefficient_table(spark: SparkSession, names: list[str], w: np.ndarray, top: int) -> DataFrame:
    """The ``top`` smallest and ``top`` largest coefficients (each feature once)."""
    order = sorted(range(len(w)), key=lambda i: (w[i], names[i]))
    neg = order[:top]
    pos = [i for i in reversed(order) if i not in neg][:top]
    rows = [(names[i], "negative", float(w[i]), abs(float(w[i]))) for i in neg]
    rows += [(names[i], "positive", float(w[i]), abs(float(w[i]))) for i in pos]
    return spark.createDataFrame(rows, "feature string, side string, coefficient double, abs_coef double")


def final_test(wf: CarWorkflow) -> DataFrame:
    rows = wf.rows.filter(F.col("split").isin("validation", "test"))
    base = rows.select("split", LABEL, F.lit("mean_baseline").alias("model"),
                       F.lit(float(wf.price_mean)).alias("prediction"))
    chosen = wf.predictions(["validation", "test"], wf.selected).select(
        "split", LABEL, F.lit("selected").alias("model"), "prediction")
    return metrics.regression_metrics(base.unionByName(chosen), LABEL, "prediction", by=["model", "split"])


def car_final_test(spark: SparkSession, folder: str) -> DataFrame:
    """Frozen mean baseline and selected model on validation and test rows (no refit)."""
    return final_test(shared(spark, CarWorkflow, folder))


def car_price_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of price and mileage (rank error at most n / accuracy)."""
    df = shared(spark, CarWorkflow, folder).listings
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    row = df.agg(F.percentile_approx(F.col(LABEL).cast("double"), qs, accuracy).alias("price"),
                 F.percentile_approx(F.col("mileage").cast("double"), qs, accuracy).alias("mileage"))
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"), F.col(f)[i].cast("double").alias("value"))
        for f in ("price", "mileage") for i, q in enumerate(qs)])).alias("r")).select("r.*")


def car_matrix_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, vector length and completeness of the regression matrix per split; fails when inconsistent."""
    wf = shared(spark, CarWorkflow, folder)
    out = matrix_check(wf.matrix, ["split"], F.col("split") == "train")
    if out.filter(~F.col("same_length") | F.col("any_missing")).count():
        raise ValueError("car regression matrix is inconsistent or incomplete")
    return out


# ---------------------------------------------------------------- factor model

class FactorModel:
    """Gaussian linear model on standardized numerics and fully expanded categoricals, fitted on train rows.

    The column with the most levels stays text in ``rows``; the levels of the others are numbered columns.
    """

    def __init__(self, wf: CarWorkflow):
        self.wf = wf
        train = wf.imputed(wf.train)
        self.stats = encode.fit_mean_std(train, {c: F.col(c) for c in NUMERIC}, ddof=0)
        counts = train.agg(*[F.count_distinct(c).alias(c) for c in CATEGORICAL]).first()
        self.largest = max(CATEGORICAL, key=lambda c: counts[c])
        self.others = [c for c in CATEGORICAL if c != self.largest]
        self.positions = checkpointed(encode.level_positions(train, self.others, first=len(NUMERIC)))
        self.rows = checkpointed(self.entries(wf.rows))
        self.design = FactorDesign(self.rows.filter(F.col("split") == "train"), "level", "entries", LABEL, len(NUMERIC) + self.positions.count())
        self.fits: dict[float, FactorFit] = {}

    def entries(self, df: DataFrame) -> DataFrame:
        """``listing_id, split, price, level`` (of the largest factor) and the non-zero numbered columns as ``entries``."""
        out = encode.sparse_indicators(self.wf.imputed(df), self.others, self.positions, "ones")
        numbers = [F.struct(F.lit(i).alias("i"), encode.standardize(F.col(c), *self.stats[c]).alias("v")) for i, c in enumerate(NUMERIC)]
        entries = F.concat(F.array(*numbers), "ones")
        return out.select(ID, "split", F.col(LABEL).cast("double").alias(LABEL), F.col(self.largest).alias("level"), entries.alias("entries"))

    def fit(self, penalty: float) -> FactorFit:
        """The fit that minimises ``Σ(y - ŷ)²/(2n) + penalty/2·Σw²``; of least norm without a penalty."""
        if penalty not in self.fits:
            self.fits[penalty] = self.design.fit(penalty * self.wf.n_train)
        return self.fits[penalty]

    def metrics(self, penalty: float) -> DataFrame:
        """Error on validation and test rows."""
        held = self.rows.filter(F.col("split").isin("validation", "test"))
        scored = self.fit(penalty).predict(held, "level", "entries")
        return metrics.regression_metrics(scored, LABEL, "prediction", by=["split"])

    def coefficients(self, penalty: float) -> DataFrame:
        """``factor, level, n, coefficient`` for every train level; ``n`` is its number of train rows."""
        fit, squares = self.fit(penalty), self.design.squares
        weights = [(i, round(float(n)), float(w)) for i, (n, w) in enumerate(zip(squares, fit.w, strict=True))]
        known = self.positions.join(self.wf.spark.createDataFrame(weights, "position int, n long, coefficient double"), "position")
        return fit.levels.select(F.lit(self.largest).alias("factor"), "level", "n", "coefficient").unionByName(known.drop("position").withColumnRenamed("feature", "factor"))

    def selected_penalty(self, results: dict[float, DataFrame]) -> float:
        """The penalty with the lower validation RMSE, the greatest on ties."""
        rmse = {p: found.filter(F.col("split") == "validation").first()["rmse"] for p, found in results.items()}
        return min(sorted(rmse, reverse=True), key=lambda p: rmse[p])


def car_factor_glm(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalized factor model (minimum-norm least squares): validation and test error."""
    return shared(spark, CarWorkflow, folder).factor_model.metrics(0.0).select("split", "mae", "rmse", "r2")


def car_factor_glm_ridge(spark: SparkSession, folder: str, penalty: float = FACTOR_PENALTY) -> DataFrame:
    """Factor model without and with a light penalty; the lower validation RMSE is selected, the penalized one on ties."""
    model = shared(spark, CarWorkflow, folder).factor_model
    results = {p: model.metrics(p) for p in (0.0, penalty)}
    chosen = model.selected_penalty(results)
    parts = [found.select(F.lit(p).alias("lambda"), "split", "mae", "rmse", "r2", F.lit(p == chosen).alias("selected")) for p, found in results.items()]
    return parts[0].union(parts[1])


def car_factor_glm_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Every level's effect on the price in the unpenalized factor model, from the largest to the smallest of its factor."""
    found = shared(spark, CarWorkflow, folder).factor_model.coefficients(0.0)
    placed = ranked(found, ["factor"], [F.desc("coefficient"), F.asc("level")])
    return placed.select("factor", "level", "n", "coefficient", F.col("position").cast("int"), F.col("group_rows").cast("int").alias("levels"))


def car_model_family_comparison_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The best linear model on the regression matrix against the best factor model, on validation and test rows.

    Both are chosen by validation error. Writes the coefficients of both winners and the comparison below ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "car-model-families")
    wf = shared(spark, CarWorkflow, folder)
    chosen, model = wf.candidates[wf.selected], wf.factor_model
    matrix = metrics.regression_metrics(wf.predictions(["validation", "test"], wf.selected), LABEL, "prediction", by=["split"])
    results = {p: model.metrics(p) for p in (0.0, FACTOR_PENALTY)}
    penalty = model.selected_penalty(results)
    named = [("matrix", chosen["family"], chosen["alpha"] or 0.0, matrix), ("factor", "ridge" if penalty else "ols", penalty, results[penalty])]
    parts = [found.select(F.lit(family).alias("family"), "split", F.lit(kind).alias("model"), F.lit(float(p)).alias("penalty"), "rows", "mae", "rmse", "r2")
             for family, kind, p, found in named]
    weights = [(name, float(w)) for name, w in zip(wf.feature_names, chosen["fit"][0], strict=True)]
    write_table(spark.createDataFrame(weights, "feature string, coefficient double"), f"{out_dir}/matrix_coefficients")
    write_table(model.coefficients(penalty), f"{out_dir}/factor_coefficients")
    write_table(parts[0].union(parts[1]), f"{out_dir}/comparison")
    return spark.read.parquet(f"{out_dir}/comparison")


# ---------------------------------------------------------------- end to end

def car_price_regression_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End to end: ingest, profile, split, compare encodings, tune linear models, test; writes every table."""
    out_dir = out_dir or scratch_path(spark, "car-price-regression")
    wf = shared(spark, CarWorkflow, folder)
    write_table(wf.listings, f"{out_dir}/listings")
    write_table(spark.createDataFrame([(int(wf.dropped),)], "dropped long"), f"{out_dir}/dropped_duplicates")
    write_table(car_numeric_profile(spark, folder), f"{out_dir}/numeric_profile")
    write_table(car_level_counts(spark, folder), f"{out_dir}/level_counts")
    write_table(car_price_histogram(spark, folder), f"{out_dir}/price_histogram")
    write_table(wf.split_assignment, f"{out_dir}/split")
    write_table(car_mean_baseline(spark, folder), f"{out_dir}/mean_baseline")
    write_table(car_high_cardinality_comparison(spark, folder), f"{out_dir}/high_cardinality_comparison")
    write_table(car_feature_ablation(spark, folder), f"{out_dir}/feature_ablation")
    info = [(i, c["family"], c["alpha"], int(np.sum(np.abs(c["fit"][0]) < ZERO_COEF)))
            for i, c in enumerate(wf.candidates)]
    meta = spark.createDataFrame(info, "candidate int, family string, alpha double, n_zero_coef int")
    write_table(wf.candidate_metrics.join(meta, "candidate").drop("candidate"), f"{out_dir}/regularization_sweep")
    write_table(wf.selection.drop("candidate"), f"{out_dir}/model_selection")
    w, _ = wf.candidates[wf.selected]["fit"]
    write_table(coefficient_table(spark, wf.feature_names, w, 5), f"{out_dir}/coefficients")
    write_table(metrics.residual_summary(wf.predictions(["validation"], wf.selected), LABEL, "prediction"),
                f"{out_dir}/residual_summary")
    write_table(car_residual_grid(spark, folder), f"{out_dir}/residual_grid")
    write_table(final_test(wf), f"{out_dir}/final_test")
    return spark.read.parquet(f"{out_dir}/final_test")
