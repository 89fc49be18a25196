"""Reports on car prices: what comparable cars cost, and which kind of model predicts prices best."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.operators import linear, metrics
from leakless.operators.nearby import nearest_in_group
from leakless.plans.cars import ID, LABEL, NUMERIC, SEED, CarWorkflow
from leakless.session import scratch_path, shared
from leakless.sources.tables import checkpointed, write_table

COMPARABLES = 10
TREE_DEPTHS = [6, 12]


# ---------------------------------------------------------------- comparable cars

def middle(values: Column) -> Column:
    """Median of an array, the mean of the middle two for an even count; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    at = lambda i: F.get(ordered, i.cast("int"))
    return (at(F.floor((n - 1) / 2)) + at(F.floor(n / 2))) / 2


def comparable_prices(listings: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """Each listing's ``k`` most similar others of the same make and model, their median price and the listing's own in relation to it."""
    spread = listings.agg(*[F.stddev_pop(c).alias(c) for c in NUMERIC]).first()
    make = ["mark", "model"]
    found = nearest_in_group(listings, make, {c: spread[c] or 1.0 for c in NUMERIC}, ID, LABEL, k)
    others = F.slice(F.filter("nearest", lambda r: r["id"] != F.col(ID)), 1, k)
    rows = listings.select(ID, LABEL, *make, *NUMERIC).join(found, [*make, *NUMERIC], "left").withColumn("others", F.coalesce(others, F.array().cast("array<struct<id:bigint,value:double>>")))
    priced = rows.withColumn("median_price", middle(F.col("others.value")))
    return priced.select(ID, F.size("others").alias("comparables"), F.col("others.id").alias("comparable_ids"), "median_price",
                         F.try_divide(F.col(LABEL).cast("double"), F.col("median_price")).alias("price_ratio"))


def car_comparable_prices_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every listing valued by its ten most similar listings, to spot cars priced far from their market; written to ``<out_dir>/valuation``."""
    out_dir = out_dir or scratch_path(spark, "car-comparable-prices")
    listings = checkpointed(shared(spark, CarWorkflow, folder).listings)
    return spark.read.parquet(write_table(comparable_prices(listings), f"{out_dir}/valuation"))


# ---------------------------------------------------------------- models that bend

def log_price_predictions(wf: CarWorkflow, rows: DataFrame) -> DataFrame:
    """``rows`` with the prediction of least squares fitted to ln(1 + price); prices of -1 and less have no logarithm and are left out."""
    train = wf.stored_matrix.where((F.col("split") == "train") & (F.col(LABEL) > -1)).withColumn(LABEL, F.log1p(LABEL))
    w, b = linear.ols_min_norm(linear.dense_gram(train, "features", LABEL, wf.feature_names))
    return rows.withColumn("prediction", F.expm1(linear.dot(F.col("features"), w, b)))


def fit_forest(wf: CarWorkflow, depths: list[int]) -> RandomForestRegressionModel:
    """Decision trees on the regression matrix, as deep as has the lowest mean error on validation rows."""
    train, validation = (checkpointed(wf.stored_matrix.where(F.col("split") == part).select(LABEL, array_to_vector("features").alias("vector"))) for part in ("train", "validation"))
    best = None
    for depth in depths:
        forest = RandomForestRegressor(featuresCol="vector", labelCol=LABEL, numTrees=40, maxDepth=depth, minInstancesPerNode=3, seed=SEED).fit(train)
        error = forest.transform(validation).agg(F.avg(F.abs(F.col(LABEL) - F.col("prediction")))).first()[0]
        if best is None or (error is not None and error < best[0]):
            best = error, forest
    return best[1]


def errors_by_band(predictions: DataFrame, by: str = "model") -> DataFrame:
    """Error of each model over all rows (band 0) and over each tenth of them by actual price, the cheapest first."""
    off = F.col("prediction") - F.col(LABEL)
    return predictions.withColumn("band", F.explode(F.array(F.lit(0), "band"))).groupBy(by, "band").agg(
        F.count("*").alias("rows"), F.avg(F.abs(off)).alias("mae"), F.sqrt(F.avg(off * off)).alias("rmse"), F.avg(off).alias("bias"),
        F.count_if(F.col("prediction") <= 0).alias("non_positive"))


def car_nonlinear_price_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whether a log-price model or decision trees mend the linear model's negative prices and its errors on expensive cars.

    All are fitted on train rows, chosen on validation rows and compared on test rows. Writes the test predictions to
    ``<out_dir>/predictions`` and the comparison to ``<out_dir>/comparison``.
    """
    out_dir = out_dir or scratch_path(spark, "car-nonlinear-price")
    wf = shared(spark, CarWorkflow, folder)
    test = wf.stored_matrix.where("split = 'test'")
    bands = metrics.equal_bands(test.select(ID, (-F.col(LABEL)).alias("cheapness")), "cheapness", ID).select(ID, "band")
    forest = fit_forest(wf, TREE_DEPTHS).transform(test.withColumn("vector", array_to_vector("features")))
    named = {"linear": wf.predictions(["test"], wf.selected), "log_linear": log_price_predictions(wf, test), "trees": forest}
    found = reduce(DataFrame.union, [df.select(F.lit(name).alias("model"), ID, LABEL, "prediction") for name, df in named.items()])
    predictions = spark.read.parquet(write_table(found.join(bands, ID), f"{out_dir}/predictions"))
    return spark.read.parquet(write_table(errors_by_band(predictions), f"{out_dir}/comparison"))
