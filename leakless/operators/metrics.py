"""Evaluation aggregates: confusion counts, classification and regression metrics,
ranking metrics (ROC AUC, average precision), log loss and threshold search.

Every metric takes ``by`` columns, so one job scores every split or candidate.
Ranking metrics need running counts in score order; a window over all scores
of a split would run in one task, so scores are first reduced to distinct
values and dealt to ranges of about equal size; range totals are prefix-summed
into a small offsets table, and the running window covers one range at a time.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakless.functions.clean import col
from leakless.operators.quantiles import values_at_ranks
from leakless.operators.rank import ranked
from leakless.session import checkpoint_root

EPS = 2.220446049250313e-16


def _safe(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion(df: DataFrame, label: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """``tn, fp, fn, tp`` (empty cells are 0) with ``rows``, per ``by`` group."""
    y, p = col(label), col(pred)
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")]
    return df.groupBy(*(by or [])).agg(*aggs)


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, positive-class precision, recall and F1 to confusion counts (zero denominator -> 0)."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return (counts.withColumn("accuracy", _safe(tp + tn, tp + tn + fp + fn))
            .withColumn("precision", _safe(tp, tp + fp))
            .withColumn("recall", _safe(tp, tp + fn))
            .withColumn("f1", _safe(2 * tp, 2 * tp + fp + fn)))


def binary_metrics(df: DataFrame, label: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """Confusion counts plus accuracy, precision, recall and F1 per group."""
    return with_binary_metrics(confusion(df, label, pred, by))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy, macro and weighted averages."""
    c = confusion(df, label, pred)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    total = tp + fp + fn + tn
    one = F.struct(F.lit("1").alias("row"), _safe(tp, tp + fp).alias("precision"), _safe(tp, tp + fn).alias("recall"),
                   _safe(2 * tp, 2 * tp + fp + fn).alias("f1"), (tp + fn).alias("support"))
    zero = F.struct(F.lit("0").alias("row"), _safe(tn, tn + fn).alias("precision"), _safe(tn, tn + fp).alias("recall"),
                    _safe(2 * tn, 2 * tn + fn + fp).alias("f1"), (tn + fp).alias("support"))
    per = c.select(one.alias("c1"), zero.alias("c0"), total.alias("total"), _safe(tp + tn, total).alias("acc"))
    rows = per.select(F.explode(F.array(
        F.col("c0"), F.col("c1"),
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                 F.col("total").alias("support")),
        F.struct(F.lit("macro avg").alias("row"),
                 ((F.col("c0.precision") + F.col("c1.precision")) / 2).alias("precision"),
                 ((F.col("c0.recall") + F.col("c1.recall")) / 2).alias("recall"),
                 ((F.col("c0.f1") + F.col("c1.f1")) / 2).alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("weighted avg").alias("row"),
                 _safe(F.col("c0.precision") * F.col("c0.support") + F.col("c1.precision") * F.col("c1.support"),
                       F.col("total")).alias("precision"),
                 _safe(F.col("c0.recall") * F.col("c0.support") + F.col("c1.recall") * F.col("c1.support"),
                       F.col("total")).alias("recall"),
                 _safe(F.col("c0.f1") * F.col("c0.support") + F.col("c1.f1") * F.col("c1.support"),
                       F.col("total")).alias("f1"),
                 F.col("total").alias("support")))).alias("r"))
    return rows.select("r.row", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support"))


def regression_metrics(df: DataFrame, label: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """rows, MAE, RMSE and R^2 about each group's own mean (null R^2 for a constant label)."""
    e = col(label) - col(pred)
    ss_tot = F.var_pop(col(label)) * F.count(col(label))
    return df.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(ss_tot > 0, 1 - F.sum(e * e) / ss_tot).alias("r2"))


def log_loss(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Mean negative log-likelihood with scores clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(col(score), F.lit(EPS)), F.lit(1 - EPS))
    y = col(label).cast("double")
    return df.groupBy(*(by or [])).agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))


def score_ranges(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    """Distinct scores ``s`` per group with their ``pos`` and ``neg`` rows, dealt in descending order to ranges ``b``.

    Spark cuts the ranges from a sample of the scores, so they hold about equally many however the
    scores cluster. The result is checkpointed: cuts drawn anew would move rows between ranges.
    """
    spark = df.sparkSession
    distinct = df.groupBy(*by, col(score).cast("double").alias("s")).agg(
        F.sum(col(label).cast("long")).alias("pos"), F.sum((1 - col(label)).cast("long")).alias("neg"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    return distinct.repartitionByRange(ranges, *by, F.col("s").desc()).withColumn("b", F.spark_partition_id()).checkpoint()


def ranking_metrics(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC (ties count half) and average precision per group.

    Average precision is the step sum of ``(R_k - R_{k-1}) * P_k`` over
    distinct scores in descending order.  Running counts are taken within
    ranges of scores and start from the totals of the ranges before.
    """
    by = list(by or [])
    whole = not by
    if whole:
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    ranges = score_ranges(df, label, score, by)
    group = Window.partitionBy(*by)
    before = group.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(*by, "b").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg")).select(
        *by, "b", F.coalesce(F.sum("bpos").over(before), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("oneg"),
        F.sum("bpos").over(group).alias("P"), F.sum("bneg").over(group).alias("N"))
    upto = Window.partitionBy(*by, "b").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranges.join(offsets, [*by, "b"])
              .withColumn("cpos", F.col("opos") + F.sum("pos").over(upto))
              .withColumn("cneg", F.col("oneg") + F.sum("neg").over(upto)))
    auc_terms = F.col("pos") * (F.col("N") - F.col("cneg") + 0.5 * F.col("neg"))
    ap_terms = F.col("pos") / F.col("P") * F.col("cpos") / (F.col("cpos") + F.col("cneg"))
    out = ranked.groupBy(*by).agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0),
               F.sum(auc_terms) / (F.first("P") * F.first("N"))).alias("auc"),
        F.when(F.first("P") > 0, F.sum(F.when(F.col("pos") > 0, ap_terms).otherwise(0.0))).alias(
            "average_precision"))
    return out.drop("_all") if whole else out


def grid_metrics(df: DataFrame, features: str, label: str, fits: list[tuple[np.ndarray, float]], range_rows: int = 1 << 22) -> DataFrame:
    """``candidate`` (place in ``fits``), ``auc``, ``average_precision`` and ``log_loss`` of every logistic model on the rows of ``df``.

    The figures are those of ``ranking_metrics`` and ``log_loss``, without a row for each pair of row and model. Each task sends a
    model's scores in sorted blocks, equal ones counted, to ranges of about ``range_rows`` scores; a range needs only the
    counts of those above it to finish its part of the sums.
    """
    weights, start = np.array([w for w, _ in fits]), np.array([b for _, b in fits])

    def probabilities(batch: pa.RecordBatch) -> np.ndarray:
        x = np.stack(batch.column("f").to_numpy(zero_copy_only=False))
        return 1.0 / (1.0 + np.exp(-(x @ weights.T + start)))

    rows = df.select(F.col(features).alias("f"), col(label).cast("double").alias("y"))
    cuts = np.zeros((len(fits), 0))
    parts = -(-(n := rows.count()) // range_rows)
    if parts > 1:
        some = rows.sample(min(1.0, 200 * parts / n), seed=1).toArrow().combine_chunks().to_batches()[0]  # places the borders, nothing else
        cuts = np.quantile(probabilities(some), np.arange(1, parts) / parts, axis=0).T

    def blocks(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            scores, y, found = probabilities(batch), batch.column("y").to_numpy(), []
            for k, own in enumerate(scores.T):
                values, place = np.unique(own, return_inverse=True)
                pos = np.bincount(place, y, len(values))
                neg = np.bincount(place, minlength=len(values)) - pos
                safe = np.clip(values, EPS, 1 - EPS)
                loss = -(pos * np.log(safe) + neg * np.log(1 - safe))
                edges = np.r_[0, np.searchsorted(values, cuts[k]), len(values)]
                found += [(k, r, values[a:b], pos[a:b], neg[a:b], pos[a:b].sum(), neg[a:b].sum(), loss[a:b].sum())
                          for r, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found], schema=kinds)

    names = ["candidate", "range", "score", "pos", "neg", "all_pos", "all_neg", "loss"]
    doubles = pa.list_(pa.float64())
    kinds = pa.schema(list(zip(names, [pa.int32(), pa.int32(), doubles, doubles, doubles, pa.float64(), pa.float64(), pa.float64()], strict=True)))
    checkpoint_root(df.sparkSession)
    sent = rows.mapInArrow(blocks, "candidate int, range int, score array<double>, pos array<double>, neg array<double>, all_pos double, all_neg double, loss double").checkpoint()
    counts = np.zeros((len(fits), max(parts, 1), 2))
    for r in sent.groupBy("candidate", "range").agg(F.sum("all_pos").alias("pos"), F.sum("all_neg").alias("neg")).collect():
        counts[r["candidate"], r["range"]] = r["pos"], r["neg"]

    def finish(lot: pa.Table) -> pa.Table:
        k, r = lot.column("candidate")[0].as_py(), lot.column("range")[0].as_py()
        score, pos, neg = (np.concatenate([v.values.to_numpy() for v in lot.column(c)]) for c in ("score", "pos", "neg"))
        values, place = np.unique(-score, return_inverse=True)  # highest first
        pos, neg = np.bincount(place, pos, len(values)), np.bincount(place, neg, len(values))
        (p_above, n_above), (p_all, n_all) = counts[k, r + 1:].sum(axis=0), counts[k].sum(axis=0)
        p_upto, n_upto = p_above + np.cumsum(pos), n_above + np.cumsum(neg)
        area = (pos * (n_all - n_upto + neg / 2)).sum() / (p_all * n_all) if p_all and n_all else None
        precision = (pos / p_all * p_upto / (p_upto + n_upto)).sum() if p_all else None
        loss = sum(v.as_py() for v in lot.column("loss")) / (p_all + n_all)
        return pa.table({"candidate": pa.array([k], pa.int32()), "auc": pa.array([area], pa.float64()),
                         "average_precision": pa.array([precision], pa.float64()), "log_loss": pa.array([loss], pa.float64())})

    finished = sent.groupBy("candidate", "range").applyInArrow(finish, "candidate int, auc double, average_precision double, log_loss double")
    return finished.groupBy("candidate").agg(*[F.sum(c).alias(c) for c in ("auc", "average_precision", "log_loss")])


def equal_bands(df: DataFrame, score: str, id_col: str, bands: int = 10) -> DataFrame:
    """Add ``band``: 1 for the highest scores, each band with the same number of rows but for one at most.

    Equal scores are ordered by id, which must be unique. Only the first row of each band is looked for, by
    narrowing ranges of scores; ids decide within a border's score. No order of all rows is made.
    """
    rows = df.select(F.lit(0).alias("all"), (-col(score).cast("double")).alias("value"), col(id_col).alias("id"))
    firsts = lambda n: Counter(-(-k * n // bands) for k in range(1, bands))  # with few rows, bands may be empty and share one
    sizes, found = values_at_ranks(rows, ["all"], lambda _, n: set(firsts(n)) - {n}, [k / bands for k in range(1, bands)])
    borders = found[0,]
    if not borders:  # one row or none
        return df.withColumn("band", F.lit(1))
    below = rows.agg(*[F.count_if(F.col("value") < v).alias(f"r{r}") for r, v in borders.items()]).first()
    tied = ranked(rows.where(F.col("value").isin(*set(borders.values()))), ["value"], [F.asc("id")])
    rank = F.coalesce(*[F.when((F.col("value") == v) & (F.col("position") == r - below[f"r{r}"] + 1), r) for r, v in borders.items()])
    heads = tied.select("value", "id", rank.alias("rank")).where("rank is not null").collect()
    value, started = -col(score).cast("double"), firsts(sizes[0,])
    past = [F.when((value > r["value"]) | ((value == r["value"]) & (col(id_col) >= r["id"])), started[r["rank"]]).otherwise(0) for r in heads]
    return df.withColumn("band", reduce(Column.__add__, past, F.lit(1)))


def distribution_gap(df: DataFrame, by: list[str], value: str, side: str) -> DataFrame:
    """``gap`` for each group: the largest difference, over all x, between both sides' shares of values up to x.

    ``side`` is 0 or 1; null values don't count. A group with one side only has a null gap. Counts of equal values are
    dealt to ranges, and running totals are taken within each, so no task sorts a whole column.
    """
    spark, one = df.sparkSession, F.col("_side")
    counts = df.where(col(value).isNotNull()).select(*by, col(value).alias("_value"), col(side).cast("long").alias("_side")).groupBy(*by, "_value").agg(
        F.sum(1 - one).alias("a"), F.sum(one).alias("b"))
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = counts.repartitionByRange(ranges, *by, "_value").withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*by, "_range").agg(F.sum("a").alias("ra"), F.sum("b").alias("rb")).select(
        *by, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("ra", "rb")],
        F.sum("ra").over(group).alias("all_a"), F.sum("rb").over(group).alias("all_b"))
    upto = Window.partitionBy(*by, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c: F.try_divide(F.col(f"r{c}_before") + F.sum(c).over(upto), F.col(f"all_{c}"))
    return placed.join(totals, [*by, "_range"]).select(*by, F.abs(share("a") - share("b")).alias("gap")).groupBy(*by).agg(F.max("gap").alias("gap"))


def threshold_bins(score: Column, steps: int = 100) -> Column:
    """Largest ``i`` in 0..steps-1 with ``i / steps <= score`` (exact for the decimal grid)."""
    base = F.floor(score * steps)
    idx = (F.when((base + 1) / F.lit(steps) <= score, base + 1)
           .when(base / F.lit(steps) > score, base - 1).otherwise(base))
    return F.least(F.greatest(idx, F.lit(0)), F.lit(steps - 1)).cast("int")


def best_threshold(df: DataFrame, label: str, score: str, by: list[str] | None = None, steps: int = 100) -> list:
    """Threshold ``i / steps`` (i = 1..steps-1) with the best macro F1; the lowest wins ties.

    One pass bins scores on the grid; the per-threshold counts come from the
    ``steps`` bins per group.  Returns ``[(group_tuple, threshold, macro_f1)]``.
    """
    by = list(by or [])
    bins = (df.groupBy(*by, threshold_bins(col(score), steps).alias("bin"))
            .agg(F.sum(col(label).cast("long")).alias("pos"), F.count(F.lit(1)).alias("n")).collect())
    groups: dict = {}
    for r in bins:
        g = tuple(r[c] for c in by)
        groups.setdefault(g, {})[r["bin"]] = (r["pos"], r["n"] - r["pos"])
    out = []
    for g, hist in groups.items():
        P = sum(p for p, _ in hist.values())
        N = sum(n for _, n in hist.values())
        best = None
        for i in range(1, steps):
            tp = sum(p for b, (p, _) in hist.items() if b >= i)
            fp = sum(n for b, (_, n) in hist.items() if b >= i)
            fn, tn = P - tp, N - fp
            f1_pos = 0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)
            f1_neg = 0.0 if 2 * tn + fn + fp == 0 else 2 * tn / (2 * tn + fn + fp)
            macro = (f1_pos + f1_neg) / 2
            if best is None or macro > best[1]:
                best = (i / steps, macro)
        out.append((g, best[0], best[1]))
    return out


def equal_width_bins(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin index 0..bins-1 of equal width over [lo, hi]; the maximum goes to the last bin."""
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.floor((x - F.lit(lo)) / F.lit(width))
    return F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")


def residual_summary(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Rows, largest positive and negative residual, population std of residuals."""
    r = col(label) - col(pred)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.max(r).alias("largest_positive"),
                  F.min(r).alias("largest_negative"), F.stddev_pop(r).alias("residual_std"))
