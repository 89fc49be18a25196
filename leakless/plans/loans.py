"""Loan default workflow: logistic default prediction and batch scoring.

Training: ingest labelled loans (quarantining rows without a valid label),
check data quality, split 70/15/15 stratified, clean flags, engineer fifteen
features, infer column roles, learn imputation, scaling, one-hot levels and
smoothed target encodings from training rows, tune two logistic families (60
penalised fits and 55 elastic-net fits on standardised features), choose the
model and its macro-F1 threshold on validation rows, evaluate once on test and
save a bundle.  Scoring: load the bundle and score new applications, fitting
nothing.
"""

from __future__ import annotations

from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakless.functions.clean import finite_or_zero
from leakless.functions.features import LOAN_ENGINEERED, loan_cleanup, loan_engineered
from leakless.operators import encode, logistic, metrics, split
from leakless.operators.quantiles import exact_medians
from leakless.plans.cars import coefficient_table
from leakless.plans.census import matrix_check
from leakless.session import checkpoint_root, scratch_path, shared, table_path
from leakless.sources.bundle import load_bundle, save_bundle
from leakless.sources.tables import checkpointed, read_table, read_zipped_csv, settled, write_json_document, write_table

ID = "index"
LABEL = "MIS_Status"
RAW = ["City", "State", "Zip", "Bank", "BankState", "NAICS", "NoEmp", "NewExist", "CreateJob", "RetainedJob",
       "FranchiseCode", "UrbanRural", "RevLineCr", "LowDoc", "DisbursementGross", "BalanceGross", "GrAppv",
       "SBA_Appv"]
SCHEMA = T.StructType([
    T.StructField("index", T.LongType()), T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()), T.StructField("Zip", T.LongType()),
    T.StructField("Bank", T.StringType()), T.StructField("BankState", T.StringType()),
    T.StructField("NAICS", T.LongType()), T.StructField("NoEmp", T.LongType()),
    T.StructField("NewExist", T.DoubleType()), T.StructField("CreateJob", T.LongType()),
    T.StructField("RetainedJob", T.LongType()), T.StructField("FranchiseCode", T.LongType()),
    T.StructField("UrbanRural", T.LongType()), T.StructField("RevLineCr", T.StringType()),
    T.StructField("LowDoc", T.StringType()), T.StructField("DisbursementGross", T.DoubleType()),
    T.StructField("BalanceGross", T.DoubleType()), T.StructField("GrAppv", T.DoubleType()),
    T.StructField("SBA_Appv", T.DoubleType()), T.StructField("MIS_Status", T.IntegerType())])
CANDIDATES = RAW + LOAN_ENGINEERED
MAX_LEVELS = 15
SMOOTHING = 50.0
MISSING = "MISSING"
SEED = 42
RULES = ["disbursement_le_0", "grappv_le_0", "sba_gt_gross_approved", "newexist_invalid_0", "naics_zero_or_missing"]
C_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
PENALTIES = [("l2", None), ("l1", None), ("elasticnet", 0.2), ("elasticnet", 0.5), ("elasticnet", 0.8)]
GLM_ALPHAS = [0.0, 0.25, 0.5, 0.75, 1.0]
GLM_LAMBDAS = [10 ** (-6 + 0.5 * i) for i in range(11)]
FAMILIES = ["logistic", "glm"]


# ---------------------------------------------------------------- ingest and quality

def conform(df: DataFrame, with_label: bool) -> DataFrame:
    """Project onto the declared schema; a column absent from the input becomes all null."""
    fields = [f for f in SCHEMA.fields if with_label or f.name != LABEL]
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in fields])


def rule_counts() -> list[Column]:
    """The five validity rules as counting aggregates (a null comparison never counts)."""
    c = F.col
    return [F.count_if(c("DisbursementGross") <= 0).alias("disbursement_le_0"),
            F.count_if(c("GrAppv") <= 0).alias("grappv_le_0"),
            F.count_if(c("SBA_Appv") > c("GrAppv")).alias("sba_gt_gross_approved"),
            F.count_if(c("NewExist") == 0).alias("newexist_invalid_0"),
            F.count_if(c("NAICS") <= 0).alias("naics_zero_or_missing")]


def import_text(spark: SparkSession, source: str, folder: str) -> None:
    """Write the plain and zipped comma files of loan records below ``source`` as tables of ``folder``.

    Files with ``holdout`` in their names are left out of the labelled records.
    """
    write_table(read_zipped_csv(spark, source, SCHEMA), table_path(folder, "loan_applications"), mode="error")


def ingest_text_files(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Labelled loans straight from a folder of plain and zipped comma files; holdout files beside them are not read.

    Records without a valid label go to ``<out_dir>/quarantine``; the others are written to ``<out_dir>/accepted`` and returned.
    """
    out_dir = out_dir or scratch_path(spark, "loan-text-files")
    accepted, quarantine = ingest(read_zipped_csv(spark, source, SCHEMA))
    write_table(quarantine, f"{out_dir}/quarantine")
    return spark.read.parquet(write_table(accepted, f"{out_dir}/accepted"))


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled loan records with their declared schema (holdout files are never training input)."""
    return conform(read_table(spark, folder, "loan_applications"), with_label=True)


def read_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_holdout")


def read_both(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled loan and every application to score, without labels."""
    return conform(read_table(spark, folder, "loan_applications"), with_label=False).union(conform(read_holdout(spark, folder), with_label=False))


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantine)``: rows with MIS_Status 0 or 1, and the rest."""
    ok = F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False))
    return raw.filter(ok), raw.filter(~ok)


def prepare(df: DataFrame) -> DataFrame:
    """Engineering (from raw values) then cleanup of the flag and code columns."""
    return loan_cleanup(loan_engineered(df))


class LoanModel:
    """Train-fitted preprocessing: roles, medians, scaling, one-hot levels and target lookups."""

    def __init__(self, roles: list[tuple], medians: dict, means: dict, stds: dict, scales: dict, levels: dict,
                 lookups: dict[str, DataFrame], fallback: float):
        self.roles = roles  # (feature, position, role, n_levels)
        self.medians, self.means, self.stds, self.scales = medians, means, stds, scales
        self.levels, self.lookups, self.fallback = levels, lookups, fallback

    def by_role(self, role: str) -> list[str]:
        return [f for f, _, r, _ in sorted(self.roles, key=lambda x: x[1]) if r == role]

    @cached_property
    def feature_names(self) -> list[str]:
        names = list(self.by_role("numeric"))
        for c in self.by_role("onehot"):
            names += [f"{c}__{lv}" for lv in self.levels[c]]
        names += [f"{c}__te" for c in self.by_role("target")]
        return names

    def matrix(self, prepared: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``features`` (frozen order); nothing is fitted here."""
        df = prepared
        for c in self.by_role("target"):
            level = encode.fill_text(F.col(c), MISSING)
            df = encode.apply_lookup(df, level, self.lookups[c], "encoded", f"{c}__te", self.fallback)
        cols = [finite_or_zero(encode.standardize(F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])),
                                                  self.means[c], self.scales[c]))
                for c in self.by_role("numeric")]
        for c in self.by_role("onehot"):
            cols += encode.onehot_columns(encode.fill_text(F.col(c), MISSING), self.levels[c])
        cols += [finite_or_zero(F.col(f"{c}__te")) for c in self.by_role("target")]
        return df.select(*keep, F.array(*cols).alias("features"))

    def to_params(self) -> dict:
        return dict(roles=[list(r) for r in self.roles], medians=self.medians, means=self.means, stds=self.stds,
                    scales=self.scales, levels=self.levels, fallback=self.fallback)

    @classmethod
    def from_params(cls, p: dict, tables: dict) -> "LoanModel":
        roles = [tuple(r) for r in p["roles"]]
        lookups = {f: tables[f"te_{f}"] for f, _, r, _ in roles if r == "target"}
        return cls(roles, p["medians"], p["means"], p["stds"], p["scales"], p["levels"], lookups, p["fallback"])


def fit_preprocessing(train: DataFrame) -> LoanModel:
    """Fit roles, medians, mean/sample-std scaling, one-hot levels and smoothed target encodings."""
    roles = infer_roles(train)
    numeric = [f for f, _, r, _ in roles if r == "numeric"]
    onehot = [f for f, _, r, _ in roles if r == "onehot"]
    target = [f for f, _, r, _ in roles if r == "target"]
    medians, means, stds, scales = fit_scaling(train, numeric)
    filled_text = train.select(*[encode.fill_text(F.col(c), MISSING).alias(c) for c in onehot + target], LABEL)
    levels = encode.fit_levels(filled_text, onehot)
    g = float(train.agg(F.avg(F.col(LABEL).cast("double"))).collect()[0][0])
    lookups = {}
    for c in target:
        stats_c = encode.level_stats(filled_text, F.col(c), LABEL)
        # Stored once, as every later transform joins it; its size is then known, so that it is broadcast while small.
        path = write_table(encode.smoothed_lookup(stats_c, g, SMOOTHING), scratch_path(train.sparkSession, f"target-{c}"))
        lookups[c] = train.sparkSession.read.parquet(path)
    return LoanModel(roles, medians, means, stds, scales, levels, lookups, g)


def fit_scaling(train: DataFrame, numeric: list[str]) -> tuple[dict, dict, dict, dict]:
    """Median, then mean and sample std after filling, and the scale of each numeric column."""
    medians = exact_medians(train, numeric)
    medians = {c: (0.0 if v is None else float(v)) for c, v in medians.items()}
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in numeric}
    stats = encode.fit_mean_std(train, filled, ddof=1)
    means = {c: float(stats[c][0] or 0.0) for c in numeric}
    stds = {c: (None if stats[c][1] is None else float(stats[c][1])) for c in numeric}
    scales = {c: (1.0 if stds[c] is None or stds[c] <= 1e-12 else stds[c]) for c in numeric}
    return medians, means, stds, scales


def infer_roles(train: DataFrame, max_levels: int = MAX_LEVELS) -> list[tuple]:
    """(feature, position, role, n_levels): numeric types are numeric; text is one-hot or target-encoded."""
    text = [c for c in CANDIDATES if not isinstance(train.schema[c].dataType, T.NumericType)]
    counts = {}
    if text:
        row = train.agg(*[F.count_distinct(F.col(c)).alias(c) for c in text]).collect()[0]
        counts = {c: row[c] for c in text}
    out = []
    for pos, c in enumerate(CANDIDATES):
        if c in counts:
            out.append((c, pos, "onehot" if counts[c] <= max_levels else "target", int(counts[c])))
        else:
            out.append((c, pos, "numeric", None))
    return out


class LoanWorkflow:
    """Shared state of one loan training job."""

    tables = ("loan_applications",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def raw(self) -> DataFrame:
        return read_labelled(self.spark, self.folder)

    @cached_property
    def accepted(self) -> DataFrame:
        return ingest(self.raw)[0]

    @cached_property
    def quarantine(self) -> DataFrame:
        return ingest(self.raw)[1]

    @cached_property
    def assigned(self) -> DataFrame:
        """Accepted rows with their split."""
        return split.stratified_split3(self.accepted, LABEL, ID, 0.30, 0.5, SEED)

    @cached_property
    def split_assignment(self) -> DataFrame:
        return self.assigned.select(ID, LABEL, "split")

    @cached_property
    def prepared(self) -> DataFrame:
        """Accepted rows with split, engineered and cleaned, checkpointed: every fit reads it."""
        checkpoint_root(self.spark)
        return settled(prepare(self.assigned), ID)

    @cached_property
    def train(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "train")

    @cached_property
    def roles(self) -> list[tuple]:
        """The role of each candidate column. Counting levels needs no stored rows and no other fit."""
        return infer_roles(prepare(self.assigned).filter(F.col("split") == "train"))

    @cached_property
    def model(self) -> LoanModel:
        return fit_preprocessing(self.train)

    @cached_property
    def matrix(self) -> DataFrame:
        """Every labelled row's model matrix, checkpointed once for the many fits that read it."""
        checkpoint_root(self.spark)
        return checkpointed(self.model.matrix(self.prepared, [ID, "split", LABEL]))

    @cached_property
    def scoring_matrix(self) -> DataFrame:
        """``index, features`` of every application to score; nothing is fitted on them."""
        return self.model.matrix(prepare(conform(read_holdout(self.spark, self.folder), with_label=False)), [ID])

    @cached_property
    def n_train(self) -> int:
        return self.matrix.filter(F.col("split") == "train").count()

    @cached_property
    def glm_scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Train mean and population std of every matrix column (std 0 -> 1)."""
        d = len(self.model.feature_names)
        tr = self.matrix.filter(F.col("split") == "train")
        stats = encode.element_stats(tr, "features")
        mean = np.array([stats[i][0] or 0.0 for i in range(d)])
        std = np.array([stats[i][1] or 0.0 for i in range(d)])
        return mean, np.where(std > 0, std, 1.0)

    @cached_property
    def logistic_specs(self) -> list[dict]:
        specs = []
        for c in C_GRID:
            for weight in ("none", "balanced"):
                for penalty, ratio in PENALTIES:
                    enet = {"l2": 0.0, "l1": 1.0}.get(penalty, ratio)
                    specs.append(dict(C=c, class_weight=weight, penalty=penalty, l1_ratio=ratio,
                                      reg=1.0 / (c * self.n_train), enet=enet, weighted=weight == "balanced"))
        return specs

    @cached_property
    def glm_specs(self) -> list[dict]:
        return [dict(alpha=a, lam=lam, reg=lam, enet=a) for a in GLM_ALPHAS for lam in GLM_LAMBDAS]

    @cached_property
    def train_matrix(self) -> DataFrame:
        return self.matrix.filter(F.col("split") == "train").select("features", LABEL)

    @cached_property
    def all_fits(self) -> list:
        """All 115 candidates (60 penalised, then 55 elastic-net on standardised columns) in one batched solve."""
        counts = split.class_counts(self.train_matrix, LABEL)
        n = sum(counts.values())
        balanced = (n / (2.0 * counts.get(0, 1)), n / (2.0 * counts.get(1, 1)))
        cands = [logistic.Candidate(s["reg"], s["enet"], balanced if s["weighted"] else (1.0, 1.0))
                 for s in self.logistic_specs]
        cands += [logistic.Candidate(s["reg"], s["enet"], standardized=True) for s in self.glm_specs]
        mean, std = self.glm_scaling
        return logistic.fit_grid(self.train_matrix, "features", LABEL, cands, mean=mean, scale=std)

    @cached_property
    def logistic_fits(self) -> list:
        """The 60 penalised fits: C x class weight x penalty."""
        return self.all_fits[:len(self.logistic_specs)]

    @cached_property
    def glm_fits(self) -> list:
        """The 55 elastic-net fits on columns standardised by train mean and population std."""
        return self.all_fits[len(self.logistic_specs):]

    def family_fits(self, family: str) -> list:
        return self.logistic_fits if family == "logistic" else self.glm_fits

    @cached_property
    def grid_results(self) -> dict:
        """For each family the validation metrics of its candidates, and the place of the best by average precision."""
        val = self.matrix.filter(F.col("split") == "validation")
        rows = {r["candidate"]: r for r in metrics.grid_metrics(val, "features", LABEL, self.all_fits).collect()}
        out, first = {}, 0
        for fam in FAMILIES:
            own = [rows[first + i] for i in range(len(self.family_fits(fam)))]
            first += len(own)
            out[fam] = (own, max(range(len(own)), key=lambda i: (own[i]["average_precision"] or 0.0, -i)))
        return out

    @cached_property
    def selected_family(self) -> str:
        lg = self.grid_results["logistic"]
        gl = self.grid_results["glm"]
        ap_l = lg[0][lg[1]]["average_precision"]
        ap_g = gl[0][gl[1]]["average_precision"]
        return "glm" if ap_g > ap_l else "logistic"

    def best_fit(self, family: str) -> tuple[np.ndarray, float]:
        rows, best = self.grid_results[family]
        return self.family_fits(family)[best]

    @cached_property
    def thresholds(self) -> dict:
        out = {}
        for fam in FAMILIES:
            w, b = self.best_fit(fam)
            val = self.matrix.filter(F.col("split") == "validation").select(
                LABEL, logistic.probability(F.col("features"), w, b).alias("p"))
            (_, t, f1), = metrics.best_threshold(val, LABEL, "p")
            out[fam] = (t, f1)
        return out

    def probabilities(self, family: str, splits: list[str]) -> DataFrame:
        w, b = self.best_fit(family)
        return self.matrix.filter(F.col("split").isin(*splits)).select(
            ID, "split", LABEL, logistic.probability(F.col("features"), w, b).alias("probability"))

    def evaluation(self) -> DataFrame:
        fam = self.selected_family
        t = self.thresholds[fam][0]
        probs = self.probabilities(fam, ["train", "validation", "test"]).withColumn(
            "prediction", (F.col("probability") >= F.lit(t)).cast("int"))
        conf = metrics.confusion(probs, LABEL, "prediction", by=["split"])
        ranks = metrics.ranking_metrics(probs, LABEL, "probability", by=["split"])
        loss = metrics.log_loss(probs, LABEL, "probability", by=["split"])
        return conf.join(ranks, "split").join(loss, "split").select(
            "split", "rows", "auc", "average_precision", "log_loss", "tn", "fp", "fn", "tp")

    def bundle_params(self) -> dict:
        params = self.model.to_params()
        params.update(
            feature_order=self.model.feature_names, label=LABEL, seed=SEED,
            models={fam: dict(coefficients=[float(x) for x in self.best_fit(fam)[0]],
                              intercept=float(self.best_fit(fam)[1]), threshold=float(self.thresholds[fam][0]))
                    for fam in FAMILIES},
            selected=self.selected_family,
            tables=[f"te_{c}" for c in self.model.by_role("target")])
        return params

    def save(self, path: str) -> str:
        tables = {f"te_{c}": self.model.lookups[c] for c in self.model.by_role("target")}
        return save_bundle(self.spark, path, self.bundle_params(), tables)


# ---------------------------------------------------------------- scoring

MODEL_TYPES = {"logistic": "logistic", "glm": "glm"}
PREDICTION_COLUMNS = ["index", "label", "probability_0", "probability_1"]


class LoanScorer:
    """Scores applications from a saved bundle; fits nothing."""

    def __init__(self, params: dict, tables: dict):
        self.params = params
        self.model = LoanModel.from_params(params, tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LoanScorer":
        return cls(*load_bundle(spark, path))

    def score(self, df: DataFrame, model_type: str) -> DataFrame:
        """``index, label, probability_0, probability_1`` for every input row (repeats kept)."""
        if model_type not in MODEL_TYPES:
            raise ValueError(f"unknown model type {model_type!r}; expected one of {sorted(MODEL_TYPES)}")
        if LABEL in df.columns:
            raise ValueError(f"scoring input must not contain the label column {LABEL}")
        spec = self.params["models"][model_type]
        prepared = prepare(conform(df, with_label=False))
        mat = self.model.matrix(prepared, [ID])
        p = logistic.probability(F.col("features"), np.array(spec["coefficients"]), spec["intercept"])
        p = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
        out = mat.select(F.col(ID).cast("long").alias("index"), p.alias("probability_1"))
        return out.select("index", (F.col("probability_1") >= F.lit(spec["threshold"])).cast("int").alias("label"),
                          (1 - F.col("probability_1")).alias("probability_0"), "probability_1")


def validate_scores(pred: DataFrame, scored_input: DataFrame) -> DataFrame:
    """One row of output checks; columns, row counts, binary labels, probabilities summing to one."""
    columns_ok = pred.columns == PREDICTION_COLUMNS
    numeric = all(isinstance(pred.schema[c].dataType, T.NumericType) for c in ("probability_0", "probability_1")
                  if c in pred.columns)
    stats = pred.agg(F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.bool_and(F.col("label").isin(0, 1)), F.lit(True)).alias("labels_binary"),
                     F.coalesce(F.bool_and(F.col("probability_0").isNotNull() & F.col("probability_1").isNotNull()),
                                F.lit(True)).alias("non_null"),
                     F.coalesce(F.max(F.abs(F.col("probability_0") + F.col("probability_1") - 1)),
                                F.lit(0.0)).alias("max_sum_error")).collect()[0]
    n_in = scored_input.count()
    spark = pred.sparkSession
    rows_match = stats["rows"] == n_in
    probs_numeric = bool(numeric and stats["non_null"])
    unlabelled = LABEL not in scored_input.columns
    passed = bool(columns_ok and rows_match and stats["labels_binary"] and probs_numeric and unlabelled
                  and stats["max_sum_error"] < 1e-6)
    return spark.createDataFrame(
        [(columns_ok, rows_match, bool(stats["labels_binary"]), probs_numeric, float(stats["max_sum_error"]),
          unlabelled, passed)],
        "columns_ok boolean, rows_match boolean, labels_binary boolean, probs_numeric boolean, "
        "max_sum_error double, input_unlabelled boolean, passed boolean")


def compare_scores(a: DataFrame, b: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Pair two prediction tables on index (repeats collapse): label agreement and largest difference."""
    da = a.dropDuplicates(["index"]).select("index", F.col("label").alias("la"), F.col("probability_1").alias("pa"))
    db = b.dropDuplicates(["index"]).select("index", F.col("label").alias("lb"), F.col("probability_1").alias("pb"))
    j = da.join(db, "index")
    return j.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("la") == F.col("lb")).alias("label_matches"),
                 F.max(F.abs(F.col("pa") - F.col("pb"))).alias("max_abs_diff")).select(
        "rows", "label_matches",
        F.when(F.col("rows") > 0, F.col("label_matches") * 100.0 / F.col("rows")).alias("label_match_pct"),
        F.coalesce(F.col("max_abs_diff"), F.lit(0.0)).alias("max_abs_diff"),
        (F.coalesce(F.col("max_abs_diff"), F.lit(0.0)) < tol).alias("within_tol"))


# ---------------------------------------------------------------- queries

def loan_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Labelled loans with MIS_Status 0 or 1, declared schema, index kept as id.

    Rows without a valid label go to ``<out_dir>/quarantine``; the accepted
    table is written to ``<out_dir>/accepted`` and returned.
    """
    out_dir = out_dir or scratch_path(spark, "loan-ingest")
    wf = shared(spark, LoanWorkflow, folder)
    write_table(wf.quarantine, f"{out_dir}/quarantine")
    write_table(wf.accepted, f"{out_dir}/accepted")
    return spark.read.parquet(f"{out_dir}/accepted")


def loan_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of rows breaking each of the five validity rules (every row, repeats included)."""
    return read_labelled(spark, folder).agg(*rule_counts())


def loan_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and percentage per column (index excluded), only columns with nulls."""
    df = read_labelled(spark, folder)
    cols = [c for c in df.columns if c != ID]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "feature", "missing")
    return long.filter(F.col("missing") > 0).select(
        "feature", F.col("missing").cast("long"), (F.col("missing") * 100.0 / F.col("_rows")).alias("pct"))


def loan_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and percentage per MIS_Status value, null as its own class."""
    df = read_labelled(spark, folder)
    total = df.count()
    return df.groupBy(LABEL).count().select(
        F.col(LABEL), F.col("count").alias("n"), F.round(F.col("count") * 100.0 / F.lit(total), 3).alias("pct"))


def quality_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    row = df.agg(F.count(F.lit(1)).alias("n_rows"), *rule_counts()).collect()[0]
    labels = df.groupBy(LABEL).count().collect()
    target = {("null" if r[LABEL] is None else str(r[LABEL])): int(r["count"]) for r in labels}
    flags = {k: int(row[k]) for k in RULES}
    n_cols = len([c for c in df.columns if c != ID])
    return spark.createDataFrame([(int(row["n_rows"]), n_cols, target, flags)],
                                 "n_rows long, n_cols int, target_counts map<string,bigint>, "
                                 "invalid_flags map<string,bigint>")


def loan_quality_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Row and column counts, label counts and rule-violation counts; also written as JSON."""
    out_dir = out_dir or scratch_path(spark, "loan-quality")
    report = quality_report(spark, read_labelled(spark, folder))
    r = report.collect()[0]
    write_json_document(spark, dict(n_rows=r["n_rows"], n_cols=r["n_cols"], target_counts=dict(r["target_counts"]),
                                    invalid_flags=dict(r["invalid_flags"])), f"{out_dir}/quality_report_json")
    write_table(loan_missingness(spark, folder), f"{out_dir}/missingness")
    return report


def loan_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted loans split 70/15/15 stratified by outcome at both steps (seed 42)."""
    return shared(spark, LoanWorkflow, folder).split_assignment


def loan_split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and default rate per split."""
    sa = shared(spark, LoanWorkflow, folder).split_assignment
    return sa.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg(F.col(LABEL).cast("double")).alias("positive_share"))


def loan_categorical_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised RevLineCr, LowDoc, NewExist and UrbanRural for every loan, labelled or to be scored."""
    return loan_cleanup(read_both(spark, folder)).select(ID, "RevLineCr", "LowDoc", "NewExist", "UrbanRural")


def loan_engineered_features(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen stateless engineered features for every loan, labelled or to be scored."""
    return loan_engineered(read_both(spark, folder)).select(ID, *LOAN_ENGINEERED)


def loan_role_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling role of each candidate column from its type and train cardinality."""
    wf = shared(spark, LoanWorkflow, folder)
    return spark.createDataFrame(wf.roles, "feature string, position int, role string, n_levels long")


def loan_numeric_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Train median, then mean and sample std after filling, and the scale, per numeric column."""
    prepared = prepare(shared(spark, LoanWorkflow, folder).assigned)
    numeric = [c for c in CANDIDATES if isinstance(prepared.schema[c].dataType, T.NumericType)]
    train = settled(prepared.filter(F.col("split") == "train").select(ID, *numeric), ID)
    found = fit_scaling(train, numeric)
    rows = [(c, *(part[c] for part in found)) for c in numeric]
    df = spark.createDataFrame(rows, "feature string, median double, mean double, std double, scale double")
    return df


def loan_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed (m = 50) target encodings of the high-cardinality columns, fitted on train."""
    m = shared(spark, LoanWorkflow, folder).model
    parts = [m.lookups[c].select(F.lit(c).alias("feature"), "level", F.col("n").cast("long"), "level_mean",
                                 "encoded", "fallback") for c in m.by_role("target")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loan_onehot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Train levels of the one-hot columns with their generated column names and ordinals."""
    m = shared(spark, LoanWorkflow, folder).model
    rows = [(c, lv, f"{c}__{lv}", i) for c in m.by_role("onehot") for i, lv in enumerate(m.levels[c])]
    return spark.createDataFrame(rows, "feature string, level string, column_name string, ordinal int")


def loan_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """``index, features`` for every labelled row and every row to score, from train-fitted state in frozen column order."""
    wf = shared(spark, LoanWorkflow, folder)
    return wf.matrix.select(ID, "features").union(wf.scoring_matrix)


def loan_matrix_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, vector length and completeness for train, validation, test and the scoring input."""
    wf = shared(spark, LoanWorkflow, folder)
    scoring = wf.scoring_matrix.withColumn("split", F.lit("scoring"))
    both = wf.matrix.select("split", "features").unionByName(scoring.select("split", "features"))
    out = matrix_check(both, ["split"], F.col("split") == "train")
    if out.filter(~F.col("same_length") | F.col("any_missing")).count():
        raise ValueError("loan model matrix is inconsistent or incomplete")
    return out


def loan_logistic_grid(spark: SparkSession, folder: str) -> DataFrame:
    """60 penalised logistic fits scored by validation average precision and log loss."""
    return _grid_table(shared(spark, LoanWorkflow, folder), "logistic")


def _grid_table(wf: LoanWorkflow, family: str) -> DataFrame:
    rows, best = wf.grid_results[family]
    out = []
    if family == "logistic":
        for i, s in enumerate(wf.logistic_specs):
            out.append((i + 1, s["penalty"], s["C"], s["l1_ratio"], s["class_weight"],
                        rows[i]["average_precision"], rows[i]["log_loss"], i == best))
        schema = ("candidate_no int, penalty string, C double, l1_ratio double, class_weight string, "
                  "val_average_precision double, val_log_loss double, is_best boolean")
    else:
        for i, s in enumerate(wf.glm_specs):
            out.append((i + 1, s["alpha"], s["lam"], rows[i]["average_precision"], rows[i]["auc"],
                        rows[i]["log_loss"], i == best))
        schema = ("candidate_no int, alpha double, lambda double, val_average_precision double, val_auc double, "
                  "val_log_loss double, is_best boolean")
    return wf.spark.createDataFrame(out, schema)


def loan_glm_grid(spark: SparkSession, folder: str) -> DataFrame:
    """55 elastic-net logistic fits on standardised features, scored by validation average precision."""
    return _grid_table(shared(spark, LoanWorkflow, folder), "glm")


def loan_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Best candidate of each family and the selected family (higher average precision; logistic on ties)."""
    wf = shared(spark, LoanWorkflow, folder)
    rows = []
    for fam in FAMILIES:
        res, best = wf.grid_results[fam]
        rows.append((fam, best + 1, res[best]["average_precision"], fam == wf.selected_family))
    return spark.createDataFrame(rows, "family string, candidate_no int, val_average_precision double, "
                                       "selected boolean")


def loan_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The macro-F1-best threshold i/100 of each family's best model on validation rows."""
    wf = shared(spark, LoanWorkflow, folder)
    return spark.createDataFrame([(fam, *wf.thresholds[fam]) for fam in FAMILIES],
                                 "family string, threshold double, macro_f1 double")


def threshold_curve(scored: DataFrame, label: str, score: str, by: str, steps: int = 100) -> DataFrame:
    """Macro F1, precision and recall of each group at every threshold ``i / steps``, from one count of its score bins."""
    bins = scored.groupBy(by, metrics.threshold_bins(F.col(score), steps).alias("bin")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"), F.sum(1 - F.col(label).cast("long")).alias("neg"))
    at = scored.sparkSession.range(1, steps).withColumnRenamed("id", "i")
    over = lambda column, inside: F.sum(F.when(inside, F.col(column)).otherwise(0))
    above = F.col("bin") >= F.col("i")
    counts = bins.join(F.broadcast(at)).groupBy(by, "i").agg(over("pos", above).alias("tp"), over("neg", above).alias("fp"),
                                                           over("pos", ~above).alias("fn"), over("neg", ~above).alias("tn"))
    share = lambda part, whole: F.coalesce(F.expr(f"({part}) / nullif({whole}, 0)"), F.lit(0.0))
    return counts.select(by, (F.col("i") / steps).alias("threshold"),
                         ((share("2 * tp", "2 * tp + fp + fn") + share("2 * tn", "2 * tn + fp + fn")) / 2).alias("macro_f1"),
                         share("tp", "tp + fp").alias("precision"), share("tp", "tp + fn").alias("recall"))


def loan_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Macro F1, precision and recall of each family's best model on validation rows at 99 thresholds."""
    wf = shared(spark, LoanWorkflow, folder)
    scored = [wf.probabilities(fam, ["validation"]).select(F.lit(fam).alias("family"), LABEL, "probability") for fam in FAMILIES]
    return threshold_curve(reduce(DataFrame.unionByName, scored), LABEL, "probability", "family")


def loan_binary_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, average precision, log loss and confusion counts of the selected model per split."""
    return shared(spark, LoanWorkflow, folder).evaluation()


def loan_coefficient_table(spark: SparkSession, folder: str, top: int = 15) -> DataFrame:
    """15 largest and 15 smallest coefficients of the selected model with odds ratios and the zero count."""
    wf = shared(spark, LoanWorkflow, folder)
    w, _ = wf.best_fit(wf.selected_family)
    table = coefficient_table(spark, wf.model.feature_names, w, top)
    return table.select("feature", "side", "coefficient", F.exp("coefficient").alias("odds_ratio"), "abs_coef",
                        F.lit(int(np.sum(w == 0.0))).alias("n_zero"))


def loan_roc_auc_approx(spark: SparkSession, folder: str, bins: int = 100_000) -> DataFrame:
    """AUC of the selected model from scores binned to a fixed grid (pairs in one bin count half)."""
    wf = shared(spark, LoanWorkflow, folder)
    probs = wf.probabilities(wf.selected_family, ["validation", "test"])
    binned = probs.withColumn("binned", F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)) / bins)
    return metrics.ranking_metrics(binned, LABEL, "binned", by=["split"]).select(
        "split", F.col("auc").alias("auc_approx"))


def loan_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows equal to a train row (all columns but index), and held-out levels unseen in train."""
    wf = shared(spark, LoanWorkflow, folder)
    rows = wf.prepared
    held_splits = ["validation", "test"]
    compare = [c for c in rows.columns if c not in (ID, "split")]
    train_rows = rows.filter(F.col("split") == "train").select(*compare).distinct()
    held = rows.filter(F.col("split").isin(*held_splits))
    cond = [held[c].eqNullSafe(train_rows[c]) for c in compare]
    shared_counts = held.join(train_rows, cond, "left_semi").groupBy("split").count()
    grid = spark.createDataFrame([(s,) for s in held_splits], "split string")
    shared_rows = grid.join(shared_counts, "split", "left").select(
        F.lit("shared_rows").alias("check"), "split", F.lit(None).cast("string").alias("feature"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"))
    cols = [c for role in ("onehot", "target") for c, _, own, _ in wf.roles if own == role]
    stacked = rows.select(ID, "split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), encode.fill_text(F.col(c), MISSING).alias("level")) for c in cols]))
        .alias("kv")).select(ID, "split", "kv.feature", "kv.level")
    seen = stacked.filter(F.col("split") == "train").select("feature", "level").distinct()
    unseen = stacked.filter(F.col("split").isin(*held_splits)).join(seen, ["feature", "level"], "left_anti")
    per = unseen.groupBy("split", "feature").count()
    fgrid = spark.createDataFrame([(s, c) for s in held_splits for c in cols], "split string, feature string")
    unseen_level = fgrid.join(per, ["split", "feature"], "left").select(
        F.lit("unseen_level").alias("check"), "split", "feature",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"))
    fallback = unseen.groupBy("split").agg(F.count_distinct(ID).alias("count"))
    fallback_rows = grid.join(fallback, "split", "left").select(
        F.lit("fallback_rows").alias("check"), "split", F.lit(None).cast("string").alias("feature"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"))
    return shared_rows.unionByName(unseen_level).unionByName(fallback_rows)


def loan_sample(spark: SparkSession, folder: str, n: int = 40_000) -> DataFrame:
    """Exactly min(n, rows) loan records, the first in (md5('42:' || index), index) order."""
    return split.sample_n(read_labelled(spark, folder), ID, n, SEED)


# ---------------------------------------------------------------- jobs

def train_and_save(spark: SparkSession, folder: str, bundle_dir: str) -> LoanWorkflow:
    wf = shared(spark, LoanWorkflow, folder)
    wf.save(bundle_dir)
    return wf


def loan_default_training_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End to end training: quality, split, features, two tuned families, threshold, test, bundle and reports."""
    out_dir = out_dir or scratch_path(spark, "loan-default-training")
    wf = shared(spark, LoanWorkflow, folder)
    write_table(wf.quarantine, f"{out_dir}/quarantine")
    write_table(wf.accepted, f"{out_dir}/accepted")
    report = quality_report(spark, wf.raw)
    r = report.collect()[0]
    write_json_document(spark, dict(n_rows=r["n_rows"], n_cols=r["n_cols"], target_counts=dict(r["target_counts"]),
                                    invalid_flags=dict(r["invalid_flags"])), f"{out_dir}/quality_report_json")
    write_table(loan_missingness(spark, folder), f"{out_dir}/missingness")
    write_table(wf.split_assignment, f"{out_dir}/split")
    write_table(_grid_table(wf, "logistic"), f"{out_dir}/logistic_grid")
    write_table(_grid_table(wf, "glm"), f"{out_dir}/glm_grid")
    evaluation = wf.evaluation()
    write_table(evaluation, f"{out_dir}/evaluation")
    write_table(loan_coefficient_table(spark, folder), f"{out_dir}/coefficients")
    wf.save(f"{out_dir}/bundle")
    return spark.read.parquet(f"{out_dir}/evaluation")


def loan_batch_scoring_job(spark: SparkSession, folder: str, model_type: str = "logistic",
                           bundle_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score loan_holdout with a saved bundle (trained here first when no bundle is given)."""
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}")
    out_dir = out_dir or scratch_path(spark, "loan-batch-scoring")
    if bundle_dir is None:
        bundle_dir = f"{out_dir}/bundle"
        train_and_save(spark, folder, bundle_dir)
    scorer = LoanScorer.load(spark, bundle_dir)
    holdout = read_holdout(spark, folder)
    pred = scorer.score(holdout, model_type)
    write_table(pred, f"{out_dir}/predictions")
    pred = spark.read.parquet(f"{out_dir}/predictions")
    check = validate_scores(pred, holdout).collect()[0]
    if not check["passed"]:
        raise ValueError(f"scoring output failed validation: {check.asDict()}")
    return pred


def loan_scoring_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of a predictions table against its input; fails when any check fails."""
    out_dir = scratch_path(spark, "loan-scoring-validation")
    pred = loan_batch_scoring_job(spark, folder, "logistic", out_dir=out_dir)
    out = validate_scores(pred, read_holdout(spark, folder))
    if not out.collect()[0]["passed"]:
        raise ValueError("loan predictions failed validation")
    return out


def loan_score_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Row-by-row comparison of the two model families' scores of loan_holdout."""
    out_dir = scratch_path(spark, "loan-score-comparison")
    bundle = f"{out_dir}/bundle"
    train_and_save(spark, folder, bundle)
    scorer = LoanScorer.load(spark, bundle)
    holdout = read_holdout(spark, folder)
    return compare_scores(scorer.score(holdout, "logistic"), scorer.score(holdout, "glm"))


def loan_bundle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Scores before saving against scores after reloading the bundle in a new session."""
    out_dir = scratch_path(spark, "loan-bundle-round-trip")
    wf = shared(spark, LoanWorkflow, folder)
    holdout = read_holdout(spark, folder)
    before = LoanScorer(wf.bundle_params(), {f"te_{c}": wf.model.lookups[c] for c in wf.model.by_role("target")})
    for fam in FAMILIES:
        write_table(before.score(holdout, fam), f"{out_dir}/before_{fam}")
    wf.save(f"{out_dir}/bundle")
    fresh = spark.newSession()
    after = LoanScorer.load(fresh, f"{out_dir}/bundle")
    parts = []
    for fam in FAMILIES:
        a = spark.read.parquet(f"{out_dir}/before_{fam}")
        b = after.score(read_holdout(fresh, folder), fam)
        write_table(b, f"{out_dir}/after_{fam}")
        b = spark.read.parquet(f"{out_dir}/after_{fam}")
        ka = a.groupBy("index", "label", "probability_1").count()
        kb = b.groupBy("index", F.col("label").alias("label_b"), F.col("probability_1").alias("p_b")).count() \
            .withColumnRenamed("count", "count_b")
        j = ka.join(kb, "index", "full_outer")
        parts.append(j.agg(
            F.lit(fam).alias("model_type"), F.sum(F.coalesce(F.col("count"), F.lit(0))).cast("long").alias("rows"),
            F.coalesce(F.max(F.abs(F.col("probability_1") - F.col("p_b"))), F.lit(0.0)).alias("max_abs_diff"),
            F.count_if(~F.col("label").eqNullSafe(F.col("label_b")) | ~F.col("count").eqNullSafe(F.col("count_b")))
            .cast("long").alias("label_mismatches")))
    return parts[0].unionByName(parts[1])
