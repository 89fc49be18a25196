"""Engineered features as native column expressions.

Generic helpers (ratios, clipped differences, flags, code prefixes, right-closed
buckets) plus the loan presets built from them.  A null operand or a zero
denominator gives null, which later imputation fills from training medians.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakless.functions.clean import clip, decode, normalize_yes_no, safe_ratio


def flag(pred: Column) -> Column:
    """1 when the predicate holds, else 0 (null counts as 0)."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def log1p_clipped(c: Column) -> Column:
    """ln(1 + max(x, 0)), null for null."""
    return F.log1p(clip(c.cast("double"), lo=0.0))


def code_prefix(c: Column, divisor: int, unknown: str = "UNK") -> Column:
    """Decimal text of floor(x / divisor); ``unknown`` for null or a zero prefix."""
    prefix = F.floor(c.cast("double") / F.lit(float(divisor))).cast("long")
    return F.when(c.isNull() | (prefix == 0), F.lit(unknown)).otherwise(prefix.cast("string"))


def right_closed_bucket(c: Column, edges: list[float], floor_edge: float) -> Column:
    """Bucket index for right-closed bins ``(floor_edge, e0], (e0, e1], …, (e_last, inf)``.

    Null or values at or below ``floor_edge`` go to bucket 0.
    """
    out = F.when(c.isNull() | (c <= F.lit(floor_edge)), F.lit(0))
    for i, e in enumerate(edges):
        out = out.when(c <= F.lit(e), F.lit(i))
    return out.otherwise(F.lit(len(edges))).cast("int")


# Dollar edges of the approved-amount size buckets.
SIZE_EDGES = [50_000.0, 150_000.0, 350_000.0, 1_000_000.0]

LOAN_ENGINEERED = ["sba_guarantee_ratio", "bank_exposure_amt", "disb_to_appv_ratio", "appv_per_employee",
                   "total_jobs", "appv_per_job", "log_gross_appv", "log_disbursement", "has_outstanding_balance",
                   "same_state_lender", "naics_sector", "is_franchise", "creates_jobs", "is_large_employer",
                   "appv_size_bucket"]


def loan_engineered(df: DataFrame) -> DataFrame:
    """Add the fifteen stateless loan features (computed from the raw columns)."""
    c = F.col
    total_jobs = (F.coalesce(c("CreateJob"), F.lit(0)) + F.coalesce(c("RetainedJob"), F.lit(0))).cast("double")
    exprs = {
        "sba_guarantee_ratio": clip(safe_ratio(c("SBA_Appv"), c("GrAppv") + 1), 0.0, 1.0),
        "bank_exposure_amt": clip((c("GrAppv") - c("SBA_Appv")).cast("double"), lo=0.0),
        "disb_to_appv_ratio": safe_ratio(c("DisbursementGross"), c("GrAppv") + 1),
        "appv_per_employee": safe_ratio(c("GrAppv"), c("NoEmp") + 1),
        "total_jobs": total_jobs,
        "appv_per_job": safe_ratio(c("GrAppv"), total_jobs + 1),
        "log_gross_appv": log1p_clipped(c("GrAppv")),
        "log_disbursement": log1p_clipped(c("DisbursementGross")),
        "has_outstanding_balance": flag(c("BalanceGross") > 0),
        "same_state_lender": flag(F.upper(c("State")) == F.upper(c("BankState"))),
        "naics_sector": code_prefix(c("NAICS"), 10_000),
        "is_franchise": flag(c("FranchiseCode") > 1),
        "creates_jobs": flag(c("CreateJob") > 0),
        "is_large_employer": flag(c("NoEmp") >= 50),
        "appv_size_bucket": right_closed_bucket(c("GrAppv"), SIZE_EDGES, -1.0),
    }
    return df.select("*", *[e.alias(n) for n, e in exprs.items()])


def loan_cleanup(df: DataFrame) -> DataFrame:
    """Normalise the loan flags and codes into fixed text levels."""
    return (df.withColumn("RevLineCr", normalize_yes_no(F.col("RevLineCr")))
            .withColumn("LowDoc", normalize_yes_no(F.col("LowDoc")))
            .withColumn("NewExist", decode(F.col("NewExist"), {1: "EXISTING", 2: "NEW"}, "UNK"))
            .withColumn("UrbanRural", decode(F.col("UrbanRural"), {1: "URBAN", 2: "RURAL"}, "UNDEF", null_as=0)))
