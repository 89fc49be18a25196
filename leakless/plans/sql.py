"""Expected-result SQL (DuckDB dialect) for the steps whose result SQL can state exactly.

Each constant computes one step over the raw tables, registered as views under
their own names (``census_rows``, ``car_listings``, ``loan_applications``).
Tests run the Spark step and the SQL side by side on small tables and compare.
Split quotas use integer arithmetic (``ceil(0.25 n)`` is ``(n + 3) // 4``), so
the two engines agree exactly.
"""

from __future__ import annotations


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _number(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST({s} AS DOUBLE) END"


_CENSUS_NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
_CENSUS_TEXT = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
                "native_country"]
_CENSUS_FIELDS = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
                  "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country",
                  "income"]


def _census_select() -> str:
    income = _strip("replace(income, '.', '')")
    cols = []
    for f in _CENSUS_FIELDS:
        if f in _CENSUS_NUMERIC:
            cols.append(f"{_number(f)} AS {f}")
        elif f == "income":
            cols.append(f"{income} AS income")
        else:
            cols.append(f"{_strip(f)} AS {f}")
    label = f"CAST(coalesce({income} = '>50K', false) AS INTEGER) AS label"
    return ("SELECT row_id, source_file, " + ", ".join(cols) + ", " + label +
            f" FROM census_rows WHERE NOT coalesce(starts_with({_strip('age')}, '|'), false)")


# Cleaned census records: stripped text, parsed numbers, 0/1 label; metadata lines left out.
CENSUS_RECORDS_SQL = _census_select()

_DEV = f"(SELECT * FROM ({CENSUS_RECORDS_SQL}) WHERE source_file = 'adult.data')"

# Rows and share per income class on development rows.
CENSUS_CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT label, count(*) AS n FROM {_DEV} GROUP BY label)
SELECT label, n, round(100.0 * n / sum(n) OVER (), 2) AS pct,
       min(n) OVER () / sum(n) OVER () AS minority_share,
       max(n) OVER () / sum(n) OVER () AS majority_accuracy
FROM c
"""

# Null-or-'?' count per field on development rows.
CENSUS_MISSING_MARKERS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST(count_if({f} IS NULL"
    + ("" if f in _CENSUS_NUMERIC else f" OR {f} = '?'") + f") AS BIGINT) AS missing FROM {_DEV}"
    for f in _CENSUS_FIELDS)

# Distinct levels ('?' counted) and null-or-'?' count per text column on development rows.
CENSUS_LEVEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST(count(DISTINCT {f}) AS BIGINT) AS n_unique, "
    f"CAST(count_if({f} IS NULL OR {f} = '?') AS BIGINT) AS n_missing FROM {_DEV}"
    for f in _CENSUS_TEXT + ["income"])

# Count, mean, sample std, min, interpolated quartiles and max per numeric column, development rows.
CENSUS_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count({f}) AS count, avg({f}) AS mean, stddev_samp({f}) AS std, min({f}) AS min, "
    f"quantile_cont({f}, 0.25) AS q25, quantile_cont({f}, 0.5) AS q50, quantile_cont({f}, 0.75) AS q75, "
    f"max({f}) AS max FROM {_DEV}" for f in _CENSUS_NUMERIC)

# Per-field quality table on development rows.
CENSUS_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    [f"SELECT '{f}' AS feature, 'numeric' AS dtype, CAST(count(DISTINCT {f}) AS BIGINT) AS n_unique, "
     f"CAST(count_if({f} IS NULL) AS BIGINT) AS missing_markers, min({f}) AS min, max({f}) AS max FROM {_DEV}"
     for f in _CENSUS_NUMERIC]
    + [f"SELECT '{f}' AS feature, 'categorical' AS dtype, CAST(count(DISTINCT {f}) AS BIGINT) AS n_unique, "
       f"CAST(count_if({f} IS NULL OR {f} = '?') AS BIGINT) AS missing_markers, CAST(NULL AS DOUBLE) AS min, "
       f"CAST(NULL AS DOUBLE) AS max FROM {_DEV}" for f in _CENSUS_TEXT + ["income"]])

# Stratified 75/25 split of development rows: largest-remainder quotas, md5 order within each class.
CENSUS_STRATIFIED_SPLIT_SQL = f"""
WITH dev AS (SELECT row_id, label FROM {_DEV}),
tot AS (SELECT count(*) AS n, (count(*) + 3) // 4 AS v FROM dev),
cls AS (SELECT label, count(*) AS nc FROM dev GROUP BY label),
q AS (SELECT label, (v * nc) // n AS base, (v * nc) % n AS rem FROM cls, tot),
left_over AS (SELECT (SELECT v FROM tot) - sum(base) AS k FROM q),
q2 AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= (SELECT k FROM left_over)
                                 THEN 1 ELSE 0 END AS quota FROM q),
ranked AS (SELECT row_id, label, row_number() OVER (PARTITION BY label
             ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) - 1 AS pos FROM dev)
SELECT row_id, label, CASE WHEN pos < quota THEN 'validation' ELSE 'train' END AS split
FROM ranked JOIN q2 USING (label)
"""

_CENSUS_LABELLED = f"""(
SELECT r.*, s.split FROM ({CENSUS_RECORDS_SQL}) r JOIN ({CENSUS_STRATIFIED_SPLIT_SQL}) s USING (row_id)
UNION ALL BY NAME
SELECT r.*, 'test' AS split FROM ({CENSUS_RECORDS_SQL}) r WHERE source_file = 'adult.test')"""

# Rows and positive share per split (train, validation, test file).
CENSUS_SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS rows, avg(label) AS positive_share FROM {_CENSUS_LABELLED} GROUP BY split
"""


def _mode_sql(f: str, train: str) -> str:
    return (f"coalesce((SELECT {f} FROM {train} WHERE {f} IS NOT NULL AND {f} <> '?' GROUP BY {f} "
            f"ORDER BY count(*) DESC, {f} LIMIT 1), 'Unknown')")


_CENSUS_TRAIN = f"(SELECT * FROM {_CENSUS_LABELLED} WHERE split = 'train')"

# Train medians of numeric fields and train modes of categorical fields.
CENSUS_IMPUTATION_VALUES_SQL = " UNION ALL ".join(
    [f"SELECT '{f}' AS feature, 'median' AS kind, (SELECT median({f}) FROM {_CENSUS_TRAIN}) AS value_num, "
     f"CAST(NULL AS VARCHAR) AS value_text" for f in _CENSUS_NUMERIC]
    + [f"SELECT '{f}' AS feature, 'mode' AS kind, CAST(NULL AS DOUBLE) AS value_num, "
       f"{_mode_sql(f, _CENSUS_TRAIN)} AS value_text" for f in _CENSUS_TEXT])

# Mean train label per native country after mode imputation, with the train mean as fallback.
CENSUS_COUNTRY_TARGET_ENCODING_SQL = f"""
WITH t AS (SELECT CASE WHEN native_country IS NULL OR native_country = '?'
                       THEN {_mode_sql('native_country', _CENSUS_TRAIN)} ELSE native_country END AS native_country,
                  label FROM {_CENSUS_TRAIN})
SELECT native_country, count(*) AS n, avg(label) AS target_mean, (SELECT avg(label) FROM t) AS fallback
FROM t GROUP BY native_country
"""

# ---------------------------------------------------------------- cars

_CAR_COLS = ["mark", "model", "generation_name", "year", "mileage", "vol_engine", "fuel", "city", "province", "price"]

# Listings with id-only duplicates collapsed: smallest id per group and the group size.
CAR_LISTING_INGEST_SQL = (
    f"SELECT min(listing_id) AS listing_id, {', '.join(_CAR_COLS)}, count(*) AS copies "
    f"FROM car_listings GROUP BY {', '.join(_CAR_COLS)}")

_CARS = f"({CAR_LISTING_INGEST_SQL})"

# Distinct non-null values and nulls per categorical column of the deduplicated listings.
CAR_LEVEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST(count(DISTINCT {f}) AS BIGINT) AS n_unique, "
    f"CAST(count_if({f} IS NULL) AS BIGINT) AS n_missing FROM {_CARS}"
    for f in ["mark", "model", "generation_name", "fuel", "city", "province"])

# Profile of year, mileage, vol_engine and price with bias-corrected skewness.
CAR_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count({f}) AS count, avg({f}) AS mean, stddev_samp({f}) AS std, "
    f"CAST(min({f}) AS DOUBLE) AS min, quantile_cont({f}, 0.25) AS q25, quantile_cont({f}, 0.5) AS q50, "
    f"quantile_cont({f}, 0.75) AS q75, CAST(max({f}) AS DOUBLE) AS max, skewness({f}) AS skew FROM {_CARS}"
    for f in ["year", "mileage", "vol_engine", "price"])

# 20% test, then 20% of the rest validation, by md5 order of the listing id.
CAR_RANDOM_SPLIT_SQL = f"""
WITH r AS (SELECT listing_id, row_number() OVER (ORDER BY md5('42:' || CAST(listing_id AS VARCHAR)), listing_id) - 1
                  AS pos FROM {_CARS}),
t AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS n_test FROM r),
v AS (SELECT n, n_test, (n - n_test + 4) // 5 AS n_val FROM t)
SELECT listing_id, CASE WHEN pos < n_test THEN 'test' WHEN pos < n_test + n_val THEN 'validation'
                        ELSE 'train' END AS split FROM r, v
"""

_CARS_SPLIT = f"(SELECT c.*, s.split FROM {_CARS} c JOIN ({CAR_RANDOM_SPLIT_SQL}) s USING (listing_id))"
_CARS_TRAIN = f"(SELECT * FROM {_CARS_SPLIT} WHERE split = 'train')"

# Mean-train-price baseline scored per split.
CAR_MEAN_BASELINE_SQL = f"""
WITH g AS (SELECT avg(price) AS m FROM {_CARS_TRAIN})
SELECT split, count(*) AS rows, avg(abs(price - m)) AS mae, sqrt(avg((price - m) * (price - m))) AS rmse,
       CASE WHEN var_pop(price) > 0 THEN 1 - sum((price - m) * (price - m)) / (var_pop(price) * count(*)) END AS r2
FROM {_CARS_SPLIT}, g GROUP BY split
"""

# Train level counts and shares of model, generation_name and city.
CAR_FREQUENCY_ENCODING_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, coalesce({f}, '__MISSING__') AS level, count(*) AS n, "
    f"count(*) / (SELECT count(*) FROM {_CARS_TRAIN}) AS freq FROM {_CARS_TRAIN} GROUP BY 2"
    for f in ["model", "generation_name", "city"])

# Mean price per mark (m = 0) and smoothed mean price per model (m = 10) on train rows.
CAR_TARGET_ENCODINGS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS level, count(*) AS n, avg(price) AS level_mean, "
    f"(sum(price) + {m} * (SELECT avg(price) FROM {_CARS_TRAIN})) / (count(*) + {m}) AS encoded, "
    f"(SELECT avg(price) FROM {_CARS_TRAIN}) AS fallback FROM {_CARS_TRAIN} GROUP BY {f}"
    for f, m in (("mark", "0.0"), ("model", "10.0")))

# Model levels seen fewer than 50 times in train grouped as '__RARE__'.
CAR_RARE_LEVEL_GROUPING_SQL = f"""
WITH kept AS (SELECT model FROM {_CARS_TRAIN} GROUP BY model HAVING count(*) >= 50)
SELECT s.listing_id, s.split, CASE WHEN k.model IS NOT NULL THEN s.model ELSE '__RARE__' END AS grouped
FROM {_CARS_SPLIT} s LEFT JOIN kept k ON s.model = k.model
"""

# Car age against the largest train year, log mileage, litres, interaction, mileage per year.
CAR_ENGINEERED_FEATURES_SQL = f"""
WITH ref AS (SELECT max(year) AS ref_year FROM {_CARS_TRAIN}),
x AS (SELECT listing_id, split, CAST(year AS DOUBLE) AS year, CAST(mileage AS DOUBLE) AS mileage,
             CAST(vol_engine AS DOUBLE) AS vol_engine FROM {_CARS_SPLIT}),
a AS (SELECT listing_id, split, greatest(ref_year - year, 0.0) AS car_age, ln(1 + mileage) AS log_mileage,
             vol_engine / 1000.0 AS engine_liters, mileage FROM x, ref)
SELECT listing_id, split, car_age, log_mileage, engine_liters, car_age * engine_liters AS age_x_liters,
       mileage / (car_age + 1) AS mileage_per_year FROM a
"""

# ---------------------------------------------------------------- loans

# Counts of rows breaking each validity rule (null comparisons never count).
LOAN_RULE_VIOLATIONS_SQL = """
SELECT count_if(DisbursementGross <= 0) AS disbursement_le_0, count_if(GrAppv <= 0) AS grappv_le_0,
       count_if(SBA_Appv > GrAppv) AS sba_gt_gross_approved, count_if(NewExist = 0) AS newexist_invalid_0,
       count_if(NAICS <= 0) AS naics_zero_or_missing
FROM loan_applications
"""

_LOAN_COLS = ["City", "State", "Zip", "Bank", "BankState", "NAICS", "NoEmp", "NewExist", "CreateJob", "RetainedJob",
              "FranchiseCode", "UrbanRural", "RevLineCr", "LowDoc", "DisbursementGross", "BalanceGross", "GrAppv",
              "SBA_Appv", "MIS_Status"]

# Null count and percentage per column (non-zero only).
LOAN_MISSINGNESS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count_if({c} IS NULL) AS BIGINT) AS missing, "
    f"100.0 * count_if({c} IS NULL) / count(*) AS pct FROM loan_applications" for c in _LOAN_COLS) + \
    ") WHERE missing > 0"

# Rows and percentage per MIS_Status value, null included.
LOAN_CLASS_DISTRIBUTION_SQL = """
SELECT MIS_Status, count(*) AS n, round(100.0 * count(*) / (SELECT count(*) FROM loan_applications), 3) AS pct
FROM loan_applications GROUP BY MIS_Status
"""

# Labelled rows with MIS_Status 0 or 1.
LOAN_INGEST_SQL = "SELECT * FROM loan_applications WHERE MIS_Status IN (0, 1)"

# 70/15/15 split stratified by outcome at both steps.
LOAN_STRATIFIED_SPLIT_SQL = f"""
WITH a AS ({LOAN_INGEST_SQL}),
tot AS (SELECT count(*) AS n, (3 * count(*) + 9) // 10 AS h FROM a),
cls AS (SELECT MIS_Status, count(*) AS nc FROM a GROUP BY MIS_Status),
hq AS (SELECT MIS_Status, nc, (h * nc) // n AS base, (h * nc) % n AS rem FROM cls, tot),
hk AS (SELECT (SELECT h FROM tot) - sum(base) AS k FROM hq),
hq2 AS (SELECT MIS_Status, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, MIS_Status)
                                      <= (SELECT k FROM hk) THEN 1 ELSE 0 END AS hc FROM hq),
st AS (SELECT (h + 1) // 2 AS s, h FROM tot),
sq AS (SELECT MIS_Status, hc, (s * hc) // h AS base, (s * hc) % h AS rem FROM hq2, st),
sk AS (SELECT (SELECT s FROM st) - sum(base) AS k FROM sq),
sq2 AS (SELECT MIS_Status, hc, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, MIS_Status)
                                          <= (SELECT k FROM sk) THEN 1 ELSE 0 END AS sc FROM sq),
ranked AS (SELECT "index", MIS_Status, row_number() OVER (PARTITION BY MIS_Status
             ORDER BY md5('42:' || CAST("index" AS VARCHAR)), "index") - 1 AS pos FROM a)
SELECT "index", MIS_Status, CASE WHEN pos < sc THEN 'test' WHEN pos < hc THEN 'validation' ELSE 'train' END AS split
FROM ranked JOIN sq2 USING (MIS_Status)
"""

# Rows and default rate per split.
LOAN_SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS rows, avg(MIS_Status) AS positive_share FROM ({LOAN_STRATIFIED_SPLIT_SQL}) GROUP BY split
"""


# Every loan, labelled or to be scored, without labels.
_ALL_LOANS = "(SELECT * EXCLUDE (MIS_Status) FROM loan_applications UNION ALL BY NAME SELECT * FROM loan_holdout)"


def _yes_no(c: str) -> str:
    s = f"upper({_strip(c)})"
    return (f"CASE WHEN {c} IS NULL THEN 'MISSING' WHEN {s} IN ('Y', '1') THEN 'Y' "
            f"WHEN {s} IN ('N', '0') THEN 'N' ELSE 'OTHER' END")


# Normalised flags and codes.
LOAN_CATEGORICAL_CLEANUP_SQL = f"""
SELECT "index", {_yes_no('RevLineCr')} AS RevLineCr, {_yes_no('LowDoc')} AS LowDoc,
       CASE WHEN NewExist = 1 THEN 'EXISTING' WHEN NewExist = 2 THEN 'NEW' ELSE 'UNK' END AS NewExist,
       CASE coalesce(UrbanRural, 0) WHEN 1 THEN 'URBAN' WHEN 2 THEN 'RURAL' ELSE 'UNDEF' END AS UrbanRural
FROM {_ALL_LOANS}
"""


def _ratio(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / ({b}) END"


def _clip0(x: str) -> str:
    return f"CASE WHEN ({x}) < 0 THEN 0.0 ELSE ({x}) END"


# The fifteen stateless engineered loan features.
LOAN_ENGINEERED_FEATURES_SQL = f"""
WITH t AS (SELECT *, CAST(coalesce(CreateJob, 0) + coalesce(RetainedJob, 0) AS DOUBLE) AS total_jobs
           FROM {_ALL_LOANS})
SELECT "index",
  CASE WHEN {_ratio('SBA_Appv', 'GrAppv + 1')} < 0 THEN 0.0 WHEN {_ratio('SBA_Appv', 'GrAppv + 1')} > 1 THEN 1.0
       ELSE {_ratio('SBA_Appv', 'GrAppv + 1')} END AS sba_guarantee_ratio,
  {_clip0('GrAppv - SBA_Appv')} AS bank_exposure_amt,
  {_ratio('DisbursementGross', 'GrAppv + 1')} AS disb_to_appv_ratio,
  {_ratio('GrAppv', 'NoEmp + 1')} AS appv_per_employee,
  total_jobs,
  {_ratio('GrAppv', 'total_jobs + 1')} AS appv_per_job,
  ln(1 + {_clip0('GrAppv')}) AS log_gross_appv,
  ln(1 + {_clip0('DisbursementGross')}) AS log_disbursement,
  CAST(coalesce(BalanceGross > 0, false) AS INTEGER) AS has_outstanding_balance,
  CAST(coalesce(upper(State) = upper(BankState), false) AS INTEGER) AS same_state_lender,
  CASE WHEN NAICS IS NULL OR floor(NAICS / 10000.0) = 0 THEN 'UNK'
       ELSE CAST(CAST(floor(NAICS / 10000.0) AS BIGINT) AS VARCHAR) END AS naics_sector,
  CAST(coalesce(FranchiseCode > 1, false) AS INTEGER) AS is_franchise,
  CAST(coalesce(CreateJob > 0, false) AS INTEGER) AS creates_jobs,
  CAST(coalesce(NoEmp >= 50, false) AS INTEGER) AS is_large_employer,
  CASE WHEN GrAppv IS NULL OR GrAppv <= -1 THEN 0 WHEN GrAppv <= 50000 THEN 0 WHEN GrAppv <= 150000 THEN 1
       WHEN GrAppv <= 350000 THEN 2 WHEN GrAppv <= 1000000 THEN 3 ELSE 4 END AS appv_size_bucket
FROM t
"""

# The first 40,000 loan records in md5 order of the index.
LOAN_SAMPLE_SQL = """
SELECT * FROM loan_applications
ORDER BY md5('42:' || CAST("index" AS VARCHAR)), "index" LIMIT 40000
"""


def step_sql() -> dict[str, str]:
    """Step name -> expected-result SQL."""
    return {
        "census_ingest": CENSUS_RECORDS_SQL,
        "census_class_balance": CENSUS_CLASS_BALANCE_SQL,
        "census_missing_markers": CENSUS_MISSING_MARKERS_SQL,
        "census_level_counts": CENSUS_LEVEL_COUNTS_SQL,
        "census_numeric_profile": CENSUS_NUMERIC_PROFILE_SQL,
        "census_quality_summary": CENSUS_QUALITY_SUMMARY_SQL,
        "census_stratified_split": CENSUS_STRATIFIED_SPLIT_SQL,
        "census_split_summary": CENSUS_SPLIT_SUMMARY_SQL,
        "census_imputation_values": CENSUS_IMPUTATION_VALUES_SQL,
        "census_country_target_encoding": CENSUS_COUNTRY_TARGET_ENCODING_SQL,
        "car_listing_ingest": CAR_LISTING_INGEST_SQL,
        "car_level_counts": CAR_LEVEL_COUNTS_SQL,
        "car_numeric_profile": CAR_NUMERIC_PROFILE_SQL,
        "car_random_split": CAR_RANDOM_SPLIT_SQL,
        "car_mean_baseline": CAR_MEAN_BASELINE_SQL,
        "car_frequency_encoding": CAR_FREQUENCY_ENCODING_SQL,
        "car_target_encodings": CAR_TARGET_ENCODINGS_SQL,
        "car_rare_level_grouping": CAR_RARE_LEVEL_GROUPING_SQL,
        "car_engineered_features": CAR_ENGINEERED_FEATURES_SQL,
        "loan_rule_violations": LOAN_RULE_VIOLATIONS_SQL,
        "loan_missingness": LOAN_MISSINGNESS_SQL,
        "loan_class_distribution": LOAN_CLASS_DISTRIBUTION_SQL,
        "loan_ingest": LOAN_INGEST_SQL,
        "loan_stratified_split": LOAN_STRATIFIED_SPLIT_SQL,
        "loan_split_summary": LOAN_SPLIT_SUMMARY_SQL,
        "loan_categorical_cleanup": LOAN_CATEGORICAL_CLEANUP_SQL,
        "loan_engineered_features": LOAN_ENGINEERED_FEATURES_SQL,
        "loan_sample": LOAN_SAMPLE_SQL,
    }
