"""Profiles and distribution statistics of the raw loan extract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions import parse_issue_date
from lendwise.jobs.sql_fragments import CLEAN_CTE, RAW_CTE, issue_date_sql
from lendwise.operators import profile, stats
from lendwise.operators.fill import fill_group_mean, fill_group_median
from lendwise.operators.quantiles import approx_quantiles
from lendwise.plans import cleaning
from lendwise.schema import CLEAN_COLUMNS, DOUBLE_COLUMNS, NUMERIC_PROFILE_COLUMNS, TEXT_COLUMNS
from lendwise.sources.files import read_loans
from lendwise.workspace import Workspace

log = logging.getLogger(__name__)

# Categorical columns whose value frequencies are profiled.
VALUE_COUNT_COLUMNS = ["home_ownership", "verification_status", "loan_status", "term", "emp_length", "type",
                       "purpose", "addr_state", "state"]
# Numeric columns correlated with each other; the payment-plan flag counts as 1/0.
CORRELATION_COLUMNS = DOUBLE_COLUMNS + ["grade", "pymnt_plan"]
ZSCORE_COLUMNS = ["annual_inc", "avg_cur_bal", "tot_cur_bal", "loan_amount"]
DENSITY_COLUMNS = ["loan_amount", "annual_inc"]


def missing_profile(spark: SparkSession, directory: str) -> DataFrame:
    """Null count and percentage, type and exact distinct count of every column, most incomplete first."""
    return profile.missing_profile(read_loans(spark, directory))


def approx_missing_profile(spark: SparkSession, directory: str) -> DataFrame:
    """The null profile with distinct counts estimated (exact for small counts)."""
    return profile.missing_profile(read_loans(spark, directory), exact=False)


def completeness_check(spark: SparkSession, directory: str) -> DataFrame:
    """Null fraction of every column, most incomplete first; logs how many columns still hold NULLs."""
    fractions, incomplete = profile.completeness(read_loans(spark, directory))
    log.warning("%d columns still hold NULLs", incomplete)
    return fractions


def post_impute_completeness(spark: SparkSession, directory: str) -> DataFrame:
    """Null count and fraction of every column of the cleaning stage's output."""
    clean = cleaning.clean(read_loans(spark, directory), Workspace(spark, name="post-impute"))
    return profile.null_fractions(clean.select(*CLEAN_COLUMNS))


def describe_numeric(spark: SparkSession, directory: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and maximum per numeric column."""
    return profile.numeric_summary(read_loans(spark, directory), NUMERIC_PROFILE_COLUMNS)


def describe_categorical(spark: SparkSession, directory: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column."""
    return profile.text_summary(read_loans(spark, directory), TEXT_COLUMNS)


def value_counts(spark: SparkSession, directory: str, dropna: bool = False) -> DataFrame:
    """Rows per value of the categorical columns, NULL kept as its own value."""
    return profile.value_counts(read_loans(spark, directory), VALUE_COUNT_COLUMNS, dropna)


def dashboard_choices(spark: SparkSession, directory: str) -> DataFrame:
    """Distinct states and issue years, the dashboard's selection lists."""
    df = read_loans(spark, directory)
    states = df.where(F.col("state").isNotNull()).select(
        F.lit("state").alias("choice_kind"), F.col("state").alias("choice_value"))
    years = df.select(parse_issue_date("issue_date").alias("d")).where(F.col("d").isNotNull()).select(
        F.lit("year").alias("choice_kind"), F.date_format("d", "yyyy").alias("choice_value"))
    return states.unionByName(years).distinct()


def column_mode_mean(spark: SparkSession, directory: str) -> DataFrame:
    """Mean of each amount or rate column and most frequent value of each text column."""
    return profile.mode_mean(read_loans(spark, directory), DOUBLE_COLUMNS, TEXT_COLUMNS)


def income_quartiles(spark: SparkSession, directory: str) -> DataFrame:
    """Approximate income quartiles at a relative rank error of 0.01, in one pass."""
    q = approx_quantiles(read_loans(spark, directory), "annual_inc", [0.25, 0.5, 0.75], 0.01)
    return q.select("p", F.col("quantile").alias("annual_inc_quantile"))


def correlation_matrix(spark: SparkSession, directory: str) -> DataFrame:
    """Pairwise Pearson correlation of the numeric columns over rows where both are present."""
    return stats.correlation_matrix(read_loans(spark, directory), CORRELATION_COLUMNS)


def rank_correlations(spark: SparkSession, directory: str) -> DataFrame:
    """Numeric columns ranked by correlation with the interest rate."""
    return stats.rank_correlations(read_loans(spark, directory), "int_rate", CORRELATION_COLUMNS)


def histogram(spark: SparkSession, directory: str, bins: int = 20) -> DataFrame:
    """Equal-width bin counts of each amount, income, balance and rate column."""
    return stats.histogram(read_loans(spark, directory), DOUBLE_COLUMNS, bins)


def kernel_density(spark: SparkSession, directory: str, points: int = 100) -> DataFrame:
    """Gaussian density curves of loan amount and income on an even grid."""
    return stats.kernel_density(read_loans(spark, directory), DENSITY_COLUMNS, points)


def zscore(spark: SparkSession, directory: str) -> DataFrame:
    """Absolute z-scores of income, balances and loan amount for every loan."""
    return stats.zscore(read_loans(spark, directory), ZSCORE_COLUMNS, "loan_id")


def case_variants(spark: SparkSession, directory: str) -> DataFrame:
    """Text values that differ only by letter case, per column."""
    return profile.case_variants(read_loans(spark, directory), TEXT_COLUMNS)


def duplicate_rows(spark: SparkSession, directory: str) -> DataFrame:
    """Rows repeating an earlier row ignoring the loan key, and exact repeats."""
    return profile.duplicate_rows(read_loans(spark, directory), "loan_id")


def duplicate_columns(spark: SparkSession, directory: str) -> DataFrame:
    """Pairs of columns equal on every row."""
    return profile.duplicate_columns(read_loans(spark, directory))


def co_missingness(spark: SparkSession, directory: str) -> DataFrame:
    """For each column with gaps, how often each other column is missing on the same rows."""
    return profile.co_missingness(read_loans(spark, directory))


def missing_by_category(spark: SparkSession, directory: str) -> DataFrame:
    """Null counts of interest rate by loan status and of joint income by loan type."""
    return profile.missing_by_category(read_loans(spark, directory),
                                       [("int_rate", "loan_status"), ("annual_inc_joint", "type")])


def encoding_candidates(spark: SparkSession, directory: str) -> DataFrame:
    """Text columns with fewer distinct values than rows."""
    return profile.encoding_candidates(read_loans(spark, directory), TEXT_COLUMNS)


def imputation_comparison(spark: SparkSession, directory: str, bins: int = 20) -> DataFrame:
    """Interest rate distribution raw, after grade-mean and after grade-median filling, on shared bins."""
    ws = Workspace(spark, name="imputation-comparison")
    df = read_loans(spark, directory).select("loan_id", "grade", "int_rate")
    mean = fill_group_mean(df, "int_rate", ["grade"], ws).select(F.col("int_rate").alias("mean"))
    median = fill_group_median(df, "int_rate", ["grade"], ws).select(F.col("int_rate").alias("median"))
    variants = (df.select(F.lit("raw").alias("variant"), F.col("int_rate").alias("value"))
                .unionByName(mean.select(F.lit("mean").alias("variant"), F.col("mean").alias("value")))
                .unionByName(median.select(F.lit("median").alias("variant"), F.col("median").alias("value")))
                .where(F.col("value").isNotNull()))
    bounds = (df.agg(F.min("int_rate").alias("lo"), F.max("int_rate").alias("hi"))
              .select(F.explode(F.array(F.lit("raw"), F.lit("mean"), F.lit("median"))).alias("variant"), "lo", "hi")
              .where(F.col("lo").isNotNull()))
    return stats.binned_counts(variants, "variant", bounds, bins)


# DuckDB statements of what each job returns.

_NONKEY = [c for c in ["customer_id", "emp_title", "emp_length", "home_ownership", "annual_inc", "annual_inc_joint",
           "verification_status", "zip_code", "addr_state", "avg_cur_bal", "tot_cur_bal", "loan_status", "loan_amount",
           "state", "funded_amount", "term", "int_rate", "grade", "issue_date", "pymnt_plan", "type", "purpose",
           "description"]]
DUPLICATE_ROWS_SQL = f"""WITH {RAW_CTE}
SELECT (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(_NONKEY)} FROM raw)) AS duplicate_rows,
  (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS exact_duplicates"""

_ALL = ["loan_id", *_NONKEY]
_TYPES = {c: ("bigint" if c in ("loan_id", "grade") else "double" if c in DOUBLE_COLUMNS else
              "boolean" if c == "pymnt_plan" else "string") for c in _ALL}
_ORDER = ["loan_id", "customer_id", "emp_title", "emp_length", "home_ownership", "annual_inc", "annual_inc_joint",
          "verification_status", "zip_code", "addr_state", "avg_cur_bal", "tot_cur_bal", "loan_status", "loan_amount",
          "state", "funded_amount", "term", "int_rate", "grade", "issue_date", "pymnt_plan", "type", "purpose",
          "description"]

_TEXT = ", ".join(TEXT_COLUMNS)

MISSING_PROFILE_SQL = f"""WITH {RAW_CTE},
n AS (SELECT count(*) AS rows FROM raw),
u AS (SELECT column_name, value FROM (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in
      ["loan_id", *TEXT_COLUMNS, *DOUBLE_COLUMNS, "grade", "pymnt_plan"])} FROM raw)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(["loan_id", *TEXT_COLUMNS, *DOUBLE_COLUMNS, "grade", "pymnt_plan"])}))),
p AS (SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS null_count, count(DISTINCT value) AS distinct_count
      FROM u GROUP BY 1),
t AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{_TYPES[c]}')" for c in _ORDER)}) v(column_name, data_type))
SELECT p.column_name, p.null_count, 100.0 * p.null_count / n.rows AS null_pct, t.data_type, p.distinct_count
FROM p, n, t WHERE p.column_name = t.column_name"""


COMPLETENESS_CHECK_SQL = f"""WITH {RAW_CTE},
u AS (SELECT column_name, value FROM (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in
      ["loan_id", *TEXT_COLUMNS, *DOUBLE_COLUMNS, "grade", "pymnt_plan"])} FROM raw)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(["loan_id", *TEXT_COLUMNS, *DOUBLE_COLUMNS, "grade", "pymnt_plan"])})))
SELECT column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM u GROUP BY 1"""

POST_IMPUTE_COMPLETENESS_SQL = f"""WITH {CLEAN_CTE},
u AS (SELECT column_name, value FROM (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CLEAN_COLUMNS)} FROM clean)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(CLEAN_COLUMNS)})))
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS null_count,
  avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM u GROUP BY 1"""

DESCRIBE_NUMERIC_SQL = f"""WITH {RAW_CTE},
u AS (SELECT column_name, value FROM (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_PROFILE_COLUMNS)} FROM raw)
      UNPIVOT (value FOR column_name IN ({", ".join(NUMERIC_PROFILE_COLUMNS)})))
SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max_value
FROM u GROUP BY 1"""

DESCRIBE_CATEGORICAL_SQL = f"""WITH u AS (SELECT column_name, value FROM (SELECT {_TEXT} FROM loan_extract)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_TEXT}))),
c AS (SELECT column_name, value, count(*) AS n FROM u WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM c),
names AS (SELECT DISTINCT column_name FROM u)
SELECT names.column_name, coalesce(sum(c.n), 0) AS n_values, count(c.value) AS distinct_count,
  max(CASE WHEN r.rn = 1 THEN r.value END) AS top, coalesce(max(CASE WHEN r.rn = 1 THEN r.n END), 0) AS top_freq
FROM names LEFT JOIN c ON names.column_name = c.column_name
LEFT JOIN r ON r.column_name = c.column_name AND r.value = c.value GROUP BY 1"""

_VC = ", ".join(VALUE_COUNT_COLUMNS)
VALUE_COUNTS_SQL = f"""SELECT column_name, value, count(*) AS n_rows FROM (SELECT {_VC} FROM loan_extract)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_VC})) GROUP BY ALL"""

DASHBOARD_CHOICES_SQL = f"""SELECT DISTINCT 'state' AS choice_kind, state AS choice_value FROM loan_extract WHERE state IS NOT NULL
UNION SELECT DISTINCT 'year', strftime(d, '%Y') FROM (SELECT {issue_date_sql('issue_date')} AS d FROM loan_extract) WHERE d IS NOT NULL"""

COLUMN_MODE_MEAN_SQL = f"""WITH {RAW_CTE},
u AS (SELECT column_name, value FROM (SELECT {_TEXT} FROM raw) UNPIVOT (value FOR column_name IN ({_TEXT}))),
c AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY ALL),
r AS (SELECT column_name, value FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM c) WHERE rn = 1),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in TEXT_COLUMNS)}]) AS column_name),
m AS (SELECT column_name, value FROM (SELECT {", ".join(f"avg({c}) AS {c}" for c in DOUBLE_COLUMNS)} FROM raw)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(DOUBLE_COLUMNS)})))
SELECT column_name, value AS mean_value, CAST(NULL AS VARCHAR) AS mode_value FROM m
UNION ALL SELECT names.column_name, CAST(NULL AS DOUBLE), r.value FROM names LEFT JOIN r ON names.column_name = r.column_name"""

_CORR = DOUBLE_COLUMNS + ["grade", "pymnt_plan"]
_CORR_CAST = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CORR)
CORRELATION_MATRIX_SQL = f"""WITH {RAW_CTE}, x AS (SELECT {_CORR_CAST} FROM raw),
pairs AS ({" UNION ALL ".join(f"SELECT '{a}' AS column_a, '{b}' AS column_b, regr_sxy({a}, {b}) AS sxy, regr_sxx({a}, {b}) AS sxx, regr_syy({a}, {b}) AS syy FROM x" for a in _CORR for b in _CORR)})
SELECT column_a, column_b, CASE WHEN sxx > 0 AND syy > 0 THEN
  CASE WHEN column_a = column_b THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END END AS corr
FROM pairs"""

RANK_CORRELATIONS_SQL = f"""WITH c AS ({CORRELATION_MATRIX_SQL})
SELECT column_b AS column_name, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, column_b) AS INTEGER) AS rank
FROM c WHERE column_a = 'int_rate'"""

_DBL = ", ".join(DOUBLE_COLUMNS)
HISTOGRAM_SQL = f"""WITH {RAW_CTE},
u AS (SELECT column_name, value FROM (SELECT {_DBL} FROM raw) UNPIVOT (value FOR column_name IN ({_DBL}))),
b AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM u GROUP BY 1),
g AS (SELECT column_name, lo, hi, unnest(range(0, CASE WHEN hi > lo THEN 20 ELSE 1 END)) AS bin FROM b),
c AS (SELECT u.column_name, CASE WHEN b.hi > b.lo THEN least(19, CAST(floor((u.value - b.lo) * 20 / (b.hi - b.lo)) AS BIGINT)) ELSE 0 END AS bin,
        count(*) AS n FROM u JOIN b ON u.column_name = b.column_name GROUP BY ALL)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin,
  CASE WHEN hi > lo THEN lo + g.bin * (hi - lo) / 20 ELSE lo END AS lower,
  CASE WHEN hi > lo THEN lo + (g.bin + 1) * (hi - lo) / 20 ELSE hi END AS upper,
  coalesce(c.n, 0) AS n_values
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin"""

ZSCORE_SQL = f"""WITH {RAW_CTE}, s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ZSCORE_COLUMNS)} FROM raw)
SELECT loan_id, {", ".join(f"CASE WHEN s_{c} > 0 THEN abs({c} - m_{c}) / s_{c} END AS {c}_z" for c in ZSCORE_COLUMNS)}
FROM raw, s"""

CASE_VARIANTS_SQL = f"""WITH u AS (SELECT DISTINCT column_name, value FROM (SELECT {_TEXT} FROM loan_extract)
      UNPIVOT (value FOR column_name IN ({_TEXT})))
SELECT column_name, upper(value) AS value_upper, list_sort(list(value)) AS spellings, CAST(count(*) AS INTEGER) AS n_spellings
FROM u GROUP BY 1, 2 HAVING count(*) > 1"""

_PAIRS = [(a, b) for i, a in enumerate(_ORDER) for b in _ORDER[i + 1:] if _TYPES[a] == _TYPES[b]]
DUPLICATE_COLUMNS_SQL = f"""WITH {RAW_CTE}, c AS (SELECT {", ".join(f"coalesce(bool_and({a} IS NOT DISTINCT FROM {b}), true) AS p{i}" for i, (a, b) in enumerate(_PAIRS))} FROM raw)
SELECT column_a, column_b FROM ({" UNION ALL ".join(f"SELECT '{a}' AS column_a, '{b}' AS column_b, p{i} AS same FROM c" for i, (a, b) in enumerate(_PAIRS))}) WHERE same"""

CO_MISSINGNESS_SQL = f"""WITH {RAW_CTE},
m AS (SELECT {", ".join(f"{c} IS NULL AS {c}" for c in _ORDER)} FROM raw),
pairs AS ({" UNION ALL ".join(f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {a}) AS a_missing, count(*) FILTER (WHERE {a} AND {b}) AS b_missing FROM m" for a in _ORDER for b in _ORDER if a != b)})
SELECT column_a, column_b, a_missing, b_missing, a_missing - b_missing AS b_present, b_missing / a_missing AS share_b_missing
FROM pairs WHERE a_missing > 0"""

MISSING_BY_CATEGORY_SQL = f"""WITH {RAW_CTE}
SELECT 'int_rate' AS target_column, 'loan_status' AS category_column, loan_status AS category_value, count(*) AS n_rows,
  count(*) FILTER (WHERE int_rate IS NULL) AS null_count FROM raw GROUP BY ALL
UNION ALL SELECT 'annual_inc_joint', 'type', type, count(*), count(*) FILTER (WHERE annual_inc_joint IS NULL) FROM raw GROUP BY ALL"""

ENCODING_CANDIDATES_SQL = f"""WITH n AS (SELECT count(*) AS rows FROM loan_extract),
d AS (SELECT column_name, count(DISTINCT value) AS distinct_count FROM (SELECT {_TEXT} FROM loan_extract)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_TEXT})) GROUP BY 1)
SELECT column_name, distinct_count FROM d, n WHERE distinct_count < rows"""

IMPUTATION_COMPARISON_SQL = f"""WITH {RAW_CTE},
g AS (SELECT grade, avg(int_rate) AS mean, quantile_cont(int_rate, 0.5) AS median FROM raw
      WHERE int_rate IS NOT NULL AND grade IS NOT NULL GROUP BY 1),
v AS (SELECT 'raw' AS variant, int_rate AS value FROM raw
      UNION ALL SELECT 'mean', coalesce(r.int_rate, g.mean) FROM raw r LEFT JOIN g ON r.grade = g.grade
      UNION ALL SELECT 'median', coalesce(r.int_rate, g.median) FROM raw r LEFT JOIN g ON r.grade = g.grade),
b AS (SELECT min(int_rate) AS lo, max(int_rate) AS hi FROM raw),
names AS (SELECT unnest(['raw', 'mean', 'median']) AS variant),
grid AS (SELECT variant, lo, hi, unnest(range(0, CASE WHEN hi > lo THEN 20 ELSE 1 END)) AS bin FROM names, b WHERE lo IS NOT NULL),
c AS (SELECT variant, CASE WHEN hi > lo THEN least(19, CAST(floor((value - lo) * 20 / (hi - lo)) AS BIGINT)) ELSE 0 END AS bin,
        count(*) AS n FROM v, b WHERE value IS NOT NULL GROUP BY ALL)
SELECT grid.variant, CAST(grid.bin AS INTEGER) AS bin,
  CASE WHEN hi > lo THEN lo + grid.bin * (hi - lo) / 20 ELSE lo END AS lower,
  CASE WHEN hi > lo THEN lo + (grid.bin + 1) * (hi - lo) / 20 ELSE hi END AS upper, coalesce(c.n, 0) AS n_values
FROM grid LEFT JOIN c ON grid.variant = c.variant AND grid.bin = c.bin"""
