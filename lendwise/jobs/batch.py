"""Cleaning, imputation, features, encoding and load jobs over the loan extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lendwise.functions import discretize, letter_grade, log1p, parse_emp_length
from lendwise.functions.text import tidy_lower, tidy_upper
from lendwise.jobs.sql_fragments import (
    CLEAN_COLUMNS_SQL, CLEAN_CTE, CLEANING_LOOKUP_CTE, EDGE_WS, ENCODING_LOOKUP_CTE, FILLED_CTE, RAW_CTE,
    SERVING_CTE, TIDY_CTE, installment_sql, issue_date_sql, length_sql, letter_sql, log_sql,
)
from lendwise.operators import fill
from lendwise.operators.encode import (
    apply_label_codes, collect_levels, decode_one_hot, fit_label_codes, fit_levels, one_hot,
)
from lendwise.operators.lookup import merge_lookup
from lendwise.operators.relational import enrich_with_default, sample_rows, top_n
from lendwise.plans import cleaning, serving, transform
from lendwise.plans.model_matrix import save_model_matrix
from lendwise.schema import ONE_HOT_SOURCES, RAW_COLUMNS, RAW_SCHEMA
from lendwise.sources.files import read_csv, read_loans, read_table, write_csv
from lendwise.workspace import Workspace


def tidy_loans(spark: SparkSession, directory: str) -> DataFrame:
    """Tidy the raw extract: parse dates and terms, normalize case and edge white space,
    merge loan type spellings; nothing is filled."""
    return cleaning.tidy(read_loans(spark, directory))


def impute_emp_title_by_group(spark: SparkSession, directory: str) -> DataFrame:
    """Missing employer titles take the most frequent title of their (grade, home ownership)."""
    df = read_loans(spark, directory).select(
        "loan_id", "grade", tidy_upper("home_ownership").alias("home_ownership"),
        tidy_lower("emp_title").alias("emp_title"))
    return fill.fill_group_mode(df, "emp_title", ["grade", "home_ownership"], Workspace(spark))


def impute_emp_length_by_group(spark: SparkSession, directory: str) -> DataFrame:
    """Missing employment lengths take the most frequent length of their (title, income),
    after titles are filled; lengths then become whole years."""
    ws = Workspace(spark)
    df = read_loans(spark, directory).select(
        "loan_id", "grade", tidy_upper("home_ownership").alias("home_ownership"),
        tidy_lower("emp_title").alias("emp_title"), "annual_inc", "emp_length")
    df = fill.fill_group_mode(df, "emp_title", ["grade", "home_ownership"], ws)
    df = fill.fill_group_mode(df, "emp_length", ["emp_title", "annual_inc"], ws, many_groups=True)
    return df.select("loan_id", "emp_title", "annual_inc",
                     parse_emp_length("emp_length", 0).alias("emp_length"))


def impute_int_rate_grade_mean(spark: SparkSession, directory: str) -> DataFrame:
    """Missing interest rates take their grade's mean rate."""
    df = read_loans(spark, directory).select("loan_id", "grade", "int_rate")
    return fill.fill_group_mean(df, "int_rate", ["grade"], Workspace(spark))


def impute_int_rate_grade_median(spark: SparkSession, directory: str) -> DataFrame:
    """Missing interest rates take their grade's exact median rate."""
    df = read_loans(spark, directory).select("loan_id", "grade", "int_rate")
    return fill.fill_group_median(df, "int_rate", ["grade"], Workspace(spark))


def impute_by_type(spark: SparkSession, directory: str) -> DataFrame:
    """Every NULL filled: 0 for numbers, the most frequent value for text and flags."""
    return fill.fill_by_type(read_loans(spark, directory))


def loan_features(spark: SparkSession, directory: str) -> DataFrame:
    """Issue month, year and year-month, affordability, letter grade and installment of raw loans."""
    return transform.raw_features(read_loans(spark, directory))


LOG_COLUMNS = ["annual_inc", "annual_inc_joint", "avg_cur_bal", "tot_cur_bal", "loan_amount", "funded_amount"]


def log_scale_columns(spark: SparkSession, directory: str) -> DataFrame:
    """ln(1+x) of incomes, balances and amounts; every row kept."""
    df = read_loans(spark, directory)
    return df.select("loan_id", *[log1p(c).alias(f"{c}_log") for c in LOG_COLUMNS])


# Income bands of the analysis table: right-inclusive upper bounds in currency units.
INCOME_BAND_BOUNDS = [40000, 60000, 90000]


def grade_bands(spark: SparkSession, directory: str) -> DataFrame:
    """Grades as letters and incomes as numbered bands, both with right-inclusive bounds."""
    df = read_loans(spark, directory)
    return df.select(
        "loan_id", "grade", letter_grade("grade").alias("grade_discretized"), "annual_inc",
        discretize("annual_inc", INCOME_BAND_BOUNDS, name="annual_inc").alias("annual_inc_discretized"))


def label_encode_states(spark: SparkSession, directory: str) -> DataFrame:
    """Ascending integer codes of borrower state, state and letter grade; NULL is -1."""
    ws = Workspace(spark)
    df = read_loans(spark, directory).select("loan_id", "addr_state", "state",
                                             letter_grade("grade").alias("letter_grade"))
    cols = ["addr_state", "state", "letter_grade"]
    codes = ws.materialize(fit_label_codes(df, cols), "label_codes")
    out = apply_label_codes(df, codes, cols)
    return out.select("loan_id", *[f"{c}_encoded" for c in cols])


def label_encode_desc(spark: SparkSession, directory: str, codes_path: str | None = None) -> DataFrame:
    """Descending integer codes of state and purpose; the dictionaries are kept at ``codes_path`` for new loans."""
    codes_path = codes_path or Workspace(spark).path("label_codes_desc")
    df = read_loans(spark, directory).select("loan_id", "state", "purpose")
    cols = ["state", "purpose"]
    fit_label_codes(df, cols, descending=True).write.mode("overwrite").parquet(codes_path)
    codes = spark.read.parquet(codes_path)
    return apply_label_codes(df, codes, cols).select("loan_id", "state_encoded", "purpose_encoded")


def loan_clean_stage(spark: SparkSession, directory: str) -> DataFrame:
    """The batch cleaning stage, written as Parquet with its lookup as CSV, read back."""
    ws = Workspace(spark, name="clean-stage")
    return cleaning.run_clean_stage(spark, read_loans(spark, directory), ws.path("stages"), ws)


def cleaning_lookup(spark: SparkSession, directory: str) -> DataFrame:
    """The value recodes the cleaning stage applies, as lookup triples."""
    return cleaning.cleaning_lookup(read_loans(spark, directory))


def encoding_lookup(spark: SparkSession, directory: str) -> DataFrame:
    """The full lookup shared by batch and stream: recodes, grade letters, label codes."""
    return transform.fit_encoding_lookup(read_loans(spark, directory))


def loan_transform_stage(spark: SparkSession, directory: str) -> DataFrame:
    """Clean then transform stage (features, codes, an indicator per observed level, logs)."""
    ws = Workspace(spark, name="transform-stage")
    extract = read_loans(spark, directory)
    cleaning.run_clean_stage(spark, extract, ws.path("stages"), ws)
    transformed, _ = transform.run_transform_stage(spark, ws.path("stages"), extract, ws)
    return transformed


def serving_table_load(spark: SparkSession, directory: str) -> DataFrame:
    """Raw extract to clean and transform stages, then a fresh serving table and lookup."""
    ws = Workspace(spark, name="serving-load")
    return serving.load_serving_table(spark, read_loans(spark, directory), ws.path("serving"), ws)


def loan_model_matrix(spark: SparkSession, directory: str) -> DataFrame:
    """Cleaned numbers, label codes and an array of category flags for each loan, saved with the flags' names."""
    ws = Workspace(spark, name="model-matrix")
    return save_model_matrix(spark, read_loans(spark, directory), ws.path("model"), ws)


def serving_bootstrap(spark: SparkSession, directory: str) -> DataFrame:
    """Start-up: reuse a saved serving table and lookup, else rebuild them; run twice here
    to show the second start changes nothing."""
    ws = Workspace(spark, name="bootstrap")
    extract = read_loans(spark, directory)
    serving.bootstrap(spark, extract, ws.path("serving"), ws)
    return serving.bootstrap(spark, extract, ws.path("serving"), ws)


def reporting_view(transformed: DataFrame) -> DataFrame:
    """Dashboard rows from the transform stage: currency amounts, decoded status, year fields."""
    from lendwise.functions import restore_log1p

    prefix = "loan_status_"
    levels = [c[len(prefix):] for c in transformed.columns if c.startswith(prefix)]
    return transformed.select(
        "loan_id", "grade", "letter_grade", "state",
        restore_log1p("loan_amount").alias("loan_amount"),
        restore_log1p("annual_inc").alias("annual_inc"),
        decode_one_hot("loan_status", levels).alias("loan_status"),
        "month_number",
        F.year("issue_date").alias("issue_year"),
        F.date_format("issue_date", "yyyy-MM").alias("issue_m_y"),
    )


def loan_reporting_view(spark: SparkSession, directory: str) -> DataFrame:
    """The dashboard dataset built from the saved transform stage."""
    return reporting_view(loan_transform_stage(spark, directory))


def category_vocabulary(spark: SparkSession, directory: str) -> DataFrame:
    """Levels of the one-hot sources with their order and frequency."""
    df = transform.tidy_sources(read_loans(spark, directory).select(*ONE_HOT_SOURCES))
    return fit_levels(df, ONE_HOT_SOURCES)


def one_hot_encode(spark: SparkSession, directory: str) -> DataFrame:
    """An indicator per observed level of the category sources, next to the loan key."""
    df = transform.tidy_sources(read_loans(spark, directory).select("loan_id", *ONE_HOT_SOURCES))
    levels = collect_levels(fit_levels(df, ONE_HOT_SOURCES))
    return one_hot(df, levels)


def one_hot_decode_status(spark: SparkSession, directory: str) -> DataFrame:
    """Status indicators built from the data, then decoded back to status text."""
    df = read_loans(spark, directory).select("loan_id", "loan_status")
    levels = collect_levels(fit_levels(df, ["loan_status"]))
    encoded = one_hot(df, levels)
    return encoded.select("loan_id", decode_one_hot("loan_status", levels["loan_status"])
                          .alias("loan_status_decoded"))


def lookup_merge(spark: SparkSession, directory: str) -> DataFrame:
    """Cleaning lookup merged with the full lookup twice; the second merge adds nothing."""
    extract = read_loans(spark, directory)
    full = transform.fit_encoding_lookup(extract)
    once = merge_lookup(cleaning.cleaning_lookup(extract), full)
    return merge_lookup(once, full)


def state_name_enrich(spark: SparkSession, directory: str) -> DataFrame:
    """Borrower state names from the state dimension, 'Unknown' without a match."""
    loans = read_loans(spark, directory).select("loan_id", "addr_state")
    dim = read_table(spark, directory, "state_dim")
    return enrich_with_default(loans, dim, "addr_state", "state_code", "state_name", "Unknown")


def top_loans_by_amount(spark: SparkSession, directory: str, n: int = 100) -> DataFrame:
    """The n largest loans by amount, ties by loan key, numbered from 1."""
    df = read_loans(spark, directory).select("loan_id", "loan_amount", "grade", "addr_state")
    return top_n(df, [F.col("loan_amount").desc_nulls_last(), F.col("loan_id").asc()], n).select(
        "position", "loan_id", "loan_amount", "grade", "addr_state")


def loan_sample(spark: SparkSession, directory: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of loans, rows unchanged; the same rows however the input is stored.

    A row's fate is a hash of the seed, its content and its number among equal rows, so copies of a
    row are kept or dropped independently.
    """
    df = read_table(spark, directory, "loan_extract").select(*RAW_COLUMNS)
    equal_rows = Window.partitionBy("_content").orderBy("_content")
    numbered = df.withColumn("_content", F.xxhash64(*RAW_COLUMNS)).withColumn("_copy", F.row_number().over(equal_rows))
    return sample_rows(numbered, fraction, seed, ["_content", "_copy"]).select(*RAW_COLUMNS)


def export_ready(spark: SparkSession, directory: str) -> DataFrame:
    """Tidied loans with date columns as text and every NULL filled by type, ready for a sink."""
    df = cleaning.tidy(read_loans(spark, directory))
    dated = df.select(*[F.date_format(c, "yyyy-MM-dd").alias(c) if "date" in c else F.col(c)
                        for c in df.columns])
    return fill.fill_by_type(dated)


def extract_csv_roundtrip(spark: SparkSession, directory: str) -> DataFrame:
    """The extract written as headed CSV (key kept) and read back with declared types."""
    ws = Workspace(spark, name="csv")
    target = ws.path("loan_extract_csv")
    write_csv(read_table(spark, directory, "loan_extract"), target)
    return read_csv(spark, target, RAW_SCHEMA)



# DuckDB statements of what each job returns, over views named after the input tables.

TIDY_LOANS_SQL = f"WITH {TIDY_CTE} SELECT * FROM tidy"

IMPUTE_EMP_TITLE_BY_GROUP_SQL = f"""WITH {FILLED_CTE}
SELECT loan_id, grade, home_ownership, emp_title FROM titled"""

IMPUTE_EMP_LENGTH_BY_GROUP_SQL = f"""WITH {FILLED_CTE}
SELECT loan_id, emp_title, annual_inc, {length_sql('emp_length', 0)} AS emp_length FROM filled"""

IMPUTE_INT_RATE_GRADE_MEAN_SQL = f"""WITH {RAW_CTE},
m AS (SELECT grade, avg(int_rate) AS m FROM raw WHERE int_rate IS NOT NULL AND grade IS NOT NULL GROUP BY 1)
SELECT r.loan_id, r.grade, coalesce(r.int_rate, m.m) AS int_rate FROM raw r LEFT JOIN m ON r.grade = m.grade"""

IMPUTE_INT_RATE_GRADE_MEDIAN_SQL = f"""WITH {RAW_CTE},
m AS (SELECT grade, quantile_cont(int_rate, 0.5) AS m FROM raw WHERE int_rate IS NOT NULL AND grade IS NOT NULL
      GROUP BY 1)
SELECT r.loan_id, r.grade, coalesce(r.int_rate, m.m) AS int_rate FROM raw r LEFT JOIN m ON r.grade = m.grade"""


def _mode_sql(column: str, source: str = "raw") -> str:
    return (f"(SELECT {column} FROM (SELECT {column}, count(*) AS n FROM {source} WHERE {column} IS NOT NULL "
            f"GROUP BY 1) ORDER BY n DESC, {column} LIMIT 1)")


_TEXT_AND_FLAGS = ["customer_id", "emp_title", "emp_length", "home_ownership", "verification_status", "zip_code",
                   "addr_state", "loan_status", "state", "term", "issue_date", "pymnt_plan", "type", "purpose",
                   "description"]
_NUMBERS = ["loan_id", "annual_inc", "annual_inc_joint", "avg_cur_bal", "tot_cur_bal", "loan_amount",
            "funded_amount", "int_rate", "grade"]

IMPUTE_BY_TYPE_SQL = f"""WITH {RAW_CTE}
SELECT * REPLACE ({", ".join([f"coalesce({c}, 0) AS {c}" for c in _NUMBERS] + [f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in _TEXT_AND_FLAGS])})
FROM raw"""

LOAN_FEATURES_SQL = f"""WITH {RAW_CTE}, d AS (SELECT *, {issue_date_sql('issue_date')} AS d FROM raw)
SELECT loan_id, CAST(month(d) AS INTEGER) AS month_number, CAST(year(d) AS INTEGER) AS issue_year,
  strftime(d, '%Y-%m') AS issue_m_y, annual_inc >= loan_amount AS salary_can_cover,
  {letter_sql('grade')} AS letter_grade,
  {installment_sql('loan_amount', 'int_rate', "TRY_CAST(regexp_extract(term, '([0-9]+)', 1) AS INTEGER)")}
    AS installment_per_month
FROM d"""

LOG_SCALE_COLUMNS_SQL = f"""WITH {RAW_CTE}
SELECT loan_id, {", ".join(f"{log_sql(c)} AS {c}_log" for c in LOG_COLUMNS)} FROM raw"""

GRADE_BANDS_SQL = f"""WITH {RAW_CTE}
SELECT loan_id, grade, {letter_sql('grade')} AS grade_discretized, annual_inc,
  CASE WHEN annual_inc IS NULL THEN NULL WHEN annual_inc <= 40000 THEN 'annual_inc_0'
       WHEN annual_inc <= 60000 THEN 'annual_inc_1' WHEN annual_inc <= 90000 THEN 'annual_inc_2'
       ELSE 'annual_inc_3' END AS annual_inc_discretized
FROM raw"""

LABEL_ENCODE_STATES_SQL = f"""WITH {RAW_CTE}, g AS (SELECT *, {letter_sql('grade')} AS letter_grade FROM raw),
a AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT addr_state AS v FROM g WHERE addr_state IS NOT NULL)),
s AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT state AS v FROM g WHERE state IS NOT NULL)),
l AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT letter_grade AS v FROM g WHERE letter_grade IS NOT NULL))
SELECT g.loan_id, CAST(coalesce(a.c, -1) AS INTEGER) AS addr_state_encoded,
  CAST(coalesce(s.c, -1) AS INTEGER) AS state_encoded, CAST(coalesce(l.c, -1) AS INTEGER) AS letter_grade_encoded
FROM g LEFT JOIN a ON g.addr_state = a.v LEFT JOIN s ON g.state = s.v LEFT JOIN l ON g.letter_grade = l.v"""

LABEL_ENCODE_DESC_SQL = f"""WITH {RAW_CTE},
s AS (SELECT v, row_number() OVER (ORDER BY v DESC) - 1 AS c FROM (SELECT DISTINCT state AS v FROM raw WHERE state IS NOT NULL)),
p AS (SELECT v, row_number() OVER (ORDER BY v DESC) - 1 AS c FROM (SELECT DISTINCT purpose AS v FROM raw WHERE purpose IS NOT NULL))
SELECT raw.loan_id, CAST(coalesce(s.c, -1) AS INTEGER) AS state_encoded, CAST(coalesce(p.c, -1) AS INTEGER) AS purpose_encoded
FROM raw LEFT JOIN s ON raw.state = s.v LEFT JOIN p ON raw.purpose = p.v"""

LOAN_CLEAN_STAGE_SQL = f"WITH {CLEAN_CTE} SELECT {CLEAN_COLUMNS_SQL} FROM clean"

CLEANING_LOOKUP_SQL = f"WITH {CLEANING_LOOKUP_CTE} SELECT * FROM cleaning_lookup"

ENCODING_LOOKUP_SQL = f"WITH {ENCODING_LOOKUP_CTE} SELECT * FROM encoding_lookup"

SERVING_TABLE_LOAD_SQL = f"WITH {SERVING_CTE} SELECT * FROM serving"

SERVING_BOOTSTRAP_SQL = SERVING_TABLE_LOAD_SQL

LOAN_REPORTING_VIEW_SQL = f"""WITH {CLEAN_CTE}
SELECT loan_id, grade, {letter_sql('grade')} AS letter_grade, state, loan_amount, annual_inc_currency AS annual_inc,
  replace(translate(lower(loan_status), ' -', '__'), '_', ' ') AS loan_status,
  CAST(month(issue_date) AS INTEGER) AS month_number, CAST(year(issue_date) AS INTEGER) AS issue_year,
  strftime(issue_date, '%Y-%m') AS issue_m_y
FROM clean"""

_SOURCES_CTE = f"""src AS (
  SELECT CASE WHEN trim(upper(home_ownership), {EDGE_WS}) = 'ANY' THEN 'OTHER' ELSE trim(upper(home_ownership), {EDGE_WS}) END AS home_ownership,
    verification_status, purpose,
    CASE WHEN trim(lower(type), {EDGE_WS}) = 'joint app' THEN 'joint' ELSE trim(lower(type), {EDGE_WS}) END AS type,
    loan_status
  FROM loan_extract)"""

CATEGORY_VOCABULARY_SQL = f"""WITH {_SOURCES_CTE},
lv AS (SELECT column_name, translate(lower(value), ' -', '__') AS level FROM src
       UNPIVOT INCLUDE NULLS (value FOR column_name IN (home_ownership, verification_status, purpose, type, loan_status))),
c AS (SELECT column_name, level, count(*) AS n_rows FROM lv WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS position,
  n_rows FROM c"""

ONE_HOT_DECODE_STATUS_SQL = """SELECT loan_id, replace(translate(lower(loan_status), ' -', '__'), '_', ' ') AS loan_status_decoded
FROM loan_extract"""

LOOKUP_MERGE_SQL = ENCODING_LOOKUP_SQL

STATE_NAME_ENRICH_SQL = """WITH d AS (SELECT state_code, min(state_name) AS n FROM state_dim WHERE state_code IS NOT NULL GROUP BY 1)
SELECT l.loan_id, l.addr_state, coalesce(d.n, 'Unknown') AS state_name
FROM loan_extract l LEFT JOIN d ON l.addr_state = d.state_code"""

TOP_LOANS_BY_AMOUNT_SQL = f"""WITH {RAW_CTE}
SELECT CAST(row_number() OVER (ORDER BY loan_amount DESC NULLS LAST, loan_id) AS INTEGER) AS position,
  loan_id, loan_amount, grade, addr_state FROM raw ORDER BY loan_amount DESC NULLS LAST, loan_id LIMIT 100"""

EXPORT_READY_SQL = f"""WITH {TIDY_CTE}, dated AS (SELECT * REPLACE (strftime(issue_date, '%Y-%m-%d') AS issue_date) FROM tidy)
SELECT * REPLACE ({", ".join([f"coalesce({c}, 0) AS {c}" for c in _NUMBERS + ['term']] + [f"coalesce({c}, {_mode_sql(c, 'dated')}) AS {c}" for c in _TEXT_AND_FLAGS if c != 'term'])})
FROM dated"""

EXTRACT_CSV_ROUNDTRIP_SQL = "SELECT * FROM loan_extract"


def state_page_extract(spark: SparkSession, directory: str) -> DataFrame:
    """Name and code cells of every table body row across the scraped state pages."""
    from lendwise.sources.pages import extract_name_code

    return extract_name_code(read_table(spark, directory, "state_pages").select("page_id", "html"))


STATE_PAGE_EXTRACT_SQL = r"""WITH p AS (SELECT DISTINCT page_id, html FROM state_pages),
r AS (SELECT page_id, flatten(list_transform(regexp_extract_all(html, '(?is)<tbody(?:\s[^>]*)?>(.*?)</tbody\s*>', 1),
        lambda b: regexp_extract_all(b, '(?is)<tr(?:\s[^>]*)?>(.*?)</tr\s*>', 1))) AS rws FROM p),
c AS (SELECT page_id, list_filter(list_transform(rws, lambda x: regexp_extract_all(x, '(?is)<td(?:\s[^>]*)?>(.*?)</td\s*>', 1)),
        lambda y: len(y) >= 3) AS cells FROM r),
u AS (SELECT page_id, unnest(cells) AS cell, unnest(generate_series(1, len(cells))) AS rn FROM c),
t AS (SELECT page_id, rn, list_transform(cell, lambda z: trim(regexp_replace(replace(replace(replace(replace(replace(replace(
        regexp_replace(z, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '),
        '&amp;', '&'), '\s+', ' ', 'g'), ' ')) AS txt FROM u)
SELECT page_id, CAST(rn AS INTEGER) AS row_number, txt[1] AS state_name, txt[3] AS state_code FROM t"""


def state_code_dimension(spark: SparkSession, directory: str) -> DataFrame:
    """Code-to-name dimension from the scraped pages: per two-letter code, its most frequent
    name (smallest on ties) and the number of pages listing it."""
    from lendwise.operators.modes import top_value
    from lendwise.sources.pages import extract_name_code

    rows = extract_name_code(read_table(spark, directory, "state_pages").select("page_id", "html"))
    codes = rows.where(F.col("state_code").rlike("^[A-Z]{2}$") & (F.col("state_name") != ""))
    names = (codes.groupBy("state_code", "state_name").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("state_code").agg(top_value("state_name", "_n").alias("state_name")))
    pages = codes.select("state_code", "page_id").distinct().groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n_pages"))
    return names.join(pages, "state_code").select("state_code", "state_name", "n_pages")


STATE_CODE_DIMENSION_SQL = r"""WITH x AS (""" + STATE_PAGE_EXTRACT_SQL + r"""),
c AS (SELECT state_code, state_name, count(*) AS n FROM x
      WHERE regexp_full_match(state_code, '[A-Z]{2}') AND state_name <> '' GROUP BY ALL),
m AS (SELECT state_code, state_name FROM (SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY n DESC, state_name) AS rn FROM c) WHERE rn = 1),
p AS (SELECT state_code, count(DISTINCT page_id) AS n_pages FROM x
      WHERE regexp_full_match(state_code, '[A-Z]{2}') AND state_name <> '' GROUP BY 1)
SELECT m.state_code, m.state_name, p.n_pages FROM m JOIN p USING (state_code)"""
