"""Portfolio questions, dashboard datasets and the analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.jobs.sql_fragments import RAW_CTE, issue_date_sql, length_sql, letter_sql
from lendwise.operators.windows import previous_in_group
from lendwise.plans import analysis, portfolio_sql
from lendwise.functions import parse_issue_date
from lendwise.sources.files import read_loans
from lendwise.workspace import Workspace


def default_by_tenure_income(spark: SparkSession, directory: str) -> DataFrame:
    """Defaulted loans: average amount and rate by employment length and income quartile band."""
    return analysis.default_by_tenure_income(read_loans(spark, directory))


def funding_gap_by_grade(spark: SparkSession, directory: str) -> DataFrame:
    """Average shortfall of funded below requested amount per grade, largest first."""
    return analysis.funding_gap_by_grade(read_loans(spark, directory))


def verified_amount_by_state(spark: SparkSession, directory: str) -> DataFrame:
    """Loan amount per borrower state over verified and not-verified loans, and each part."""
    return analysis.verified_amount_by_state(read_loans(spark, directory))


def loan_gap_days_by_grade(spark: SparkSession, directory: str) -> DataFrame:
    """Average days between consecutive issue dates within each grade."""
    return analysis.loan_gap_days_by_grade(read_loans(spark, directory))


def loan_delta_by_state_grade(spark: SparkSession, directory: str) -> DataFrame:
    """Average signed change in amount between consecutive loans of each (state, grade)."""
    return analysis.loan_delta_by_state_grade(read_loans(spark, directory))


def sql_portfolio_reports(spark: SparkSession, directory: str) -> DataFrame:
    """The five portfolio questions run as SQL text over the analysis-filled loans."""
    view = portfolio_sql.analysis_view(read_loans(spark, directory))
    return portfolio_sql.run_all(spark, view)


def amount_box_by_grade(spark: SparkSession, directory: str) -> DataFrame:
    """Box-plot statistics of loan amount per letter grade."""
    return analysis.amount_box_by_grade(read_loans(spark, directory), Workspace(spark, name="box"))


def amount_vs_income(spark: SparkSession, directory: str, state_choice: str | None = "All") -> DataFrame:
    """Loan amount against income with status, for one state or all."""
    return analysis.amount_vs_income(read_loans(spark, directory), state_choice)


def loans_per_month(spark: SparkSession, directory: str, year_choice: str | None = "All") -> DataFrame:
    """Loans issued per calendar month, one year or all years pooled."""
    return analysis.loans_per_month(read_loans(spark, directory), year_choice)


def avg_amount_by_state(spark: SparkSession, directory: str) -> DataFrame:
    """Average loan amount per state, highest first."""
    return analysis.avg_amount_by_state(read_loans(spark, directory))


def grade_share(spark: SparkSession, directory: str) -> DataFrame:
    """Share of all loans held by each grade."""
    return analysis.grade_share(read_loans(spark, directory))


def loan_analysis_table(spark: SparkSession, directory: str) -> DataFrame:
    """The analysis table: fills by type, encodings, grade bands and previous-loan features."""
    return analysis.analysis_table(read_loans(spark, directory), Workspace(spark, name="analysis"))


def previous_by_grade(spark: SparkSession, directory: str) -> DataFrame:
    """Issue date and amount of the previous loan of the same grade."""
    df = read_loans(spark, directory).select("loan_id", "grade", parse_issue_date("issue_date").alias("issue_date"),
                                             "loan_amount")
    return previous_in_group(df, ["grade"], "issue_date", "loan_id",
                             {"issue_date": "prv_grade_loan_issue_date", "loan_amount": "prv_loan_amount"},
                             Workspace(spark, name="previous"))


def previous_by_state_grade(spark: SparkSession, directory: str) -> DataFrame:
    """Issue date and amount of the previous loan of the same state and grade."""
    df = read_loans(spark, directory).select("loan_id", "state", "grade",
                                             parse_issue_date("issue_date").alias("issue_date"), "loan_amount")
    return previous_in_group(df, ["state", "grade"], "issue_date", "loan_id",
                             {"issue_date": "prv_state_grade_issue_date", "loan_amount": "prv_state_grade_loan_amount"},
                             Workspace(spark, name="previous"))


# DuckDB statements of what each job returns.

def _mode(c: str) -> str:
    return (f"(SELECT {c} FROM (SELECT {c}, count(*) AS n FROM raw WHERE {c} IS NOT NULL GROUP BY 1) "
            f"ORDER BY n DESC, {c} LIMIT 1)")


_FILLED = RAW_CTE + f""",
filled AS (SELECT loan_id, coalesce(grade, 0) AS grade, coalesce(loan_amount, 0) AS loan_amount,
  coalesce(funded_amount, 0) AS funded_amount, coalesce(int_rate, 0) AS int_rate, coalesce(annual_inc, 0) AS annual_inc,
  coalesce(emp_length, {_mode('emp_length')}) AS emp_length, coalesce(loan_status, {_mode('loan_status')}) AS loan_status,
  coalesce(addr_state, {_mode('addr_state')}) AS addr_state, coalesce(state, {_mode('state')}) AS state,
  coalesce(verification_status, {_mode('verification_status')}) AS verification_status,
  coalesce(issue_date, {_mode('issue_date')}) AS issue_date FROM raw)"""

DEFAULT_BY_TENURE_INCOME_SQL = f"""WITH {_FILLED},
f AS (SELECT {length_sql('emp_length', 1)} AS emp_length, annual_inc, loan_status, loan_amount, int_rate FROM filled),
r AS (SELECT annual_inc, row_number() OVER (ORDER BY annual_inc) AS rk, count(*) OVER () AS n FROM f),
q AS (SELECT min(annual_inc) FILTER (WHERE rk >= ceil(0.25 * n)) AS q1, min(annual_inc) FILTER (WHERE rk >= ceil(0.5 * n)) AS q2,
             min(annual_inc) FILTER (WHERE rk >= ceil(0.75 * n)) AS q3 FROM r)
SELECT emp_length, CASE WHEN annual_inc <= q1 THEN 'low' WHEN annual_inc <= q2 THEN 'medium' WHEN annual_inc <= q3 THEN 'high'
  ELSE 'very_high' END AS annual_inc_discretized, avg(loan_amount) AS avg_loan_amount, avg(int_rate) AS avg_int_rate
FROM f, q WHERE translate(lower(loan_status), ' -', '__') = 'default' GROUP BY ALL"""

FUNDING_GAP_BY_GRADE_SQL = f"""WITH {_FILLED}
SELECT grade, avg(loan_amount - funded_amount) AS avg_diff_loan_funded FROM filled GROUP BY 1"""

VERIFIED_AMOUNT_BY_STATE_SQL = f"""WITH {_FILLED}, s AS (SELECT addr_state, loan_amount,
  translate(lower(verification_status), ' -', '__') AS v FROM filled)
SELECT addr_state, sum(loan_amount) AS state_sum_loan_amount,
  sum(CASE WHEN v = 'verified' THEN loan_amount ELSE 0 END) AS verified_amount,
  sum(CASE WHEN v = 'not_verified' THEN loan_amount ELSE 0 END) AS not_verified_amount
FROM s WHERE v IN ('verified', 'not_verified') GROUP BY 1"""

LOAN_GAP_DAYS_BY_GRADE_SQL = f"""WITH {_FILLED}, d AS (SELECT grade, loan_id, {issue_date_sql('issue_date')} AS d FROM filled)
SELECT grade, avg(date_diff('day', p, d)) AS avg_days_gap FROM (
  SELECT grade, d, lag(d) OVER (PARTITION BY grade ORDER BY d NULLS FIRST, loan_id) AS p FROM d) GROUP BY 1"""

LOAN_DELTA_BY_STATE_GRADE_SQL = f"""WITH {_FILLED}, d AS (SELECT state, grade, loan_id, loan_amount,
  {issue_date_sql('issue_date')} AS d FROM filled)
SELECT state, grade, avg(loan_amount - p) AS avg_diff_loan_amount FROM (
  SELECT state, grade, loan_amount, lag(loan_amount) OVER (PARTITION BY state, grade ORDER BY d NULLS FIRST, loan_id) AS p
  FROM d) GROUP BY ALL"""

AMOUNT_BOX_BY_GRADE_SQL = f"""WITH {RAW_CTE}, g AS (SELECT {letter_sql('grade')} AS letter_grade, loan_amount FROM raw
  WHERE grade IS NOT NULL AND loan_amount IS NOT NULL),
q AS (SELECT letter_grade, count(*) AS n_loans, quantile_cont(loan_amount, 0.25) AS q1, quantile_cont(loan_amount, 0.5) AS median,
  quantile_cont(loan_amount, 0.75) AS q3 FROM g GROUP BY 1)
SELECT q.letter_grade, q.n_loans, q1, median, q3,
  min(loan_amount) FILTER (WHERE loan_amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(loan_amount) FILTER (WHERE loan_amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE loan_amount < q1 - 1.5 * (q3 - q1) OR loan_amount > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN g ON q.letter_grade = g.letter_grade GROUP BY q.letter_grade, q.n_loans, q1, median, q3"""

AMOUNT_VS_INCOME_SQL = f"""WITH {RAW_CTE}
SELECT loan_id, loan_amount, annual_inc, translate(lower(loan_status), '-_', '  ') AS loan_status FROM raw"""

LOANS_PER_MONTH_SQL = f"""SELECT CAST(month(d) AS INTEGER) AS month_number, count(*) AS n_loans
FROM (SELECT {issue_date_sql('issue_date')} AS d FROM loan_extract) WHERE d IS NOT NULL GROUP BY 1"""

AVG_AMOUNT_BY_STATE_SQL = f"""WITH {RAW_CTE}
SELECT state, avg(loan_amount) AS avg_loan_amount FROM raw WHERE state IS NOT NULL GROUP BY 1"""

GRADE_SHARE_SQL = """SELECT grade, count(*) AS n_loans, count(*) / (SELECT count(*) FROM loan_extract) AS share
FROM loan_extract WHERE grade IS NOT NULL GROUP BY 1"""

PREVIOUS_BY_GRADE_SQL = f"""WITH d AS (SELECT loan_id, grade, {issue_date_sql('issue_date')} AS issue_date,
  CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount FROM loan_extract)
SELECT loan_id, grade, issue_date, loan_amount,
  lag(issue_date) OVER (PARTITION BY grade ORDER BY issue_date NULLS FIRST, loan_id) AS prv_grade_loan_issue_date,
  lag(loan_amount) OVER (PARTITION BY grade ORDER BY issue_date NULLS FIRST, loan_id) AS prv_loan_amount
FROM d"""

PREVIOUS_BY_STATE_GRADE_SQL = f"""WITH d AS (SELECT loan_id, state, grade, {issue_date_sql('issue_date')} AS issue_date,
  CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount FROM loan_extract)
SELECT loan_id, state, grade, issue_date, loan_amount,
  lag(issue_date) OVER (PARTITION BY state, grade ORDER BY issue_date NULLS FIRST, loan_id) AS prv_state_grade_issue_date,
  lag(loan_amount) OVER (PARTITION BY state, grade ORDER BY issue_date NULLS FIRST, loan_id) AS prv_state_grade_loan_amount
FROM d"""
