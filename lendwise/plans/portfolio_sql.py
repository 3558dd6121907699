"""The five portfolio questions as Spark SQL text over a loan view.

Each statement reads ``{loans}``, bound to a DataFrame through
``spark.sql(text, loans=df)``, so no shared temporary view name is needed.
The view is the analysis-filled loan table with employment length in years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions import parse_emp_length
from lendwise.operators.fill import fill_by_type

DEFAULT_BY_TENURE_INCOME = """
SELECT emp_length, annual_inc_discretized,
       AVG(loan_amount) AS avg_loan_amount, AVG(int_rate) AS avg_int_rate
FROM (
  SELECT emp_length, loan_amount, int_rate, loan_status,
         CASE WHEN annual_inc <= (SELECT percentile_disc(0.25) WITHIN GROUP (ORDER BY annual_inc) FROM {loans}) THEN 'low'
              WHEN annual_inc <= (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY annual_inc) FROM {loans}) THEN 'medium'
              WHEN annual_inc <= (SELECT percentile_disc(0.75) WITHIN GROUP (ORDER BY annual_inc) FROM {loans}) THEN 'high'
              ELSE 'very_high' END AS annual_inc_discretized
  FROM {loans}
) banded
WHERE lower(translate(loan_status, ' -', '__')) = 'default'
GROUP BY emp_length, annual_inc_discretized
"""

FUNDING_GAP_BY_GRADE = """
SELECT grade, AVG(loan_amount - funded_amount) AS avg_diff_loan_funded
FROM {loans}
GROUP BY grade
ORDER BY avg_diff_loan_funded DESC, grade
"""

VERIFIED_AMOUNT_BY_STATE = """
SELECT addr_state,
       SUM(loan_amount) AS state_sum_loan_amount,
       SUM(CASE WHEN status = 'verified' THEN loan_amount ELSE 0D END) AS verified_amount,
       SUM(CASE WHEN status = 'not_verified' THEN loan_amount ELSE 0D END) AS not_verified_amount
FROM (SELECT addr_state, loan_amount, lower(translate(verification_status, ' -', '__')) AS status FROM {loans}) s
WHERE status IN ('verified', 'not_verified')
GROUP BY addr_state
"""

LOAN_GAP_DAYS_BY_GRADE = """
SELECT grade, AVG(DATEDIFF(issue_date, previous_issue_date)) AS avg_days_gap
FROM (
  SELECT grade, issue_date,
         LAG(issue_date) OVER (PARTITION BY grade ORDER BY issue_date NULLS FIRST, loan_id) AS previous_issue_date
  FROM (SELECT grade, loan_id, try_to_date(issue_date, 'd MMMM yyyy') AS issue_date FROM {loans}) dated
) gaps
GROUP BY grade
"""

LOAN_DELTA_BY_STATE_GRADE = """
SELECT state, grade, AVG(loan_amount - previous_amount) AS avg_diff_loan_amount
FROM (
  SELECT state, grade, loan_amount,
         LAG(loan_amount) OVER (PARTITION BY state, grade
                                ORDER BY try_to_date(issue_date, 'd MMMM yyyy') NULLS FIRST, loan_id) AS previous_amount
  FROM {loans}
) deltas
GROUP BY state, grade
"""

REPORTS = {
    "default_by_tenure_income": (DEFAULT_BY_TENURE_INCOME, ["emp_length", "annual_inc_discretized"],
                                 ["avg_loan_amount", "avg_int_rate"]),
    "funding_gap_by_grade": (FUNDING_GAP_BY_GRADE, ["grade"], ["avg_diff_loan_funded"]),
    "verified_amount_by_state": (VERIFIED_AMOUNT_BY_STATE, ["addr_state"],
                                 ["state_sum_loan_amount", "verified_amount", "not_verified_amount"]),
    "loan_gap_days_by_grade": (LOAN_GAP_DAYS_BY_GRADE, ["grade"], ["avg_days_gap"]),
    "loan_delta_by_state_grade": (LOAN_DELTA_BY_STATE_GRADE, ["state", "grade"], ["avg_diff_loan_amount"]),
}


def analysis_view(loans: DataFrame) -> DataFrame:
    """The loans every statement reads: NULLs filled by type, lengths in years ('< 1 year' as 1)."""
    filled = fill_by_type(loans)
    return filled.withColumn("emp_length", parse_emp_length("emp_length", under_one=1))


def run_report(spark: SparkSession, name: str, view: DataFrame) -> DataFrame:
    return spark.sql(REPORTS[name][0], loans=view)


def run_all(spark: SparkSession, view: DataFrame) -> DataFrame:
    """All five answers in one long table: report, dim_1, dim_2, metric, value."""
    parts = []
    for name, (_, dims, metrics) in REPORTS.items():
        df = run_report(spark, name, view)
        d1 = F.col(dims[0]).cast("string")
        d2 = F.col(dims[1]).cast("string") if len(dims) > 1 else F.lit(None).cast("string")
        melted = df.select(F.lit(name).alias("report"), d1.alias("dim_1"), d2.alias("dim_2"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ])).alias("m")).select("report", "dim_1", "dim_2", "m.metric", "m.value")
        parts.append(melted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
