"""The analysis table and the portfolio questions asked of it.

The analysis table fills every NULL by type (0 for numbers, the most frequent
value for text and flags), parses employment length with '< 1 year' as 1,
and adds encodings and previous-loan features. The reports only need a few
columns, so each one fills just the columns it reads; filling the others
would not change its answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendwise.functions import discretize, letter_grade, parse_emp_length, parse_issue_date
from lendwise.functions.text import slug, spaced
from lendwise.operators.encode import apply_label_codes, collect_levels, fit_label_codes, fit_levels, one_hot
from lendwise.operators.fill import fill_by_type
from lendwise.operators.quantiles import exact_quantile_values, exact_quantiles
from lendwise.operators.relational import filter_optional
from lendwise.operators.windows import previous_in_group
from lendwise.workspace import Workspace

INCOME_BAND_LABELS = ["low", "medium", "high", "very_high"]
ANALYSIS_ONE_HOT = ["home_ownership", "verification_status", "type"]
ANALYSIS_LABEL_CODED = ["state", "purpose"]


def analysis_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Only ``columns``, with NULLs filled by type."""
    return fill_by_type(df.select(*columns))


def income_bands(df: DataFrame, income: str = "annual_inc") -> DataFrame:
    """Income quartile band over all rows: 'low' up to the first quartile, ... 'very_high' above the third.

    Quartiles are discrete: the smallest income with at least 25/50/75% of rows at or below it.
    """
    q = exact_quantile_values(df, income, [0.25, 0.5, 0.75], interpolate=False)
    if any(v is None for v in q):
        return df.withColumn(f"{income}_discretized", F.lit(None).cast("string"))
    return df.withColumn(f"{income}_discretized", discretize(income, q, INCOME_BAND_LABELS))


def default_by_tenure_income(loans: DataFrame) -> DataFrame:
    """Average amount and rate of defaulted loans by employment length and income band."""
    df = analysis_fill(loans, ["emp_length", "annual_inc", "loan_status", "loan_amount", "int_rate"])
    df = income_bands(df.withColumn("emp_length", parse_emp_length("emp_length", under_one=1)))
    return (df.where(slug("loan_status") == "default")
            .groupBy("emp_length", "annual_inc_discretized")
            .agg(F.avg("loan_amount").alias("avg_loan_amount"), F.avg("int_rate").alias("avg_int_rate")))


def funding_gap_by_grade(loans: DataFrame) -> DataFrame:
    """Mean of loan minus funded amount per grade, largest first."""
    df = analysis_fill(loans, ["grade", "loan_amount", "funded_amount"])
    return (df.groupBy("grade").agg(F.avg(F.col("loan_amount") - F.col("funded_amount")).alias("avg_diff_loan_funded"))
            .orderBy(F.col("avg_diff_loan_funded").desc(), "grade"))


def verified_amount_by_state(loans: DataFrame) -> DataFrame:
    """Loan amount per borrower state over verified and not-verified loans, with each part."""
    df = analysis_fill(loans, ["addr_state", "verification_status", "loan_amount"])
    status = slug("verification_status")
    df = df.where(status.isin("verified", "not_verified"))
    return df.groupBy("addr_state").agg(
        F.sum("loan_amount").alias("state_sum_loan_amount"),
        F.sum(F.when(status == "verified", F.col("loan_amount")).otherwise(0.0)).alias("verified_amount"),
        F.sum(F.when(status == "not_verified", F.col("loan_amount")).otherwise(0.0)).alias("not_verified_amount"))


def loan_gap_days_by_grade(loans: DataFrame) -> DataFrame:
    """Mean days between consecutive issue dates within each grade.

    Loans are ordered by date (NULL first), so the non-NULL gaps are the steps
    between consecutive dated loans, and their sum telescopes to last minus
    first date: the mean is (max - min) / (dated loans - 1). One aggregation,
    no sort, no group held in one task.
    """
    df = analysis_fill(loans, ["grade", "issue_date"]).select("grade", parse_issue_date("issue_date").alias("d"))
    agg = df.groupBy("grade").agg(F.min("d").alias("lo"), F.max("d").alias("hi"), F.count("d").alias("n"))
    return agg.select("grade", F.when(F.col("n") >= 2, F.datediff("hi", "lo") / (F.col("n") - 1))
                      .cast("double").alias("avg_days_gap"))


def order_key(date: str, key: str) -> Column:
    """One number ordered like (``date`` NULL first, then ``date``, then ``key``).

    Dates become days shifted to be positive (NULL is 0) in the high digits of
    a DECIMAL(38,0) and the long key, shifted to be non-negative, fills the low
    twenty digits. ``min_by``/``max_by`` over it aggregate by hash; a struct
    key would force a sort-based aggregate.
    """
    return F.expr(
        f"CAST(CAST(coalesce(datediff(`{date}`, DATE'1970-01-01') + 4000000, 0) AS DECIMAL(38,0))"
        f" * CAST('1e20' AS DECIMAL(38,0))"
        f" + (CAST(`{key}` AS DECIMAL(38,0)) + CAST('{2 ** 63}' AS DECIMAL(38,0))) AS DECIMAL(38,0))")


def loan_delta_by_state_grade(loans: DataFrame) -> DataFrame:
    """Mean signed change in amount between consecutive loans of each (state, grade).

    The changes telescope to the last amount minus the first in the order
    (date NULL first, then loan key), divided by the number of steps.
    """
    df = analysis_fill(loans, ["state", "grade", "issue_date", "loan_amount", "loan_id"])
    df = df.withColumn("_d", parse_issue_date("issue_date"))
    order = order_key("_d", "loan_id")
    agg = df.groupBy("state", "grade").agg(
        F.min_by("loan_amount", order).alias("first"), F.max_by("loan_amount", order).alias("last"),
        F.count(F.lit(1)).alias("n"))
    return agg.select("state", "grade", F.when(F.col("n") >= 2, (F.col("last") - F.col("first")) / (F.col("n") - 1))
                      .alias("avg_diff_loan_amount"))


def amount_box_by_grade(loans: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """Box-plot statistics of loan amount per letter grade (interpolated quartiles, 1.5 IQR whiskers)."""
    df = loans.where(F.col("grade").isNotNull()).select(letter_grade("grade").alias("letter_grade"), "loan_amount")
    q = exact_quantiles(df, "loan_amount", [0.25, 0.5, 0.75], ["letter_grade"])
    quart = q.groupBy("letter_grade").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"))
    if ws is not None:
        quart = ws.materialize(quart, "amount_quartiles_by_letter")
    counts = df.where(F.col("loan_amount").isNotNull()).groupBy("letter_grade", "loan_amount").agg(
        F.count(F.lit(1)).alias("n"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col("loan_amount")
    # one row per letter grade (at most seven): a bounded broadcast
    return counts.join(F.broadcast(quart), "letter_grade").groupBy("letter_grade", "q1", "median", "q3").agg(
        F.sum("n").alias("n_loans"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("n")).otherwise(0)).alias("n_outliers"),
    ).select("letter_grade", F.col("n_loans").cast("long"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
             F.col("n_outliers").cast("long"))


def amount_vs_income(loans: DataFrame, state_choice: str | None = "All") -> DataFrame:
    """(loan_id, amount, income, status text) for one chosen state or all."""
    df = filter_optional(loans, "state", state_choice)
    return df.select("loan_id", "loan_amount", "annual_inc", spaced("loan_status").alias("loan_status"))


def loans_per_month(loans: DataFrame, year_choice: str | int | None = "All") -> DataFrame:
    """Loans issued per calendar month, for one year or all years pooled."""
    df = loans.select(parse_issue_date("issue_date").alias("d")).where(F.col("d").isNotNull())
    df = df.select(F.month("d").alias("month_number"), F.year("d").cast("string").alias("issue_year"))
    df = filter_optional(df, "issue_year", None if year_choice is None else str(year_choice))
    return (df.groupBy("month_number").agg(F.count(F.lit(1)).alias("n_loans"))
            .select(F.col("month_number").cast("int"), "n_loans").orderBy("month_number"))


def avg_amount_by_state(loans: DataFrame) -> DataFrame:
    """Mean loan amount per state, highest first."""
    return (loans.where(F.col("state").isNotNull()).groupBy("state")
            .agg(F.avg("loan_amount").alias("avg_loan_amount"))
            .orderBy(F.col("avg_loan_amount").desc(), "state"))


def grade_share(loans: DataFrame) -> DataFrame:
    """Each grade's share of all loans (rows with NULL grade count in the total)."""
    per = loans.groupBy("grade").agg(F.count(F.lit(1)).alias("n_loans"))
    # the window runs over the grouped result: one row per distinct grade
    total = F.sum("n_loans").over(Window.partitionBy())
    return per.select("grade", "n_loans", (F.col("n_loans") / total).alias("share")).where(F.col("grade").isNotNull())


def analysis_table(loans: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """The analysis table: filled by type, lengths parsed, encodings, grade bands, previous-loan features."""
    filled = fill_by_type(loans)
    df = filled.withColumn("emp_length", parse_emp_length("emp_length", under_one=1))
    levels = collect_levels(fit_levels(df, ANALYSIS_ONE_HOT))
    df = one_hot(df, levels, keep_source=True)
    codes = fit_label_codes(df, ANALYSIS_LABEL_CODED, descending=True)
    if ws is not None:
        codes = ws.materialize(codes, "analysis_label_codes")
    df = apply_label_codes(df, codes, ANALYSIS_LABEL_CODED)
    df = df.withColumn("grade_discretized", letter_grade("grade")).withColumn(
        "issue_date", parse_issue_date("issue_date"))
    df = previous_in_group(df, ["grade"], "issue_date", "loan_id",
                           {"issue_date": "prv_grade_loan_issue_date", "loan_amount": "prv_loan_amount"}, ws)
    return previous_in_group(df, ["state", "grade"], "issue_date", "loan_id",
                             {"issue_date": "prv_state_grade_issue_date",
                              "loan_amount": "prv_state_grade_loan_amount"}, ws)
