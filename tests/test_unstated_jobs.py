"""Jobs whose output depends on the data (no fixed statement): checked by their laws."""

from functools import reduce

from pyspark.sql import functions as F

from lendwise.jobs import batch, reports
from lendwise.sources.files import read_loans


def _exactly_one(cols):
    return reduce(lambda a, b: a + b, [F.col(f"`{c}`").cast("int") for c in cols])


def test_transform_stage_indicators_and_logs(spark, small_dir):
    out = batch.loan_transform_stage(spark, small_dir)
    raw = read_loans(spark, small_dir)
    assert out.count() == raw.count()
    for src in ["home_ownership", "verification_status", "purpose", "type", "loan_status"]:
        cols = [c for c in out.columns if c.startswith(src + "_")]
        assert cols and src not in out.columns
        assert out.where(_exactly_one(cols) != 1).count() == 0, src
    amounts = out.join(raw.select("loan_id", F.col("loan_amount").alias("raw_amount")).distinct(), "loan_id")
    assert amounts.where(F.abs(F.expm1("loan_amount") - F.col("raw_amount")) > 1e-6).count() == 0
    assert set(out.select("letter_grade").distinct().toPandas()["letter_grade"]) <= set("ABCDEFG")


def test_one_hot_encode_round_trips_levels(spark, odd_dir):
    out = batch.one_hot_encode(spark, odd_dir)
    src = read_loans(spark, odd_dir)
    assert out.count() == src.count()
    status = [c for c in out.columns if c.startswith("loan_status_")]
    nulls = src.where(F.col("loan_status").isNull()).count()
    assert out.where(_exactly_one(status) == 0).count() == nulls


def test_analysis_table_is_filled_and_has_lags(spark, small_dir):
    out = reports.loan_analysis_table(spark, small_dir)
    assert out.count() == read_loans(spark, small_dir).count()
    for c in ["prv_grade_loan_issue_date", "prv_loan_amount", "prv_state_grade_issue_date",
              "prv_state_grade_loan_amount", "grade_discretized", "state_encoded", "purpose_encoded"]:
        assert c in out.columns
    for c in ["emp_title", "emp_length", "int_rate", "annual_inc_joint", "state"]:
        assert out.where(F.col(c).isNull()).count() == 0, c
    # amounts are filled, so only the first loan of each grade lacks a previous amount
    firsts = out.where(F.col("prv_loan_amount").isNull()).groupBy("grade").count()
    assert firsts.where("count != 1").count() == 0
    assert out.where(F.col("emp_length") == 0).count() == 0  # '< 1 year' counts as 1 here


def test_sql_reports_have_all_five(spark, small_dir):
    out = reports.sql_portfolio_reports(spark, small_dir)
    assert {r.report for r in out.select("report").distinct().collect()} == {
        "default_by_tenure_income", "funding_gap_by_grade", "verified_amount_by_state",
        "loan_gap_days_by_grade", "loan_delta_by_state_grade"}
