"""Previous-loan features and the portfolio reports against direct computations."""

import random
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import functions as F

from lendwise.operators.windows import previous_in_group
from lendwise.plans import analysis, portfolio_sql
from lendwise.sources.files import read_loans
from lendwise.workspace import Workspace
from tests.conftest import rows_match


def _random_loans(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        d = None if rng.random() < 0.05 else date(2020, 1, 1) + timedelta(days=rng.randrange(40))
        g = None if rng.random() < 0.03 else rng.randrange(1, 4)
        s = rng.choice(["CA", "NY", None])
        rows.append((rng.randrange(n // 2), g, s, d, float(25 * rng.randrange(1, 400))))
    # repeated rows share date and key, as copies do in the extract
    rows += rows[:20]
    return rows


def _brute_previous(rows, key_idx):
    df = pd.DataFrame(rows, columns=["loan_id", "grade", "state", "issue_date", "loan_amount"])
    out = []
    keyed = df.assign(_k=df.iloc[:, key_idx].astype(str).agg("|".join, axis=1) if len(key_idx) > 1
                      else df.iloc[:, key_idx[0]].astype(str))
    for _, g in keyed.groupby("_k", dropna=False):
        g = g.assign(_nd=g.issue_date.notna()).sort_values(["_nd", "issue_date", "loan_id"], na_position="first")
        prev_d, prev_a = None, None
        for r in g.itertuples():
            out.append((r.loan_id, prev_d, prev_a))
            prev_d, prev_a = (None if pd.isna(r.issue_date) else r.issue_date), r.loan_amount
    return out


def test_previous_in_group_matches_sorted_scan(spark):
    rows = _random_loans(600, 5)
    df = spark.createDataFrame(rows, "loan_id bigint, grade bigint, state string, issue_date date, loan_amount double")
    got = previous_in_group(df, ["grade"], "issue_date", "loan_id",
                            {"issue_date": "p_date", "loan_amount": "p_amount"}, Workspace(spark))
    assert rows_match([(r.loan_id, r.p_date, r.p_amount) for r in got.collect()], _brute_previous(rows, [1]))
    got2 = previous_in_group(df, ["state", "grade"], "issue_date", "loan_id",
                             {"issue_date": "p_date", "loan_amount": "p_amount"})
    assert rows_match([(r.loan_id, r.p_date, r.p_amount) for r in got2.collect()], _brute_previous(rows, [2, 1]))


def test_telescoped_reports_equal_lag_forms(spark, mid_dir):
    loans = read_loans(spark, mid_dir)
    view = portfolio_sql.analysis_view(loans)
    for name, fn in [("loan_gap_days_by_grade", analysis.loan_gap_days_by_grade),
                     ("loan_delta_by_state_grade", analysis.loan_delta_by_state_grade),
                     ("funding_gap_by_grade", analysis.funding_gap_by_grade),
                     ("verified_amount_by_state", analysis.verified_amount_by_state),
                     ("default_by_tenure_income", analysis.default_by_tenure_income)]:
        assert rows_match(fn(loans).collect(), portfolio_sql.run_report(spark, name, view).collect()), name


def test_verified_amount_keeps_parts(spark):
    df = spark.createDataFrame([("CA", "Verified", 100.0), ("CA", "Not Verified", 50.0), ("CA", "Source Verified", 25.0),
                                ("NY", "Verified", 10.0)], "addr_state string, verification_status string, loan_amount double")
    got = {r.addr_state: r for r in analysis.verified_amount_by_state(df).collect()}
    assert (got["CA"].state_sum_loan_amount, got["CA"].verified_amount, got["CA"].not_verified_amount) == (150.0, 100.0, 50.0)
    assert got["NY"].not_verified_amount == 0.0


def test_gap_days_single_loan_and_null_dates(spark):
    df = spark.createDataFrame([(1, 1, "1 May 2020"), (2, 1, "bad"), (3, 1, "11 May 2020"), (4, 1, "21 May 2020"),
                                (5, 2, "1 May 2020")], "loan_id bigint, grade bigint, issue_date string")
    got = {r.grade: r.avg_days_gap for r in analysis.loan_gap_days_by_grade(df).collect()}
    assert got == {1: 10.0, 2: None}


def test_box_statistics(spark):
    amounts = [100.0, 200.0, 300.0, 400.0, 10000.0]
    df = spark.createDataFrame([(3, a) for a in amounts] + [(None, 5.0)], "grade bigint, loan_amount double")
    r = analysis.amount_box_by_grade(df).first()
    assert (r.letter_grade, r.n_loans, r.q1, r.median, r.q3) == ("A", 5, 200.0, 300.0, 400.0)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (100.0, 400.0, 1)


def test_optional_filters(spark, small_dir):
    loans = read_loans(spark, small_dir)
    total = loans.count()
    assert analysis.amount_vs_income(loans, "all").count() == total
    assert analysis.amount_vs_income(loans, "").count() == total
    ca = analysis.amount_vs_income(loans, "CA").count()
    assert ca == loans.where(F.col("state") == "CA").count()
    months = analysis.loans_per_month(loans, "2019").collect()
    assert all(1 <= r.month_number <= 12 for r in months)


def test_grade_share_sums_to_one(spark, small_dir):
    rows = analysis.grade_share(read_loans(spark, small_dir)).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_previous_in_group_with_split_hot_buckets(spark):
    rng = random.Random(9)
    # one (grade, date) bucket holds most rows, as a hot key would
    rows = [(i, 1, "CA", date(2020, 1, 1), float(i % 97)) for i in range(3000)]
    rows += [(rng.randrange(10**6), rng.choice([1, 2, None]), "NY",
              None if rng.random() < 0.1 else date(2020, 1, 1) + timedelta(days=rng.randrange(5)),
              float(rng.randrange(100))) for _ in range(500)]
    df = spark.createDataFrame(rows, "loan_id bigint, grade bigint, state string, issue_date date, loan_amount double")
    got = previous_in_group(df, ["grade"], "issue_date", "loan_id",
                            {"issue_date": "p_date", "loan_amount": "p_amount"}, hot_rows=100, pieces=8)
    assert rows_match([(r.loan_id, r.p_date, r.p_amount) for r in got.collect()], _brute_previous(rows, [1]))
