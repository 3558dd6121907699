"""Column expressions on literal rows, including odd values."""

import math

from pyspark.sql import functions as F

from lendwise.functions import (
    discretize, letter_grade, log1p, monthly_installment, parse_emp_length, parse_issue_date, parse_term,
    restore_log1p, slug, slug_no_parens, spaced, strip_blanks, tidy_lower,
)


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_term(spark):
    assert one_col(spark, [" 36 months", "60 Months", "n/a", None, "", "x99999999999"], "string",
                   parse_term) == [36, 60, None, None, None, None]


def test_parse_emp_length(spark):
    vals = ["< 1 year", "1 year", "10+ years", "3 years", None, "n/a"]
    assert one_col(spark, vals, "string", lambda c: parse_emp_length(c, 0)) == [0, 1, 10, 3, None, None]
    assert one_col(spark, vals, "string", lambda c: parse_emp_length(c, 1))[0] == 1


def test_parse_issue_date(spark):
    got = one_col(spark, ["1 August 2017", "01 August 2017", "bad", "31 February 2018", "", None],
                  "string", parse_issue_date)
    assert [str(d) if d else None for d in got] == ["2017-08-01", "2017-08-01", None, None, None, None]


def test_letter_grade_bounds(spark):
    assert one_col(spark, [1, 5, 6, 30, 31, 36, None], "bigint", letter_grade) == ["A", "A", "B", "F", "G", "G", None]


def test_discretize_default_labels(spark):
    got = one_col(spark, [10.0, 11.0, 21.0, None], "double", lambda c: discretize(c, [10, 20], name="x"))
    assert got == ["x_0", "x_1", "x_2", None]


def test_monthly_installment(spark):
    df = spark.createDataFrame([(10000.0, 0.12, 36), (3600.0, 0.0, 36), (1000.0, None, 36), (1000.0, 0.1, 0),
                                (1000.0, 0.0, 0)], "p double, r double, n int")
    got = [r[0] for r in df.select(monthly_installment("p", "r", "n")).collect()]
    assert round(got[0], 2) == 332.14
    assert got[1] == 100.0
    assert got[2:] == [None, None, None]


def test_text_normalization(spark):
    # made-up titles with tabs, line breaks and doubled inner blanks
    got = one_col(spark, ["\t Head  Manager \n", "ÉCOLE ", None], "string", tidy_lower)
    assert got == ["head  manager", "école", None]
    assert one_col(spark, [" \tx\r\n"], "string", strip_blanks) == ["x"]
    assert one_col(spark, ["Late (16-30 days)"], "string", slug) == ["late_(16_30_days)"]
    assert one_col(spark, ["Late (16-30 days)"], "string", slug_no_parens) == ["late_16_30_days"]
    assert one_col(spark, ["Late (16-30 days)", "fully_paid"], "string", spaced) == ["late (16 30 days)", "fully paid"]


def test_log_round_trip(spark):
    vals = [0.0, 25.0, 77900.0, 1234567.89, None, -1.0]
    logs = one_col(spark, vals, "double", log1p)
    assert logs[-1] is None and logs[-2] is None
    back = one_col(spark, vals[:4], "double", lambda c: restore_log1p(log1p(c)))
    assert back == vals[:4]
    raw = one_col(spark, vals[:4], "double", lambda c: restore_log1p(log1p(c), cents=False))
    assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(raw, vals[:4]))


def test_configure_keeps_explicit_settings(spark):
    from lendwise.session import configure

    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    configure(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "64m"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
