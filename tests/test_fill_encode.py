"""Imputation, encoding and lookup operators on literal rows."""

from pyspark.sql import functions as F

from lendwise.operators import fill
from lendwise.operators.encode import (
    apply_label_codes, collect_levels, decode_one_hot, fit_label_codes, fit_levels, one_hot,
)
from lendwise.plans import cleaning
from lendwise.schema import RAW_SCHEMA
from lendwise.workspace import Workspace


def test_group_mode_ties_and_fallback(spark):
    df = spark.createDataFrame([
        (1, "a", "2 years"), (2, "a", "10+ years"), (3, "a", None),
        (4, "b", None), (5, "b", None),
        (6, None, None),
        (7, "c", "< 1 year"), (8, "c", "< 1 year"), (9, "c", "2 years"),
    ], "id int, k string, v string")
    out = {r.id: r.v for r in fill.fill_group_mode(df, "v", ["k"], Workspace(spark)).collect()}
    assert out[3] == "10+ years"          # tie in group 'a' goes to the smallest text
    # overall: '2 years' and '< 1 year' twice each; '2' sorts before '<'
    assert out[4] == out[5] == "2 years"   # all-null group takes the overall mode
    assert out[6] == "2 years"             # NULL key takes the overall mode
    assert out[1] == "2 years" and out[9] == "2 years"  # present values are kept


def test_many_groups_join_only_incomplete_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", None), (2, "a", None), (3, "b", None), (4, None, "y"), (5, None, None)]
    df = spark.createDataFrame(rows, "id int, k string, v string")
    one = fill.fill_group_mode(df, "v", ["k"], Workspace(spark))
    many = fill.fill_group_mode(df, "v", ["k"], Workspace(spark), many_groups=True)
    assert many.schema == one.schema
    assert sorted(map(tuple, many.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)


def test_clean_stage_shuffles_only_rows_without_length(spark):
    loans = spark.createDataFrame([(None,) * len(RAW_SCHEMA)] * 2, RAW_SCHEMA)
    cleaned = cleaning.clean(loans, Workspace(spark))
    lacking = [line for line in cleaned._jdf.queryExecution().optimizedPlan().toString().splitlines() if "isnull(emp_length" in line]
    assert lacking  # the rows joined with the lengths of their group are those that lack one


def test_group_mean_and_median(spark):
    df = spark.createDataFrame([(1, 1, 0.1), (2, 1, 0.2), (3, 1, 0.6), (4, 1, None), (5, 2, None), (6, None, None)],
                               "id int, g int, r double")
    mean = {r.id: r.r for r in fill.fill_group_mean(df, "r", ["g"]).collect()}
    median = {r.id: r.r for r in fill.fill_group_median(df, "r", ["g"]).collect()}
    assert abs(mean[4] - 0.3) < 1e-12 and median[4] == 0.2
    assert mean[5] is None and median[5] is None and mean[6] is None
    assert mean[1] == 0.1 and median[3] == 0.6


def test_fill_by_type(spark):
    df = spark.createDataFrame([(None, None, None, None), (2, 1.5, "x", True), (3, None, "y", False),
                                (4, None, "y", False)], "a bigint, b double, c string, d boolean")
    got = fill.fill_by_type(df).collect()
    assert got[0].asDict() == {"a": 0, "b": 0.0, "c": "y", "d": False}
    assert got[1].asDict() == {"a": 2, "b": 1.5, "c": "x", "d": True}


def test_fill_by_type_flag_tie_prefers_false(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "d boolean")
    assert fill.fill_by_type(df).collect()[2].d is False


def test_label_codes_ascending_and_descending(spark):
    fit = spark.createDataFrame([("CA",), ("AK",), ("NY",), (None,)], "s string")
    new = spark.createDataFrame([(1, "AK"), (2, "NY"), (3, "IA"), (4, None)], "id int, s string")
    asc = apply_label_codes(new, fit_label_codes(fit, ["s"]), ["s"])
    desc = apply_label_codes(new, fit_label_codes(fit, ["s"], descending=True), ["s"])
    assert [r.s_encoded for r in asc.orderBy("id").collect()] == [0, 2, -1, -1]
    assert [r.s_encoded for r in desc.orderBy("id").collect()] == [2, 0, -1, -1]


def test_one_hot_unseen_and_decode(spark):
    fit = spark.createDataFrame([("Current",), ("Late (16-30 days)",), ("Fully Paid",)], "loan_status string")
    levels = collect_levels(fit_levels(fit, ["loan_status"]))
    assert levels == {"loan_status": ["current", "fully_paid", "late_(16_30_days)"]}
    new = spark.createDataFrame([(1, "Late (16-30 days)"), (2, "Charged Off"), (3, None)], "id int, loan_status string")
    enc = one_hot(new, levels)
    assert "loan_status" not in enc.columns
    rows = enc.orderBy("id").collect()
    assert rows[1]["loan_status_current"] is False and not any(rows[2][c] for c in enc.columns[1:])
    decoded = [r[0] for r in enc.orderBy("id").select(decode_one_hot("loan_status", levels["loan_status"])).collect()]
    assert decoded == ["late (16 30 days)", None, None]
    dropped = one_hot(new, levels, drop_first=True, keep_source=True)
    assert "loan_status_current" not in dropped.columns and "loan_status" in dropped.columns


def test_group_mode_keeps_columns_and_rows(spark):
    df = spark.createDataFrame([(i, i % 3, None if i % 4 == 0 else f"t{i % 5}") for i in range(200)],
                               "id int, g int, t string")
    out = fill.fill_group_mode(df, "t", ["g"])
    assert out.columns == df.columns and out.count() == 200
    assert out.where(F.col("t").isNull()).count() == 0


def test_normalize_select_and_sample_count(spark):
    from lendwise.operators.relational import normalize_column_names, sample_count, select_by_type

    df = spark.createDataFrame([(1, "a", 2.0, True)], "`Loan Id` bigint, `Emp-Title` string, `Int Rate` double, ok boolean")
    assert normalize_column_names(df).columns == ["loan_id", "emp-title", "int_rate", "ok"]
    assert normalize_column_names(df, hyphens=True).columns[1] == "emp_title"
    clash = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    try:
        normalize_column_names(clash)
        raise AssertionError("a collision must raise")
    except ValueError:
        pass
    assert select_by_type(df, "numeric").columns == ["Loan Id", "Int Rate"]
    rows = spark.range(1000).toDF("k")
    a = sorted(r.k for r in sample_count(rows, 10, 3).collect())
    b = sorted(r.k for r in sample_count(rows.repartition(7), 10, 3).collect())
    assert a == b and len(a) == 10
