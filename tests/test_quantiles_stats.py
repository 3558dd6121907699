"""Quantiles, correlations, histograms, densities and z-scores against direct computations."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from lendwise.operators import profile, stats
from lendwise.operators.quantiles import approx_quantiles, exact_quantile_values, exact_quantiles


def test_quartiles_discrete_and_interpolated(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert exact_quantile_values(df, "x", [0.25, 0.5, 0.75], interpolate=False) == [1.0, 2.0, 3.0]
    assert exact_quantile_values(df, "x", [0.25, 0.5, 0.75]) == [1.75, 2.5, 3.25]


def test_grouped_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(4), float(rng.randrange(50))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, "x", [0.1, 0.5, 0.9], ["g"]).collect()}
    for g in range(4):
        xs = np.array([x for k, x in rows if k == g])
        for p in (0.1, 0.5, 0.9):
            assert math.isclose(got[(g, p)], float(np.quantile(xs, p)), abs_tol=1e-9)


def test_approx_quantile_rank_error(spark):
    rng = random.Random(3)
    xs = [float(rng.randrange(100000)) for _ in range(20000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    srt = sorted(xs)
    n = len(xs)
    for r in approx_quantiles(df, "x", [0.25, 0.5, 0.75], 0.01).collect():
        lo = sum(1 for v in srt if v < r.quantile) + 1
        hi = sum(1 for v in srt if v <= r.quantile)
        target = math.ceil(r.p * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (None, 9.0, 5.0)],
                               "a double, b double, c double")
    m = {(r.column_a, r.column_b): r.corr for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "b")] == 1.0 and m[("b", "a")] == 1.0
    assert m[("a", "c")] is None and m[("c", "c")] is None and m[("a", "a")] == 1.0
    assert len(m) == 9


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, 7.0), (10.0, 7.0), (5.0, None), (9.99, 7.0)], "x double, y double")
    h = {(r.column_name, r.bin): r for r in stats.histogram(df, ["x", "y"], bins=4).collect()}
    assert [h[("x", b)].n_values for b in range(4)] == [1, 0, 1, 2]
    assert h[("y", 0)].n_values == 3 and ("y", 1) not in h
    assert h[("x", 3)].upper == 10.0


def test_kernel_density_matches_direct_sum(spark):
    rng = random.Random(11)
    xs = [rng.gauss(100, 15) for _ in range(500)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = sorted(stats.kernel_density(df, ["x"], points=20).collect(), key=lambda r: r.k)
    arr = np.array(xs)
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    for r in got:
        exact = np.exp(-0.5 * ((r.x - arr) / h) ** 2).sum() / (len(arr) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, exact, rel_tol=1e-9, abs_tol=1e-12)


def test_zscore_nulls_and_zero_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (2, 3.0, 3.0), (3, None, 3.0)], "id int, a double, b double")
    got = {r.id: r for r in stats.zscore(df, ["a", "b"], "id").collect()}
    assert math.isclose(got[1].a_z, 1 / math.sqrt(2)) and got[3].a_z is None and got[1].b_z is None


def test_profiles_on_literal_rows(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "A", 1.0), (3, "A", 1.0)],
                               "id bigint, t string, x double")
    dup = profile.duplicate_rows(df, "id").first()
    assert (dup.duplicate_rows, dup.exact_duplicates) == (2, 1)
    co = {(r.column_a, r.column_b): r for r in profile.co_missingness(df).collect()}
    assert co[("x", "t")].a_missing == 2 and co[("x", "t")].b_present == 2 and ("t", "x") not in co
    cv = profile.case_variants(df, ["t"]).first()
    assert cv.spellings == ["A", "a"] and cv.n_spellings == 2
    same = profile.duplicate_columns(df.withColumn("t2", F.col("t")))
    assert [(r.column_a, r.column_b) for r in same.collect()] == [("t", "t2")]
    mp = {r.column_name: r for r in profile.missing_profile(df).collect()}
    assert mp["x"].null_count == 2 and mp["x"].null_pct == 50.0 and mp["t"].distinct_count == 2


def test_approx_profile_bounds(spark, mid_dir):
    from lendwise.sources.files import read_loans

    df = read_loans(spark, mid_dir)
    exact = {r.column_name: r for r in profile.missing_profile(df).collect()}
    approx = {r.column_name: r for r in profile.missing_profile(df, exact=False).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert a.null_count == e.null_count and a.data_type == e.data_type
        if e.distinct_count <= 1000:
            assert a.distinct_count == e.distinct_count, c
        else:
            assert abs(a.distinct_count - e.distinct_count) <= 0.1 * e.distinct_count, c


def test_bucketed_running_counts_match_numpy(spark):
    from lendwise.operators import quantiles

    rng = random.Random(21)
    rows = [(rng.choice(["a", "b", None]), rng.random() * 1000) for _ in range(6000)]
    rows += [("a", 5.0)] * 500  # a hot value
    df = spark.createDataFrame(rows, "g string, x double")
    got = quantiles.exact_quantiles(df, "x", [0.1, 0.5, 0.9], ["g"])
    # force the bucketed path with a low threshold
    runs = quantiles._running_counts(df, "x", ["g"], buckets=8, bucket_above=10)
    assert runs.select("_b").distinct().count() > 1
    by_group = {}
    for r in runs.collect():
        by_group.setdefault(r.g, []).append((r.x, r._start, r._end))
    for g, items in by_group.items():
        xs = sorted(x for k, x in rows if k == g)
        for x, start, end in items:
            assert xs.index(x) == start and len(xs) - xs[::-1].index(x) == end
    expected = {(r.g, r.p): r.quantile for r in got.collect()}
    for g in ["a", "b", None]:
        xs = np.array([x for k, x in rows if k == g])
        for p in (0.1, 0.5, 0.9):
            assert math.isclose(expected[(g, p)], float(np.quantile(xs, p)), abs_tol=1e-9)


def test_histogram_display_range(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (100.0,)], "x double")
    h = {r.bin: r for r in stats.histogram(df, ["x"], bins=2, value_range=(0.0, 2.0)).collect()}
    assert (h[0].n_values, h[1].n_values, h[1].upper) == (1, 2, 2.0)


def test_profile_of_empty_table_lists_every_column(spark):
    df = spark.createDataFrame([], "a bigint, b string, c double")
    rows = {r.column_name: r for r in profile.missing_profile(df).collect()}
    assert set(rows) == {"a", "b", "c"} and all(r.null_count == 0 and r.distinct_count == 0 for r in rows.values())


def test_profile_folds_negative_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.5,), (None,)], "x double")
    r = profile.missing_profile(df).first()
    assert (r.null_count, r.distinct_count) == (1, 2)


def test_profile_options(spark):
    df = spark.createDataFrame([("a", None), ("a", 1.0), (None, 2.0)], "t string, x double")
    assert {r.column_name for r in profile.missing_profile(df, hide_complete=True).collect()} == {"t", "x"}
    full = spark.createDataFrame([("a", 1.0)], "t string, x double")
    assert profile.missing_profile(full, hide_complete=True).count() == 0
    kept = {(r.column_name, r.value): r.n_rows for r in profile.value_counts(df, ["t"]).collect()}
    dropped = {(r.column_name, r.value): r.n_rows for r in profile.value_counts(df, ["t"], dropna=True).collect()}
    assert kept == {("t", "a"): 2, ("t", None): 1} and dropped == {("t", "a"): 2}
    fractions, incomplete = profile.completeness(df)
    assert incomplete == 2 and [r.column_name for r in fractions.collect()] == ["t", "x"]


def test_constant_columns_have_no_statistics(spark):
    # 0.1 cannot be written exactly, so sums over several partitions leave a constant column a tiny variance.
    rows = spark.range(44).selectExpr("id", "0.1D AS flat", "cast(id AS double) AS rising").repartition(4, "id")
    found = {(r.column_a, r.column_b): r["corr"] for r in stats.correlation_matrix(rows, ["flat", "rising"]).collect()}
    assert found == {("flat", "flat"): None, ("flat", "rising"): None, ("rising", "flat"): None, ("rising", "rising"): 1.0}
    assert {r.flat_z for r in stats.zscore(rows, ["flat", "rising"], "id").collect()} == {None}
    assert {r.column_name for r in stats.kernel_density(rows, ["flat", "rising"], 5).collect()} == {"rising"}
