"""Property checks on random small tables: quantiles and fills against plain Python."""

import math
from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st

from lendwise.operators import fill
from lendwise.operators.quantiles import exact_quantiles

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_quantiles_match_numpy(spark, rows):
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, x double")
    probs = [0.25, 0.5, 0.75]
    lin = {(r.g, r.p): r.quantile for r in exact_quantiles(df, "x", probs, ["g"]).collect()}
    disc = {(r.g, r.p): r.quantile for r in exact_quantiles(df, "x", probs, ["g"], interpolate=False).collect()}
    for g in {g for g, _ in rows}:
        xs = sorted(float(v) for k, v in rows if k == g and v is not None)
        for p in probs:
            if not xs:
                assert (g, p) not in lin and (g, p) not in disc
                continue
            assert math.isclose(lin[(g, p)], float(np.quantile(xs, p)), abs_tol=1e-9)
            assert disc[(g, p)] == xs[math.ceil(p * len(xs)) - 1]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
                     min_size=1, max_size=60))
def test_group_mode_fill_matches_counting(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g int, v string")
    got = {r.id: r.v for r in fill.fill_group_mode(df, "v", ["g"]).collect()}

    def mode(values):
        c = Counter(v for v in values if v is not None)
        return min(c, key=lambda v: (-c[v], v)) if c else None

    overall = mode(v for _, v in rows)
    for i, (g, v) in enumerate(rows):
        if v is not None:
            assert got[i] == v
        else:
            group = mode(val for k, val in rows if k == g) if g is not None else None
            assert got[i] == (group if group is not None else overall)
