"""Exact and approximate quantiles.

Exact quantiles are computed from a (keys, value) -> count table, so a group
costs one row per distinct value rather than one per row, and the running
count is a window over those distinct values (spilling to disk if a group has
very many). Linear interpolation follows the usual definition: position
p*(n-1) in the sorted values; the discrete form is the smallest value with at
least p*n values at or below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from lendwise.operators.modes import COUNT


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _running_counts(df: DataFrame, value: str, keys: Sequence[str], buckets: int = 64,
                    max_bucketed_groups: int = 10000, bucket_above: int = 50000) -> DataFrame:
    """(keys, value, count, _start, _end, _total): each distinct value's 0-based rank range in its group.

    The running count is computed per value bucket rather than per group:
    buckets are cut at approximate quantiles of each group's distinct values,
    each bucket gets its offset from the small table of bucket totals, and the
    ordered window runs within a bucket. A task then holds about 1/``buckets``
    of a group's distinct values, however large the group. The cut points
    (63 numbers per group) are collected and broadcast only when there are at
    most ``max_bucketed_groups`` groups; beyond that, groups are many and small
    and the window runs per group. When no group has more than
    ``bucket_above`` distinct values, one window per group is cheap and is used.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias(COUNT))
    )
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(*keys).agg(F.percentile_approx(F.col(value), probs, 10000).alias("_cuts"),
                                     F.count(F.lit(1)).alias("_distinct"))
    found = cuts.limit(max_bucketed_groups + 1).collect()
    if len(found) > max_bucketed_groups or all(r["_distinct"] <= bucket_above for r in found):
        ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        return (counts.withColumn("_end", F.sum(COUNT).over(ordered))
                .withColumn("_total", F.sum(COUNT).over(Window.partitionBy(*keys)))
                .withColumn("_start", F.col("_end") - F.col(COUNT)))
    elif not keys:
        edges = found[0]["_cuts"] if found and found[0]["_cuts"] is not None else []
        bucketed = counts.withColumn("_b", F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]).cast(
            "array<double>"), lambda c: c < F.col(value))) if edges else F.lit(0))
    else:
        small = df.sparkSession.createDataFrame(found, cuts.schema).drop("_distinct")
        bucketed = _null_safe_join(counts, F.broadcast(small), keys, "left")
        bucketed = bucketed.withColumn("_b", F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(value))),
                                                        F.lit(0))).drop("_cuts")
    within = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.withColumn("_local_end", F.sum(COUNT).over(within))
    totals = bucketed.groupBy(*keys, "_b").agg(F.sum(COUNT).alias("_bucket_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_bucket_n").over(Window.partitionBy(*keys)).alias("_total"))
    ranged = _null_safe_join(local, offsets, [*keys, "_b"])
    return (ranged.withColumn("_end", F.col("_offset") + F.col("_local_end"))
            .withColumn("_start", F.col("_end") - F.col(COUNT)))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (),
                    interpolate: bool = True, alias: str = "quantile") -> DataFrame:
    """One row per (keys..., p) with the exact quantile of ``value``.

    interpolate=True: value at 0-based position p*(n-1), linearly interpolated.
    interpolate=False: smallest value whose 1-based rank reaches ceil(p*n).
    """
    runs = _running_counts(df, value, keys).withColumn(
        "p", F.explode(F.array(*[F.lit(float(p)) for p in probs]))
    )
    v = F.col(value).cast("double")
    if interpolate:
        pos = F.col("p") * (F.col("_total") - 1)
        runs = runs.withColumn("_lo", F.floor(pos)).withColumn("_hi", F.ceil(pos)).withColumn(
            "_frac", pos - F.floor(pos))
        has_lo = (F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("_end"))
        has_hi = (F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("_end"))
        picked = runs.where(has_lo | has_hi).groupBy(*keys, "p").agg(
            F.max(F.when(has_lo, v)).alias("_vlo"),
            F.max(F.when(has_hi, v)).alias("_vhi"),
            F.max("_frac").alias("_frac"),
        )
        q = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
        return picked.select(*keys, "p", q.alias(alias))
    rank = F.ceil(F.col("p") * F.col("_total"))
    hit = (F.col("_start") < rank) & (rank <= F.col("_end"))
    return runs.where(hit).select(*keys, "p", v.alias(alias))


def exact_quantile_values(df: DataFrame, value: str, probs: Sequence[float],
                          interpolate: bool = True) -> list:
    """Whole-table exact quantiles as Python floats, in the order of ``probs``."""
    rows = {r["p"]: r["quantile"] for r in exact_quantiles(df, value, probs, (), interpolate).collect()}
    return [rows.get(float(p)) for p in probs]


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     relative_error: float = 0.01) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna) with a rank error of ``relative_error * n``.

    Values come from the data; one pass, a sketch of fixed size per task.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    arr = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    return (
        df.agg(arr.alias("_q"))
        .select(F.posexplode("_q").alias("_i", "_v"))
        .select(
            F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
            F.col("_v").alias("quantile"),
        )
    )
