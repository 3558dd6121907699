"""Distribution statistics: correlations, histograms, kernel densities, z-scores.

All of them aggregate in Spark; only per-column constants (a handful of
numbers per column) ever reach the driver or get broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from lendwise.operators.modes import COUNT
from lendwise.operators.profile import present


def numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The columns as doubles (flags as 1/0), NaN read as NULL."""
    out = []
    for c in columns:
        col = present(df, c)
        if df.schema[c].dataType.simpleString() == "boolean":
            col = col.cast("int")
        out.append(col.cast("double").alias(c))
    return out


def numeric_view(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*numeric_columns(df, columns))


def _varies(column: str) -> Column:
    """Whether a column has two different values; rounding can leave a constant one a small variance."""
    return F.min(column) < F.max(column)


def _pearson(sxy: Column, sxx: Column, syy: Column, varied: Column) -> Column:
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(varied & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, each over rows where both values are present.

    Each row is unfolded into one entry per unordered column pair (built at run
    time from index sequences) and the co-moments are aggregated per pair, which
    stays in generated code however many columns there are. Both orders of a
    pair read the same value, so the matrix is exactly symmetric. NULL when
    fewer than two rows or a zero variance; the diagonal is 1 where defined.
    """
    num = numeric_view(df, columns)
    n = len(columns)
    values = F.array(*[F.col(c) for c in columns])
    idx = F.sequence(F.lit(0), F.lit(n - 1))
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(F.filter(idx, lambda j: j >= i), lambda j: F.struct(
        i.alias("i"), j.alias("j"), F.element_at(values, j + 1).alias("x"), F.element_at(values, i + 1).alias("y")))))
    present_pairs = num.select(F.explode(pairs).alias("e")).select("e.*").where("x IS NOT NULL AND y IS NOT NULL")
    moments = present_pairs.groupBy("i", "j").agg(
        (_varies("x") & _varies("y")).alias("varied"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    names = F.array(*[F.lit(c) for c in columns])
    r = _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("varied"))
    corr = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    a, b = F.element_at(names, F.col("i") + 1), F.element_at(names, F.col("j") + 1)
    both = F.array(F.struct(a.alias("column_a"), b.alias("column_b"), corr.alias("corr")),
                   F.struct(b.alias("column_a"), a.alias("column_b"), corr.alias("corr")))
    out = moments.select(F.explode(both).alias("e")).select("e.*").dropDuplicates(["column_a", "column_b"])
    # pairs whose columns are never both present still get a row, with NULL
    grid = df.sparkSession.range(1).select(F.explode(F.flatten(F.transform(idx, lambda i: F.transform(
        idx, lambda j: F.struct(F.element_at(names, i + 1).alias("column_a"),
                                F.element_at(names, j + 1).alias("column_b")))))).alias("g")).select("g.*")
    return grid.join(out, ["column_a", "column_b"], "left")


def rank_correlations(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Each column's correlation with ``target``, ranked from 1 by correlation descending (NULLs last)."""
    from pyspark.sql import Window

    m = correlation_matrix(df, list(dict.fromkeys([target, *columns])))
    one = m.where(F.col("column_a") == target).where(F.col("column_b").isin(*columns))
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_b"))
    return one.select(F.col("column_b").alias("column_name"), "corr",
                      F.row_number().over(w).cast("int").alias("rank"))


def stack_numeric(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column_name, value) with non-null double values."""
    num = df.select(*keep, *numeric_columns(df, columns))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                        for c in columns])
    return (num.select(*keep, F.explode(entries).alias("e")).select(*keep, "e.*")
            .where(F.col("value").isNotNull()))


def binned_counts(values: DataFrame, group: str, bounds: DataFrame, bins: int) -> DataFrame:
    """Equal-width bin counts of ``value`` per ``group``, empty bins included.

    ``bounds`` holds (group, lo, hi), one row per group, so broadcasting it is
    bounded by the number of groups. A value falls in bin
    min(bins - 1, floor((v - lo) * bins / (hi - lo))); when lo = hi there is one bin.
    """
    b = F.broadcast(bounds)
    width_ok = F.col("hi") > F.col("lo")
    binned = values.join(b, group).select(
        group,
        F.when(width_ok, F.greatest(F.lit(0), F.least(F.lit(bins - 1), F.floor(  # rounding may leave a mean below lo
            (F.col("value") - F.col("lo")) * bins / (F.col("hi") - F.col("lo")))))).otherwise(F.lit(0))
        .cast("int").alias("bin"))
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("n_values"))
    grid = bounds.select(group, "lo", "hi", F.explode(F.sequence(
        F.lit(0), F.when(width_ok, F.lit(bins - 1)).otherwise(F.lit(0)))).alias("bin"))
    span = F.col("hi") - F.col("lo")
    return grid.join(counts, [group, "bin"], "left").select(
        group, F.col("bin").cast("int").alias("bin"),
        F.when(width_ok, F.col("lo") + F.col("bin") * span / bins).otherwise(F.col("lo")).alias("lower"),
        F.when(width_ok, F.col("lo") + (F.col("bin") + 1) * span / bins).otherwise(F.col("hi")).alias("upper"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20,
              value_range: tuple[float, float] | None = None) -> DataFrame:
    """Equal-width bin counts per column between its minimum and maximum.

    With ``value_range`` (lo, hi) only values inside it are counted, on bins
    spanning exactly that range (a display window on a skewed column).
    """
    values = stack_numeric(df, columns)
    if value_range is None:
        bounds = values.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    else:
        lo, hi = (float(v) for v in value_range)
        if not hi > lo:
            raise ValueError("value_range needs lo < hi")
        values = values.where(F.col("value").between(lo, hi))
        bounds = df.sparkSession.range(1).select(
            F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"),
            F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
    return binned_counts(values, "column_name", bounds, bins)


def kernel_density(df: DataFrame, columns: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from minimum to maximum, Scott's bandwidth.

    Values are first reduced to (value, count); each distinct value then adds
    its weighted kernel to every grid point, summed with partial aggregation.
    """
    values = stack_numeric(df, columns)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.where((F.col("lo") < F.col("hi")) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(COUNT))
    grid_x = F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1)
    spread = counts.join(F.broadcast(stats), "column_name").select(
        "column_name", "value", COUNT, "n", "h", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    z = (grid_x - F.col("value")) / F.col("h")
    kernel = F.col(COUNT) * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    sums = spread.groupBy("column_name", "k").agg(F.sum(kernel).alias("_sum"))
    return sums.join(F.broadcast(stats), "column_name").select(
        "column_name", F.col("k").cast("int").alias("k"), grid_x.alias("x"),
        (F.col("_sum") / (F.col("n") * F.col("h"))).alias("density"))


def zscore(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """|x - mean| / sample deviation per row and column; NULL where x or the deviation is NULL or 0.

    The means and deviations are fitted in one aggregation and applied as
    constants, so the per-row step is a plain projection.
    """
    num = numeric_view(df, columns)
    fitted = num.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                     *[F.when(_varies(c), F.stddev_samp(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = [F.col(key)]
    base = df.select(key, *[present(df, c).cast("double").alias(c) for c in columns])
    for i, c in enumerate(columns):
        m, s = fitted[f"m{i}"], fitted[f"s{i}"]
        if m is None or s is None or s == 0:
            out.append(F.lit(None).cast("double").alias(f"{c}_z"))
        else:
            out.append(F.abs((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{c}_z"))
    return base.select(*out)
