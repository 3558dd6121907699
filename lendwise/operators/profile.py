"""Column profiles of a table, computed in as few passes as possible.

Each profile is one aggregation over the table (or over a stacked form of
it), so the number of scans does not grow with the number of columns; wide
one-row results are then turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from lendwise.operators.encode import stack_columns
from lendwise.operators.modes import COUNT, top_value

FLOAT_TYPES = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN in a float column."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(df: DataFrame, c: str) -> Column:
    """The column's value, NULL where it is missing."""
    return F.when(~is_missing(df, c), F.col(c))


def _per_column(one_row: DataFrame, entries: list[Column], keep: Sequence[str] = ()) -> DataFrame:
    return one_row.select(*keep, F.explode(F.array(*entries)).alias("e")).select(*keep, "e.*")


def missing_profile(df: DataFrame, exact: bool = True, hide_complete: bool = False,
                    sketch_lg_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """column_name, null_count, null_pct, data_type, distinct_count; most incomplete first.

    exact=False estimates distinct counts with mergeable HyperLogLog sketches
    (2^lg_k buckets: about 0.8% standard error at 14) in the same single pass,
    then recounts exactly, in one more pass over just those columns, every
    column whose estimate could be at or below ``exact_below``; their value
    sets are small by that bound.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    if exact:
        out = _exact_profile(df).select(
            "column_name", "null_count", (F.lit(100.0) * F.col("null_count") / F.col("rows")).alias("null_pct"),
            "data_type", "distinct_count")
        if hide_complete:
            out = out.where(F.col("null_count") > 0)
        return out.orderBy(F.col("null_count").desc(), F.col("distinct_count").desc(), "column_name")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(is_missing(df, c)).alias(f"n{i}"))
        d = F.hll_sketch_estimate(F.hll_sketch_agg(present(df, c).cast("string"), sketch_lg_k))
        aggs.append(d.alias(f"d{i}"))
    one = df.agg(*aggs)
    if not exact:
        values = one.first().asDict()
        limit = exact_below * 1.1
        small = [i for i, _ in enumerate(cols) if values[f"d{i}"] <= limit]
        if small:
            values.update(df.agg(*[F.size(F.collect_set(present(df, cols[i]))).cast("long").alias(f"d{i}")
                                   for i in small]).first().asDict())
        schema = T.StructType([T.StructField(k, T.LongType()) for k in values])
        one = df.sparkSession.createDataFrame([tuple(values[k] for k in values)], schema)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                        F.lit(types[c]).alias("data_type"), F.col(f"d{i}").alias("distinct_count"))
               for i, c in enumerate(cols)]
    out = _per_column(one, entries, ["rows"]).select(
        "column_name", "null_count",
        (F.lit(100.0) * F.col("null_count") / F.col("rows")).alias("null_pct"),
        "data_type", "distinct_count")
    if hide_complete:
        out = out.where(F.col("null_count") > 0)
    return out.orderBy(F.col("null_count").desc(), F.col("distinct_count").desc(), "column_name")


def _exact_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type, rows, null_count, distinct_count) from one stacked aggregation.

    Every row becomes one (column, value-as-text) entry per column; counting
    entries per (column, value) gives NULLs and distinct values of every column
    with a single shuffle. Float -0.0 is folded into 0.0 first, as in numeric
    comparison.
    """
    cols = df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}

    def as_text(c: str) -> Column:
        v = present(df, c)
        if isinstance(fields[c], FLOAT_TYPES):
            v = F.when(v == 0, F.lit(0.0)).otherwise(v)
        return v.cast("string")

    entries = F.array(*[F.struct(F.lit(i).alias("i"), as_text(c).alias("v")) for i, c in enumerate(cols)])
    per_value = (df.select(F.explode(entries).alias("e")).select("e.*")
                 .groupBy("i", "v").agg(F.count(F.lit(1)).alias(COUNT)))
    per_column = per_value.groupBy("i").agg(
        F.sum(COUNT).alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col(COUNT)).otherwise(0)).alias("null_count"),
        F.count("v").alias("distinct_count"))
    # an empty table still gets one row per column
    every = df.sparkSession.range(len(cols)).select(F.col("id").cast("int").alias("i"))
    per_column = every.join(per_column, "i", "left").select(
        "i", "rows", F.coalesce("null_count", F.lit(0)).alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"))
    names = F.array(*[F.lit(c) for c in cols])
    kinds = F.array(*[F.lit(fields[c].simpleString()) for c in cols])
    return per_column.select(
        F.element_at(names, F.col("i") + 1).alias("column_name"),
        F.element_at(kinds, F.col("i") + 1).alias("data_type"),
        "rows", F.col("null_count").cast("long").alias("null_count"),
        F.col("distinct_count").cast("long").alias("distinct_count"))


def null_fractions(df: DataFrame) -> DataFrame:
    """column_name, null_count, null_fraction for every column, in one pass."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
               for i, c in enumerate(cols)]
    return _per_column(one, entries, ["rows"]).select(
        "column_name", "null_count",
        F.try_divide(F.col("null_count").cast("double"), F.col("rows")).alias("null_fraction"))


def completeness(df: DataFrame) -> tuple[DataFrame, int]:
    """Null fraction per column, most incomplete first, and the number of incomplete columns."""
    fractions = null_fractions(df).select("column_name", "null_fraction").orderBy(
        F.col("null_fraction").desc(), "column_name")
    incomplete = fractions.where(F.col("null_fraction") > 0).count()
    return fractions, incomplete


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n_values, mean, stddev (sample), min, interpolated quartiles and max per numeric column."""
    from lendwise.operators.quantiles import exact_quantiles

    aggs = []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    one = df.agg(*aggs)
    moments = _per_column(one, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_values"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min_value"),
                 F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(columns)])
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(df, c).cast("double").alias("value")) for c in columns
    ])).alias("e")).select("e.*")
    q = exact_quantiles(stacked, "value", [0.25, 0.5, 0.75], ["column_name"], interpolate=True)
    qs = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q25"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("q50"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q75"))
    return moments.join(qs, "column_name", "left").select(
        "column_name", "n_values", "mean", "stddev", "min_value", "q25", "q50", "q75", "max_value")


def text_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n_values, distinct_count, top (most frequent, smallest on ties) and top_freq per column."""
    counts = (stack_columns(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(COUNT)))
    stats = counts.groupBy("column_name").agg(
        F.sum(COUNT).alias("n_values"), F.count(F.lit(1)).alias("distinct_count"),
        top_value("value").alias("top"), F.max(COUNT).alias("top_freq"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "top",
        F.coalesce("top_freq", F.lit(0)).cast("long").alias("top_freq"))


def value_counts(df: DataFrame, columns: Sequence[str], dropna: bool = False) -> DataFrame:
    """Rows per (column, value as stored), NULL kept as its own value unless ``dropna``."""
    stacked = stack_columns(df, columns)
    if dropna:
        stacked = stacked.where(F.col("value").isNotNull())
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def case_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spellings that differ only by letter case, grouped by their upper-cased form."""
    distinct = stack_columns(df, columns).where(F.col("value").isNotNull()).distinct()
    grouped = distinct.groupBy("column_name", F.upper("value").alias("value_upper")).agg(
        F.array_sort(F.collect_list("value")).alias("spellings"))
    return grouped.select("column_name", "value_upper", "spellings",
                          F.size("spellings").cast("int").alias("n_spellings")).where(F.col("n_spellings") > 1)


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """duplicate_rows (repeats ignoring the key) and exact_duplicates (all columns).

    Counting distinct full rows, then distinct rows without the key from that,
    needs two pre-aggregated shuffles and no per-row sort.
    """
    others = [c for c in df.columns if c != key]
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COUNT))
    rest = full.groupBy(*others).agg(F.sum(COUNT).alias("rows"), F.count(F.lit(1)).alias("distinct_full"))
    return rest.agg(
        (F.sum("rows") - F.count(F.lit(1))).alias("duplicate_rows"),
        (F.sum("rows") - F.sum("distinct_full")).alias("exact_duplicates")).select(
        F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce("exact_duplicates", F.lit(0)).cast("long").alias("exact_duplicates"))


def _index_pairs(n: int, ordered: bool) -> Column:
    """Array of (i, j) index pairs built at run time: i != j if ``ordered``, else i < j.

    Generating the pairs with ``sequence`` keeps the expression small; a
    literal array of hundreds of structs is slow for the analyzer.
    """
    idx = F.sequence(F.lit(0), F.lit(n - 1))
    return F.flatten(F.transform(idx, lambda i: F.transform(
        F.filter(idx, lambda j: (j != i) if ordered else (j > i)),
        lambda j: F.struct(i.alias("i"), j.alias("j")))))


def duplicate_columns(df: DataFrame) -> DataFrame:
    """Pairs of same-typed columns equal (NULL-safely) on every row, in one pass.

    One integer aggregate per candidate pair records whether the two columns
    ever differ; the handful of flags then name the pairs that never do.
    """
    types = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    pairs = [(a, b) for i, (a, ta) in enumerate(types) for (b, tb) in types[i + 1:] if ta == tb]
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "column_a string, column_b string")
    row = df.agg(*[F.max(F.when(~F.col(a).eqNullSafe(F.col(b)), F.lit(1)).otherwise(F.lit(0))).alias(f"d{k}")
                   for k, (a, b) in enumerate(pairs)]).first()
    same = [(a, b) for k, (a, b) in enumerate(pairs) if not row[f"d{k}"]]
    return spark.createDataFrame(same, "column_a string, column_b string")


def co_missingness(df: DataFrame) -> DataFrame:
    """For each column with NULLs, how many of its NULL rows also miss each other column.

    Rows are reduced to their pattern of missing columns (a bit mask), which has
    few distinct values; the pair counts are then read off the mask counts.
    """
    cols = df.columns
    if len(cols) > 62:
        raise ValueError("at most 62 columns fit the missing-value mask")
    mask = sum((F.when(is_missing(df, c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)),
               F.lit(0)).cast("long")
    patterns = df.select(mask.alias("mask")).groupBy("mask").agg(F.count(F.lit(1)).alias(COUNT))
    names = F.array(*[F.lit(c) for c in cols])
    per_pair = patterns.select("mask", COUNT, F.explode(_index_pairs(len(cols), ordered=True)).alias("p")).select(
        "mask", COUNT, F.col("p.i").alias("i"), F.col("p.j").alias("j"))

    def has(idx: str) -> Column:
        return F.expr(f"shiftright(mask, {idx}) % 2 = 1")

    counts = per_pair.groupBy("i", "j").agg(
        F.sum(F.when(has("i"), F.col(COUNT)).otherwise(0)).alias("a_missing"),
        F.sum(F.when(has("i") & has("j"), F.col(COUNT)).otherwise(0)).alias("b_missing"))
    return counts.where(F.col("a_missing") > 0).select(
        F.element_at(names, F.col("i") + 1).alias("column_a"), F.element_at(names, F.col("j") + 1).alias("column_b"),
        F.col("a_missing").cast("long"), F.col("b_missing").cast("long"),
        (F.col("a_missing") - F.col("b_missing")).cast("long").alias("b_present"),
        (F.col("b_missing") / F.col("a_missing")).alias("share_b_missing"))


def missing_by_category(df: DataFrame, views: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows and NULL targets per category value, for several (target, category) views in one pass."""
    entries = F.array(*[
        F.struct(F.lit(t).alias("target_column"), F.lit(c).alias("category_column"),
                 F.col(c).cast("string").alias("category_value"), is_missing(df, t).alias("target_null"))
        for t, c in views])
    stacked = df.select(F.explode(entries).alias("e")).select("e.*")
    return stacked.groupBy("target_column", "category_column", "category_value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("target_null").alias("null_count"))


def encoding_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text columns with fewer distinct values than the table has rows."""
    return (_exact_profile(df.select(*columns)).where(F.col("distinct_count") < F.col("rows"))
            .select("column_name", "distinct_count").orderBy("distinct_count", "column_name"))


def mode_mean(df: DataFrame, mean_columns: Sequence[str], mode_columns: Sequence[str]) -> DataFrame:
    """Mean of each numeric column and most frequent value of each text column, as one table."""
    one = df.agg(*[F.avg(present(df, c)).alias(f"m{i}") for i, c in enumerate(mean_columns)])
    means = _per_column(one, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("double").alias("mean_value"),
                 F.lit(None).cast("string").alias("mode_value")) for i, c in enumerate(mean_columns)])
    modes = text_summary(df, mode_columns).select(
        "column_name", F.lit(None).cast("double").alias("mean_value"), F.col("top").alias("mode_value"))
    return means.unionByName(modes)

