"""Missing-value filling.

Group statistics are fitted with an aggregation, written to the workspace
(which bounds lineage and lets Spark see their real size), and joined back on
the group keys. Rows with a NULL key belong to no group. Present values are
never replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from lendwise.operators import modes
from lendwise.operators.quantiles import exact_quantiles
from lendwise.workspace import Workspace

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def _keep_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in columns])


def _attach(df: DataFrame, stats: DataFrame, keys: Sequence[str], ws: Workspace | None,
            name: str) -> DataFrame:
    if ws is not None:
        stats = ws.materialize(stats, name)
    return df.join(stats, on=list(keys), how="left")


def fill_group_mode(df: DataFrame, column: str, keys: Sequence[str], ws: Workspace | None = None,
                    fallback: bool = True, many_groups: bool = False) -> DataFrame:
    """Fill NULLs of ``column`` with the most frequent value of rows sharing ``keys``.

    A row whose group has no value, or whose key is NULL, takes the most
    frequent value of the whole table (when ``fallback``). Ties: smallest value.

    With a workspace the (keys, value) counts are written once and serve both
    the group modes and the overall mode. Spark broadcasts the modes when they are
    small. Where the groups grow with the table, pass ``many_groups``: then only
    rows that lack a value are joined, and the others are not shuffled. This reads
    the table twice.
    """
    counts = modes.value_counts(df, column, keys)
    if ws is not None:
        counts = ws.materialize(counts, f"counts_{column}_by_{'_'.join(keys)}")
    group = modes.group_modes(counts, column, keys, "_group_mode")
    overall = modes.overall_mode(counts, column) if fallback else None
    lacking = df.where(F.col(column).isNull()) if many_groups else df
    filled = _keep_order(lacking.join(group, on=list(keys), how="left").withColumn(column, F.coalesce(column, "_group_mode")), df.columns)
    if many_groups:
        filled = df.where(F.col(column).isNotNull()).union(filled)
    return filled.withColumn(column, F.coalesce(F.col(column), F.lit(overall).cast(df.schema[column].dataType)))


def fill_group_mean(df: DataFrame, column: str, keys: Sequence[str],
                    ws: Workspace | None = None) -> DataFrame:
    """Fill NULLs with the mean of the group's non-null values; an empty group stays NULL."""
    stats = (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(F.avg(column).alias("_group_mean"))
    )
    for k in keys:
        stats = stats.where(F.col(k).isNotNull())
    joined = _attach(df, stats, keys, ws, f"mean_{column}_by_{'_'.join(keys)}")
    return _keep_order(joined.withColumn(column, F.coalesce(column, "_group_mean")), df.columns)


def fill_group_median(df: DataFrame, column: str, keys: Sequence[str],
                      ws: Workspace | None = None) -> DataFrame:
    """Fill NULLs with the group's exact median (mean of the middle two for even counts)."""
    stats = exact_quantiles(df, column, [0.5], keys, interpolate=True, alias="_group_median")
    stats = stats.drop("p")
    for k in keys:
        stats = stats.where(F.col(k).isNotNull())
    joined = _attach(df, stats, keys, ws, f"median_{column}_by_{'_'.join(keys)}")
    return _keep_order(joined.withColumn(column, F.coalesce(column, "_group_median")), df.columns)


def fill_from_column(df: DataFrame, column: str, source: str) -> DataFrame:
    """Fill NULLs of ``column`` from ``source`` on the same row."""
    return df.withColumn(column, F.coalesce(column, source))


def fill_with_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs of each named column with a constant, keeping the column type."""
    exprs = []
    for f in df.schema.fields:
        if f.name in values and values[f.name] is not None:
            exprs.append(F.coalesce(F.col(f.name), F.lit(values[f.name]).cast(f.dataType)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def fit_fill_by_type(df: DataFrame, columns: Sequence[str] | None = None) -> dict:
    """Fill values by type: 0 for numeric columns, the most frequent value for the rest."""
    columns = list(columns) if columns is not None else df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if isinstance(fields[c], NUMERIC_TYPES)]
    others = [c for c in columns if c not in numeric]
    values: dict = {c: 0 for c in numeric}
    values.update(modes.column_modes(df, others))
    return values


def fill_by_type(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill every NULL: numbers with 0, text and flags with their column's most frequent value."""
    return fill_with_values(df, fit_fill_by_type(df, columns))
