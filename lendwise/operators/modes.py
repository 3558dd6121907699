"""Most frequent values, computed as a count followed by a pick.

``mode()`` buffers every distinct value of a group in one hash map; counting
first (with map-side partial aggregation) and then picking the top row per
group keeps memory bounded by the number of distinct (group, value) pairs and
copes with hot values. Ties go to the smallest value (code point order for
text, false before true for flags).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

COUNT = "_n"


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per (keys..., non-null value)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count(F.lit(1)).alias(COUNT))
    )


def top_value(value: str, count: str = COUNT) -> Column:
    """Aggregate: the value with the largest count, the smallest value on ties."""
    return F.min_by(F.col(value), F.struct((-F.col(count)).alias("c"), F.col(value).alias("v")))


def group_modes(counts: DataFrame, column: str, keys: Sequence[str], alias: str) -> DataFrame:
    """One row per non-null key tuple with its most frequent value."""
    kept = counts
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(top_value(column).alias(alias))


def overall_mode(counts: DataFrame, column: str):
    """The most frequent value over all groups of a ``value_counts`` table, as a Python value."""
    totals = counts.groupBy(column).agg(F.sum(COUNT).alias(COUNT))
    row = totals.agg(top_value(column).alias("m")).first()
    return None if row is None else row["m"]


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value of each column, in one pass over ``df``.

    Columns are stacked into (column, value) entries so that one aggregation
    serves all of them: text and flags as text (so 'false' sorts before
    'true'), numbers as doubles (so ties go to the numerically smallest).
    Returns {column: value or None}, values in the column's Python type.
    """
    if not columns:
        return {}
    types = dict(df.dtypes)

    def is_text(c: str) -> bool:
        return types[c] in ("string", "boolean")

    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c).cast("string") if is_text(c) else F.lit(None).cast("string")).alias("t"),
            (F.lit(None).cast("double") if is_text(c) else F.col(c).cast("double")).alias("x"),
        )
        for c in columns
    ]
    stacked = (
        df.select(F.explode(F.array(*entries)).alias("s"))
        .select("s.*")
        .where(F.col("t").isNotNull() | F.col("x").isNotNull())
    )
    counts = stacked.groupBy("column_name", "t", "x").agg(F.count(F.lit(1)).alias(COUNT))
    order = F.struct((-F.col(COUNT)).alias("c"), F.col("x"), F.col("t"))
    picked = {
        r["column_name"]: (r["t"], r["x"])
        for r in counts.groupBy("column_name")
        .agg(F.min_by(F.struct("t", "x"), order).alias("m"))
        .select("column_name", "m.t", "m.x")
        .collect()
    }
    result = {}
    for c in columns:
        t, x = picked.get(c, (None, None))
        if t is None and x is None:
            result[c] = None
        elif types[c] == "boolean":
            result[c] = t == "true"
        elif is_text(c):
            result[c] = t
        elif types[c] in ("bigint", "int", "smallint", "tinyint"):
            result[c] = int(x)
        else:
            result[c] = float(x)
    return result
