"""Row selection, ordering, sampling and dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def filter_optional(df: DataFrame, column: str, choice) -> DataFrame:
    """Keep rows whose ``column`` equals ``choice``; NULL, empty or 'all' (any case) keeps every row."""
    if choice is None or str(choice).strip() == "" or str(choice).strip().lower() == "all":
        return df
    return df.where(F.col(column) == F.lit(choice))


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first n rows of ``order`` numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of n rows
    per partition; only the n-row result is numbered.
    """
    limited = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return limited.withColumn(position, F.row_number().over(w).cast("int"))


def sample_rows(df: DataFrame, fraction: float, seed: int, identity: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its identity.

    The decision depends only on the row (or its identity columns) and the seed,
    so the sample does not change with partitioning or task retries.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = [F.col(c) for c in (identity or df.columns)]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return df.where(u < F.lit(float(fraction)))


def enrich_with_default(df: DataFrame, dim: DataFrame, key: str, dim_key: str, value: str,
                        default: str) -> DataFrame:
    """Add ``value`` from ``dim`` where ``dim_key`` equals ``key``, else ``default``.

    The dimension is reduced to one row per key first (the smallest value wins),
    so a repeated key can never duplicate fact rows.
    """
    one_per_key = dim.where(F.col(dim_key).isNotNull()).groupBy(dim_key).agg(F.min(value).alias("_dim_value"))
    joined = df.join(one_per_key, df[key] == one_per_key[dim_key], "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(F.col("_dim_value"), F.lit(default)).alias(value))


def conform_to_schema(df: DataFrame, schema) -> DataFrame:
    """Project rows onto a target schema, in its order and types; absent columns become typed NULL."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def normalize_name(name: str, hyphens: bool = False) -> str:
    out = name.strip().lower().replace(" ", "_")
    return out.replace("-", "_") if hyphens else out


def normalize_column_names(df: DataFrame, hyphens: bool = False) -> DataFrame:
    """Lower-case names with blanks as '_' (and hyphens too, if asked): 'Loan Id' -> 'loan_id'.

    Raises if two columns would get the same name.
    """
    names = [normalize_name(c, hyphens) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"normalized column names collide: {clashes}")
    return df.toDF(*names)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """The numeric, text, boolean or date columns of a table."""
    from pyspark.sql import types as T

    kinds = {
        "numeric": (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType),
        "text": (T.StringType,),
        "boolean": (T.BooleanType,),
        "date": (T.DateType, T.TimestampType),
    }
    if kind not in kinds:
        raise ValueError(f"kind must be one of {sorted(kinds)}")
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, kinds[kind])])


def sample_count(df: DataFrame, n: int, seed: int, identity: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows chosen by a seeded hash order (all rows if fewer): a per-partition top-n, then a merge."""
    cols = [F.col(c) for c in (identity or df.columns)]
    return df.orderBy(F.xxhash64(F.lit(int(seed)), *cols)).limit(n)
