"""Label codes and one-hot indicators, each split into a fit and an apply step.

Fitting returns a small DataFrame (a dictionary or a vocabulary); applying is
a projection or a join with it and runs no action, so the same fitted state
serves batch tables and streams.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendwise.functions.text import slug, spaced

def stack_columns(df: DataFrame, columns: Sequence[str], name: str = "column_name",
                  value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column): the column name and its value as text."""
    entries = F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns
    ])
    return df.select(*keep, F.explode(entries).alias("_s")).select(*keep, f"_s.{name}", f"_s.{value}")


def fit_label_codes(df: DataFrame, columns: Sequence[str], descending: bool = False) -> DataFrame:
    """(column, value, code): 0-based rank of each distinct non-null value, by code point.

    The window runs over distinct values only, partitioned by column.
    """
    distinct = stack_columns(df, columns, "column", "value").where(F.col("value").isNotNull()).distinct()
    order = F.col("value").desc() if descending else F.col("value").asc()
    w = Window.partitionBy("column").orderBy(order)
    return distinct.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_label_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str],
                      suffix: str = "_encoded", unseen: int = -1) -> DataFrame:
    """Add ``<col><suffix>``: the fitted code of the value; NULL and unseen values get ``unseen``."""
    out = df
    for c in columns:
        d = codes.where(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = (out.join(d, out[c] == d[f"_v_{c}"], "left")
               .withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_c_{c}"), F.lit(unseen)).cast("int"))
               .drop(f"_v_{c}", f"_c_{c}"))
    return out


def fit_levels(df: DataFrame, sources: Sequence[str],
               level_of: Callable[[Column], Column] = slug) -> DataFrame:
    """(column_name, level, position, n_rows) for every level observed in each source.

    A level is ``level_of`` the value (lower-case, blanks and hyphens as '_' by
    default); NULL gives no level. position ranks levels within a column by code point.
    """
    stacked = stack_columns(df, sources).select("column_name", level_of(F.col("value")).alias("level"))
    counts = stacked.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy("level")
    return counts.select("column_name", "level", (F.row_number().over(w) - 1).cast("int").alias("position"),
                         "n_rows")


def collect_levels(vocabulary: DataFrame) -> dict[str, list[str]]:
    """{source: [levels in order]}; each level becomes a column, so they are part of the schema."""
    levels: dict[str, list[str]] = {}
    for row in vocabulary.select("column_name", "position", "level").toLocalIterator():
        levels.setdefault(row["column_name"], []).append((row["position"], row["level"]))
    return {source: [level for _, level in sorted(found)] for source, found in sorted(levels.items())}


def indicator_name(source: str, level: str) -> str:
    return f"{source}_{level}"


def quoted(name: str) -> str:
    """A column name that may hold dots or back quotes, for ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def one_hot(df: DataFrame, levels: Mapping[str, Sequence[str]], drop_first: bool = False,
            keep_source: bool = False, level_of: Callable[[Column], Column] = slug) -> DataFrame:
    """Boolean ``<source>_<level>`` per level; NULL or unseen values give all false.

    Values whose level is the same share a column. With ``drop_first`` the
    first level of each source has no column; with ``keep_source`` the source
    column stays, as its level.
    """
    indicators = []
    for src, lvls in levels.items():
        chosen = list(lvls)[1:] if drop_first else list(lvls)
        value = level_of(F.col(src))
        indicators += [F.coalesce(value == lvl, F.lit(False)).alias(indicator_name(src, lvl))
                       for lvl in chosen]
    kept = []
    for c in df.columns:
        if c in levels:
            if keep_source:
                kept.append(level_of(F.col(c)).alias(c))
        else:
            kept.append(F.col(c))
    return df.select(*kept, *indicators)


def decode_one_hot(source: str, levels: Sequence[str], label: Callable[[str], str] | None = None) -> Column:
    """The label of the first true ``<source>_<level>`` indicator; NULL when none is true."""
    label = label or (lambda lvl: lvl.replace("_", " "))
    return F.coalesce(*[
        F.when(F.col(quoted(indicator_name(source, lvl))), F.lit(label(lvl))) for lvl in levels
    ], F.lit(None).cast("string"))


def spaced_label(c: Column | str) -> Column:
    return spaced(c)
