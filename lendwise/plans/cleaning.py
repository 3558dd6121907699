"""Tidying and the batch cleaning stage.

tidy:   parse dates and terms, normalize case and edge white space, merge type
        spellings; fills nothing.
clean:  tidy, fill titles by (grade, home ownership), rates by grade mean,
        joint income from income, lengths by (title, income); parse lengths,
        recode 'ANY' ownership to 'OTHER', damp incomes and balances with ln(1+x).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.functions import (
    log1p, parse_emp_length, parse_issue_date, parse_term, tidy_lower, tidy_upper,
)
from lendwise.operators.fill import fill_from_column, fill_group_mean, fill_group_mode
from lendwise.schema import CLEAN_COLUMNS, CLEAN_LOG_COLUMNS
from lendwise.workspace import Workspace

# Whole-value recodes of the cleaning stage: (column, original, replacement).
TYPE_RECODES = {"joint app": "joint"}
OWNERSHIP_RECODES = {"ANY": "OTHER"}
EMP_LENGTH_RECODES = {"< 1 year": "0", "10+ years": "10"}


def recode(col: Column, mapping: dict) -> Column:
    """Replace whole values: each key of ``mapping`` by its value; other values are kept."""
    expr = col
    for original, replacement in mapping.items():
        expr = F.when(col == original, F.lit(replacement)).otherwise(expr)
    return expr


def tidy(df: DataFrame) -> DataFrame:
    """Tidy the raw extract in one projection; column order and count are kept."""
    replaced = {
        "emp_title": tidy_lower("emp_title"),
        "type": recode(tidy_lower("type"), TYPE_RECODES),
        "description": tidy_lower("description"),
        "home_ownership": tidy_upper("home_ownership"),
        "term": parse_term("term"),
        "issue_date": parse_issue_date("issue_date"),
    }
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns])


def clean(df: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """The cleaning stage on a raw extract (NaN already read as NULL).

    Fills run in a fixed order because each one can see the previous: titles
    first, then rates, joint incomes, and lengths grouped by the filled titles.
    Length modes are taken on the text, before it is parsed. Fills are done on
    currency amounts and the logs taken last, which is the same as grouping on
    the logged income since ln(1+x) is one-to-one.
    """
    out = tidy(df)
    out = fill_group_mode(out, "emp_title", ["grade", "home_ownership"], ws)
    out = fill_group_mean(out, "int_rate", ["grade"], ws)
    out = fill_from_column(out, "annual_inc_joint", "annual_inc")
    out = fill_group_mode(out, "emp_length", ["emp_title", "annual_inc"], ws, many_groups=True)
    replaced = {
        "emp_length": parse_emp_length("emp_length", under_one=0),
        "home_ownership": recode(F.col("home_ownership"), OWNERSHIP_RECODES),
        **{c: log1p(c) for c in CLEAN_LOG_COLUMNS},
    }
    return out.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in CLEAN_COLUMNS])


def cleaning_lookup(df: DataFrame) -> DataFrame:
    """(column, original, imputed) for each recode the cleaning stage applies to some row.

    Filled lengths are modes of present lengths, so a length text occurs after
    filling exactly when it occurs before; this needs one small aggregation over
    two raw columns instead of a second run of the cleaning.
    """
    flags = df.agg(
        *[F.max(F.coalesce(F.col("emp_length") == k, F.lit(False))).alias(f"len{i}")
          for i, k in enumerate(EMP_LENGTH_RECODES)],
        *[F.max(F.coalesce(tidy_upper("home_ownership") == k, F.lit(False))).alias(f"own{i}")
          for i, k in enumerate(OWNERSHIP_RECODES)],
    )
    triples = [("emp_length", k, v, f"len{i}") for i, (k, v) in enumerate(EMP_LENGTH_RECODES.items())]
    triples += [("home_ownership", k, v, f"own{i}") for i, (k, v) in enumerate(OWNERSHIP_RECODES.items())]
    entries = F.array(*[
        F.when(F.col(flag), F.struct(F.lit(c).alias("column"), F.lit(o).alias("original"),
                                     F.lit(i).alias("imputed")))
        for c, o, i, flag in triples
    ])
    out = flags.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    return out.select(F.col("column").cast("string"), F.col("original").cast("string"),
                      F.col("imputed").cast("string"))


def run_clean_stage(spark: SparkSession, extract: DataFrame, out_dir: str,
                    ws: Workspace | None = None) -> DataFrame:
    """Clean ``extract``, replace ``<out_dir>/clean`` (Parquet) and ``<out_dir>/clean_lookup`` (CSV).

    Returns the clean table read back from its Parquet output.
    """
    from lendwise.sources.files import write_csv, write_parquet

    ws = ws or Workspace(spark, name="clean")
    data_path = f"{out_dir.rstrip('/')}/clean"
    lookup_path = f"{out_dir.rstrip('/')}/clean_lookup"
    write_parquet(clean(extract, ws), data_path)
    write_csv(cleaning_lookup(extract).coalesce(1), lookup_path)
    return spark.read.parquet(data_path)
