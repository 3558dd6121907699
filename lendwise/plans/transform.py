"""Features, encoding and the transform stage; the serving-table projection.

transform: issue month, affordability, letter grade and monthly installment;
           ascending label codes of borrower state, state and letter grade from
           the lookup; one indicator per observed category level; finally
           amounts and the installment damped with ln(1+x).
serving:   the transform stage conformed to the serving table's fixed columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.functions import letter_grade, log1p, monthly_installment, parse_issue_date
from lendwise.operators.encode import apply_label_codes, fit_label_codes, fit_levels, collect_levels, one_hot
from lendwise.operators.lookup import codes_as_lookup, grade_rules, lookup_codes, merge_lookup
from lendwise.schema import (
    LABEL_CODED_COLUMNS, ONE_HOT_SOURCES, SERVING_COLUMNS, SERVING_LEVELS, TRANSFORM_LOG_COLUMNS,
)
from lendwise.plans.cleaning import OWNERSHIP_RECODES, TYPE_RECODES, recode, cleaning_lookup
from lendwise.functions.text import slug_no_parens, tidy_lower, tidy_upper
from lendwise.workspace import Workspace


def add_features(df: DataFrame, income_is_log: bool = True) -> DataFrame:
    """month_number, salary_can_cover, letter_grade and installment_per_month.

    Affordability compares income with the loan amount in currency units. On the
    clean table income is ln(1+x), so the amount is put on the same scale;
    ln(1+x) is increasing, so the comparison is the same without undoing the log.
    """
    amount = log1p("loan_amount") if income_is_log else F.col("loan_amount")
    return df.select(
        "*",
        F.month("issue_date").alias("month_number"),
        (F.col("annual_inc") >= amount).alias("salary_can_cover"),
        letter_grade("grade").alias("letter_grade"),
        monthly_installment("loan_amount", "int_rate", "term").alias("installment_per_month"),
    )


def raw_features(df: DataFrame) -> DataFrame:
    """Date, affordability, grade and installment features of raw loans, without fills."""
    from lendwise.functions import parse_term

    d = parse_issue_date("issue_date")
    return df.select(
        "loan_id",
        F.month(d).alias("month_number"),
        F.year(d).alias("issue_year"),
        F.date_format(d, "yyyy-MM").alias("issue_m_y"),
        (F.col("annual_inc") >= F.col("loan_amount")).alias("salary_can_cover"),
        letter_grade("grade").alias("letter_grade"),
        monthly_installment("loan_amount", "int_rate", parse_term("term")).alias("installment_per_month"),
    )


def fit_encoding_lookup(extract: DataFrame) -> DataFrame:
    """The full lookup: cleaning recodes, sub-grade letters, and ascending label codes.

    Cleaning leaves borrower state, state and grade unchanged, so the codes are
    fitted on the raw extract directly, reading only those columns.
    """
    spark = extract.sparkSession
    coded = extract.select("addr_state", "state", letter_grade("grade").alias("letter_grade"))
    codes = codes_as_lookup(fit_label_codes(coded, LABEL_CODED_COLUMNS))
    rules = merge_lookup(cleaning_lookup(extract), grade_rules(spark))
    return merge_lookup(rules, codes)


def tidy_sources(df: DataFrame) -> DataFrame:
    """Category sources as the cleaning leaves them (ownership upper-cased with 'ANY' as
    'OTHER', type lower-cased with 'joint app' as 'joint'); other sources as stored."""
    return df.withColumns({
        "home_ownership": recode(tidy_upper("home_ownership"), OWNERSHIP_RECODES),
        "type": recode(tidy_lower("type"), TYPE_RECODES),
    })


def transform(clean: DataFrame, lookup: DataFrame, levels: Mapping[str, Sequence[str]],
              drop_first: bool = False) -> DataFrame:
    """The transform stage on clean rows, with a fitted lookup and one-hot vocabulary."""
    feats = add_features(clean)
    coded = apply_label_codes(feats, lookup_codes(lookup, LABEL_CODED_COLUMNS), LABEL_CODED_COLUMNS)
    encoded = one_hot(coded, levels, drop_first=drop_first)
    return encoded.withColumns({c: log1p(c) for c in TRANSFORM_LOG_COLUMNS})


def fit_vocabulary(clean: DataFrame, sources: Sequence[str] = ONE_HOT_SOURCES) -> dict[str, list[str]]:
    return collect_levels(fit_levels(clean, sources))


def fixed_indicators() -> list[Column]:
    """The serving table's indicators. They need no vocabulary: a level is matched on the value's slug
    without parentheses, and one that the data lacks gives an all-false column."""
    return [F.coalesce(slug_no_parens(source) == level, F.lit(False)).alias(f"{source}_{level}")
            for source, levels in SERVING_LEVELS.items() for level in levels]


def serving_rows(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clean rows with features, label codes and indicators in the serving table's columns."""
    coded = apply_label_codes(add_features(clean), lookup_codes(lookup, LABEL_CODED_COLUMNS), LABEL_CODED_COLUMNS)
    rows = coded.select("*", *fixed_indicators()).withColumns({c: log1p(c) for c in TRANSFORM_LOG_COLUMNS})
    return rows.select(*SERVING_COLUMNS)


def run_transform_stage(spark: SparkSession, stage_dir: str, extract: DataFrame,
                        ws: Workspace | None = None) -> tuple[DataFrame, DataFrame]:
    """Read the saved clean stage, transform it, save data and lookup; fail if the clean stage is missing."""
    from lendwise.sources.files import write_csv, write_parquet
    from lendwise.workspace import path_exists

    base = stage_dir.rstrip("/")
    if not path_exists(spark, f"{base}/clean/_SUCCESS"):
        raise FileNotFoundError(f"clean stage output missing under {base}; run the clean stage first")
    ws = ws or Workspace(spark, name="transform")
    clean = spark.read.parquet(f"{base}/clean")
    lookup = ws.materialize(fit_encoding_lookup(extract), "encoding_lookup")
    out = transform(clean, lookup, fit_vocabulary(clean))
    write_parquet(out, f"{base}/transformed")
    write_csv(lookup.coalesce(1), f"{base}/lookup")
    return spark.read.parquet(f"{base}/transformed"), lookup

