"""The loan table as numbers for models, with one flag per category level in a single array column.

An array needs no column per level, so sources with thousands of levels are no burden for the planner. The
flags' names are saved beside the table, in array order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions import log1p
from lendwise.functions.text import slug
from lendwise.operators.encode import apply_label_codes, fit_levels
from lendwise.operators.lookup import lookup_codes
from lendwise.plans.cleaning import clean
from lendwise.plans.transform import add_features, fit_encoding_lookup
from lendwise.schema import ONE_HOT_SOURCES, TRANSFORM_LOG_COLUMNS
from lendwise.workspace import Workspace

NUMBERS = ["emp_length", "annual_inc", "annual_inc_joint", "avg_cur_bal", "tot_cur_bal", "loan_amount", "funded_amount", "term",
           "int_rate", "grade", "installment_per_month"]
CODED = ["state", "letter_grade"]


def place_flags(levels: DataFrame, sources: list[str]) -> tuple[DataFrame, int]:
    """``place`` in the array of every level but each source's first, and the array's length."""
    counts = {row.column_name: row.n for row in levels.groupBy("column_name").agg(F.max("position").alias("n")).collect()}
    start, starts = 0, []
    for source in sources:
        starts += F.lit(source), F.lit(start)
        start += counts.get(source, 0)
    place = F.create_map(*starts)[F.col("column_name")] + F.col("position") - 1
    return levels.where("position > 0").select("column_name", "level", place.alias("place")), start


def add_flags(rows: DataFrame, places: DataFrame, length: int, sources: list[str], name: str = "indicators") -> DataFrame:
    """Add the array of flags; a source's value sets one flag at most."""
    columns, found = rows.columns, []
    for i, source in enumerate(sources):
        of = places.where(F.col("column_name") == source).select(F.col("level").alias(f"_level{i}"), F.col("place").alias(f"_place{i}"))
        rows = rows.join(of, slug(F.col(source)) == F.col(f"_level{i}"), "left")
        found.append(F.coalesce(f"_place{i}", F.lit(-1)))
    flags = F.transform(F.array_repeat(F.lit(False), length), lambda _, place: F.array_contains(F.array(*found), place))
    return rows.select(*columns, flags.alias(name))


def save_model_matrix(spark: SparkSession, extract: DataFrame, folder: str, work: Workspace) -> DataFrame:
    """Build the table from raw loans and save it under ``folder``, with ``indicator_names`` (``place``, ``name``) beside it."""
    cleaned = work.materialize(clean(extract, work), "clean")
    lookup = work.materialize(fit_encoding_lookup(extract), "encoding_lookup")
    levels = work.materialize(fit_levels(cleaned, ONE_HOT_SOURCES), "levels")
    places, length = place_flags(levels, ONE_HOT_SOURCES)
    names = places.select("place", F.concat_ws("_", "column_name", "level").alias("name"))
    names.coalesce(1).sortWithinPartitions("place").write.mode("overwrite").parquet(f"{folder}/indicator_names")

    coded = apply_label_codes(add_features(cleaned), lookup_codes(lookup, CODED), CODED)
    rows = coded.withColumns({c: log1p(c) for c in TRANSFORM_LOG_COLUMNS})
    rows = rows.select("loan_id", *ONE_HOT_SOURCES, *NUMBERS, *[f"{c}_encoded" for c in CODED])
    add_flags(rows, places, length, ONE_HOT_SOURCES).write.mode("overwrite").parquet(f"{folder}/matrix")
    return spark.read.parquet(f"{folder}/matrix")
