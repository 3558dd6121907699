"""Quality rules whose thresholds follow each language and source.

Every document is measured once. Mergeable quantile sketches (KLL) of the measures are kept per
(language, source); thin groups use the merged sketch of their language, then that of all
documents. A document is rejected when a measure lies outside its group's fence. The fence lies
beyond the quartile by three times the distance between the quartiles, or by ten times the distance
from the quartile to the outer tenth if that is more. Documents that fail two
basic rules (fewer than 20 words, or over 30% of words in repeated 8-word windows) are rejected
outright and do not enter the sketches.

Defined cases: a NULL or empty text has no words and is rejected; NULL languages and sources form
groups of their own; repeated rows are judged one by one and alike; an empty table gives no rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.llm.words import WHITE_SPACE, count_code_points, count_repeated_words, number_words
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_echoes")
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS, REPEAT_WINDOW, MAX_REPEAT_PERCENT = 20, 8, 30

#: Distance between a quartile and its fence where a group's values are equal up to the outer tenth, as with
#: symbols that most documents lack: such a group does not tell how far ordinary documents spread.
MARGINS = {"symbols_per_word": 0.25, "capital_share": 0.15, "dup_line_share": 0.5, "word_length": 2.5, "echo_share": 0.2}
QUARTILE_REACH, OUTER_REACH, OUTER = 3, 10, 0.1
#: Measures that can also be too low.
TWO_SIDED = ("word_length",)


def _count(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    numbers = number_words(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words),
            count_code_points(text.translate(None, WHITE_SPACE)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            count_repeated_words(numbers, REPEAT_WINDOW),
            len(lines),
            len(text) - len(text.translate(None, CAPITALS)),
            int((numbers[1:] == numbers[:-1]).sum()))


def _count_batch(texts: pa.Array) -> pa.Array:
    rows = [_count(text.as_py()) for text in texts]
    columns = zip(*rows) if rows else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=list(COUNTS))


def count_text(text: Column) -> Column:
    """The counts that the rules are built on, of a text column."""
    kind = f"struct<{','.join(f'{c}:bigint' for c in COUNTS)}>"
    return F.arrow_udf(_count_batch, kind)(text.cast("binary"))


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("counts.n_words"), F.lit(1))
    return {"symbols_per_word": F.col("counts.n_symbols") / words,
            "capital_share": F.col("counts.n_capitals") / F.greatest(F.col("counts.word_chars"), F.lit(1)),
            "dup_line_share": F.col("counts.n_dup_lines") / F.greatest(F.col("counts.n_lines"), F.lit(1)),
            "word_length": F.col("counts.word_chars") / words,
            "echo_share": F.col("counts.n_echoes") / words}


def _fences(sketch: str, measure: str) -> tuple[Column, Column]:
    lowest, low, high, highest = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (OUTER, 0.25, 0.75, 1 - OUTER))

    def reach(tail: Column) -> Column:
        spread = F.greatest(QUARTILE_REACH * (high - low), OUTER_REACH * tail)
        return F.when(spread > 0, spread).otherwise(F.lit(MARGINS[measure]))

    return (low - reach(low - lowest) if measure in TWO_SIDED else F.lit(float("-inf"))), high + reach(highest - high)


def fit_fences(judged: DataFrame, work: Workspace, min_documents: int = 100) -> DataFrame:
    """Lower and upper fence of each measure per (language, source).

    ``judged`` has ``lang``, ``source`` and the measures. The sketches are built once per group and
    merged upwards, so the documents are read once.
    """
    names = list(MARGINS)
    sketches = work.materialize(
        judged.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names]), "sketches")
    merged = [F.kll_merge_agg_double(m).alias(f"{m}_wide") for m in names]
    by_language = sketches.groupBy("lang").agg(F.sum("n").alias("n_wide"), *merged)
    overall = sketches.agg(*[F.kll_merge_agg_double(m).alias(m) for m in names]).first()
    by_language = by_language.withColumnRenamed("lang", "wide_lang")
    fences = sketches.join(by_language, F.col("lang").eqNullSafe(F.col("wide_lang")))
    chosen = {m: F.when(F.col("n") >= min_documents, F.col(m))
              .when(F.col("n_wide") >= min_documents, F.col(f"{m}_wide"))
              .otherwise(F.lit(overall[m])) for m in names}
    fences = fences.select("lang", "source", *[c.alias(m) for m, c in chosen.items()])
    return work.materialize(fences.select(
        F.col("lang").alias("fence_lang"), F.col("source").alias("fence_source"),
        *[edge.alias(f"{m}_{side}") for m in names for side, edge in zip(("low", "high"), _fences(m, m))]), "fences")


def judge(docs: DataFrame, carry: list[str], min_documents: int = 100) -> DataFrame:
    """Judge ``docs`` (``text``, ``lang``, ``source``).

    Returns ``row`` (the columns named in ``carry``), ``counts``, ``base_failed`` and ``kept``.
    The carried columns and counts are written once, so texts are neither shuffled nor measured twice.
    """
    work = Workspace(docs.sparkSession, name="quality")
    counted = work.materialize(docs.select(
        F.struct(*carry).alias("row"), "lang", "source", count_text(F.col("text")).alias("counts")),
        "counted")
    counted = counted.withColumn(
        "base_failed", (F.col("counts.n_words") < MIN_WORDS)
        | (100 * F.col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("counts.n_words")))
    measured = counted.withColumns(_measures())
    fences = fit_fences(measured.filter(~F.col("base_failed")), work, min_documents)
    inside = F.lit(True)
    for m in MARGINS:
        inside &= F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    joined = measured.join(fences, F.col("lang").eqNullSafe(F.col("fence_lang"))
                           & F.col("source").eqNullSafe(F.col("fence_source")), "left")
    return joined.select("row", "counts", "base_failed", *MARGINS,
                         (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    return judge(docs, docs.columns).filter("kept").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge(read_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("row.doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols",
                         "counts.n_dup_lines", "counts.n_repeat_words", "base_failed", "kept", *MARGINS)
