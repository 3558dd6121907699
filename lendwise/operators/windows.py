"""Previous-row features within groups, without putting a whole group in one task.

A plain ``lag`` over ``partitionBy(grade)`` sorts each grade in a single task,
and there are only 35 grades. Here rows are bucketed by (group keys, date),
and a bucket that is still very large is split further into ranges of the
tie-break key, cut at its approximate quantiles (so the order is kept). The
lag is taken within each bucket, and the first row of a bucket takes the last
row of the previous non-empty bucket of its group, read from a summary with
one row per bucket. The big table is shuffled once, by bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, functions as F, types as T

from lendwise.workspace import Workspace

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def _split_hot_buckets(df: DataFrame, bucket: Sequence[str], tiebreak: str, hot_rows: int, pieces: int,
                       max_hot: int) -> DataFrame:
    """Add ``_sub``: 0, or for rows of a bucket above ``hot_rows`` rows, its tie-break range."""
    if not isinstance(df.schema[tiebreak].dataType, NUMERIC):
        return df.withColumn("_sub", F.lit(0))
    sizes = df.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > hot_rows).drop("_n").limit(max_hot + 1).collect()
    if not hot or len(hot) > max_hot:
        return df.withColumn("_sub", F.lit(0))
    spark = df.sparkSession
    hot_df = spark.createDataFrame(hot, sizes.drop("_n").schema)
    cond = [df[k].eqNullSafe(hot_df[k]) for k in bucket]
    probs = [i / pieces for i in range(1, pieces)]
    cuts = (df.join(F.broadcast(hot_df), cond, "left_semi").groupBy(*bucket)
            .agg(F.percentile_approx(F.col(tiebreak).cast("double"), probs, 10000).alias("_cuts")))
    # at most ``max_hot`` buckets of ``pieces`` numbers each: a bounded broadcast
    cut_rows = spark.createDataFrame(cuts.collect(), cuts.schema)
    renamed = cut_rows.select(*[F.col(k).alias(f"_h_{k}") for k in bucket], "_cuts")
    joined = df.join(F.broadcast(renamed), [df[k].eqNullSafe(renamed[f"_h_{k}"]) for k in bucket], "left")
    sub = F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(tiebreak).cast("double"))), F.lit(0))
    return joined.withColumn("_sub", sub).drop("_cuts", *[f"_h_{k}" for k in bucket])


def previous_in_group(df: DataFrame, keys: Sequence[str], date: str, tiebreak: str,
                      carry: Mapping[str, str], ws: Workspace | None = None,
                      hot_rows: int = 2_000_000, pieces: int = 64, max_hot: int = 10000) -> DataFrame:
    """Add, for each ``src -> out`` in ``carry``, the value of ``src`` on the previous row of the group.

    Rows of a group are ordered by ``date`` (NULL first), then ``tiebreak``;
    a NULL key is a group of its own. The group's first row gets NULL. Rows
    that tie on (date, tiebreak) must be identical for the result to be fixed.
    """
    sources = list(carry)
    split = _split_hot_buckets(df, [*keys, date], tiebreak, hot_rows, pieces, max_hot)
    bucket = [*keys, date, "_sub"]
    within = Window.partitionBy(*bucket).orderBy(F.col(tiebreak).asc_nulls_first())
    lagged = split.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        *[F.lag(src).over(within).alias(f"_in_{i}") for i, src in enumerate(sources)],
    )
    last = split.groupBy(*bucket).agg(
        F.max_by(F.struct(*[F.col(s).alias(f"v{i}") for i, s in enumerate(sources)]), F.col(tiebreak))
        .alias("_last"))
    ordered = Window.partitionBy(*keys).orderBy(F.col(date).asc_nulls_first(), F.col("_sub"))
    prev = last.select(*[F.col(k).alias(f"_b_{k}") for k in bucket], F.lag("_last").over(ordered).alias("_prev"))
    if ws is not None:
        prev = ws.materialize(prev, f"previous_bucket_{'_'.join([*keys, date])}")
    cond = [lagged[k].eqNullSafe(prev[f"_b_{k}"]) for k in bucket]
    joined = lagged.join(prev, cond, "left")
    outs = [
        F.when(F.col("_rn") == 1, F.col(f"_prev.v{i}")).otherwise(F.col(f"_in_{i}")).alias(carry[src])
        for i, src in enumerate(sources)
    ]
    return joined.select(*[lagged[c] for c in df.columns], *outs)
