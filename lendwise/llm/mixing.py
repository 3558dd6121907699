"""Mix sources to target weights, in words, and deal the mix out to shards.

1. Sources, by code point with NULL last, weigh 1, 2, 3, 1, 2, 3, ... and share the words of the whole
   corpus. A source gives at most three times its own words; the excess goes to the others by weight.
2. A source's documents fall into blocks by a seeded hash, which puts them in random order. A target is
   met by whole passes over all blocks and a last pass that ends in the block where the target is
   reached; there, documents are taken while they fit, passing over those that are too long.
3. A splitting tree deals the drawn blocks to the shards. It starts from the number of blocks of every
   source and halves it again and again: the left half's share of each source is a draw from the
   multivariate hypergeometric distribution, as if all blocks were shuffled and cut. Only counts move,
   and every drawn block lands in exactly one shard.
4. A shard takes its blocks, no two shards the same, and shuffles their documents locally.

Everything uses DataFrame functions. Random numbers are hashes of a seed, so reruns agree.

Defined cases: a NULL text has no words and takes no part in the totals; documents without words follow
their block; equal rows share a block and are drawn alike; an empty table, or one without words, gives
targets of 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lendwise.llm.words import WORD_PATTERN
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace

MOST_PASSES = 3
WEIGHTS = 3  # weights run from 1 to this and start again
BLOCK_WORDS = 1 << 18
FILL_TURNS = 4
SHARD_WORDS = 1 << 24


def source_targets(sizes: DataFrame) -> DataFrame:
    """Weight and target of each source from ``source`` and ``source_size``, one row each."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(ordered) - 1
    weighed = sizes.select("source", "source_size", number.alias("source_number"),
                           (number % WEIGHTS + 1).alias("weight"), (MOST_PASSES * F.col("source_size")).alias("most"))
    # Sources reach their limit in this order as the words given per weight rise.
    rising = Window.orderBy(F.col("most") / F.col("weight"), "source_number")
    everything = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighed.withColumn("level", (F.sum("source_size").over(everything) - before) / left)
    free = F.when(F.col("most") / F.col("weight") >= F.col("level"), F.col("level"))
    return (leveled.withColumn("per_weight", F.max(free).over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("per_weight")))
            .withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS)))
            .select("source", "source_number", "source_size", "weight", "target", "n_blocks"))


def _draw_left(seed: int) -> Column:
    """Blocks of each source that go left when half of a node's blocks do.

    Goes through the blocks one by one; each goes left with the chance (places left) / (blocks left).
    """
    chance = f"pmod(xxhash64({seed}, node, depth, q.source_number, i), 1000000007) / 1000000007D"
    one_source = f"""aggregate(if(q.blocks > 0, sequence(1L, q.blocks), cast(array() as array<bigint>)),
        named_struct('blocks', s.blocks, 'places', s.places),
        (t, i) -> named_struct('blocks', t.blocks - 1L,
                               'places', t.places - if({chance} * t.blocks < t.places, 1L, 0L)))"""
    return F.expr(f"""aggregate(quotas,
        named_struct('blocks', total, 'places', total div 2, 'left', cast(array() as array<bigint>)),
        (s, q) -> transform(array({one_source}), r -> named_struct('blocks', r.blocks, 'places', r.places,
                                                                 'left', array_append(s.left, s.places - r.places)))[0],
        s -> s.left)""")


def split_quotas(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal ``blocks`` of each ``source_number`` to 2 ** ``depth`` shards of equal size, at random.

    Returns ``shard``, ``source_number`` and ``blocks``.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_number", F.col("blocks").cast("long").alias("blocks"))))
                       .alias("quotas")).select(F.lit(0).cast("long").alias("node"), "quotas")
    for level in range(depth):
        if level % 4 == 3:
            nodes = nodes.repartition("node")
        nodes = (nodes.withColumn("depth", F.lit(level))
                 .withColumn("total", F.expr("aggregate(quotas, 0L, (s, q) -> s + q.blocks)"))
                 .withColumn("left", _draw_left(seed)))
        side = lambda blocks: (f"transform(quotas, (q, i) -> named_struct('source_number', q.source_number, "
                               f"'blocks', {blocks}))")
        nodes = nodes.select(F.expr(f"""explode(array(
            named_struct('node', node * 2, 'quotas', {side('left[i]')}),
            named_struct('node', node * 2 + 1, 'quotas', {side('q.blocks - left[i]')})))""").alias("n")).select("n.*")
    return nodes.select(F.col("node").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*")


def _last_pass(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """How each block is drawn: ``passes`` whole ones, and ``room``, the words a last, partial one takes."""
    before = Window.partitionBy("source_number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    room = rest - F.coalesce(F.sum("words").over(before), F.lit(0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (blocks.join(targets.select("source_number", "source_size", "target", "n_blocks"), "source_number")
            .withColumn("whole", whole).withColumn("room", room)
            .select("source_number", "block", "n_blocks",
                    (F.col("whole") + (F.col("room") >= F.col("words")).cast("int")).cast("int").alias("passes"),
                    F.when((F.col("room") > 0) & (F.col("room") < F.col("words")), F.col("room")).alias("room")))


def _fill(open_docs: DataFrame) -> DataFrame:
    """Documents of partly taken blocks, with ``more``: 1 for those that the last pass takes.

    Each turn takes documents in random order, among those that fit on their own, until one is too long.
    At the end the shortest document left is taken too if that brings the words closer to the target.
    """
    block = Window.partitionBy("source_number", "block")
    ordered = block.orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, 0)
    filled = open_docs.withColumns({"left": F.col("room").cast("double"), "more": F.lit(0)})
    for _ in range(FILL_TURNS):
        fits = (F.col("more") == 0) & (F.col("size") <= F.col("left"))
        filled = filled.withColumn("run", F.when(fits, F.sum(F.when(fits, F.col("size"))).over(ordered)))
        filled = filled.withColumn("now", F.coalesce(F.col("run") <= F.col("left"), F.lit(False)))
        filled = filled.withColumn("left", F.col("left") - F.coalesce(F.max(F.when(F.col("now"), F.col("run"))).over(block), F.lit(0)))
        filled = filled.withColumn("more", F.greatest("more", F.col("now").cast("int")))
    rest = F.when((F.col("more") == 0) & (F.col("size") > 0), F.col("size"))
    shortest = F.row_number().over(block.orderBy(rest.asc_nulls_last(), "turn")) == 1
    closer = shortest & rest.isNotNull() & (rest < 2 * F.col("left"))
    return filled.withColumn("more", F.when(closer, 1).otherwise(F.col("more"))).drop("run", "now", "left")


def deal_documents(docs: DataFrame, key: str, carry: list[str], seed: int = 0,
                   shard_words: int = SHARD_WORDS) -> DataFrame:
    """Decide for every row of ``docs`` (``text``, ``source``) how often and where the mix takes it.

    Returns ``row`` (the columns in ``carry``), ``size``, ``source_size``, ``target``, ``turn`` (its place
    in the random order) and ``shards``, one entry for each time that it is taken.
    """
    work = Workspace(docs.sparkSession, name="mixing")
    sized = work.materialize(docs.select(
        F.struct(*carry).alias("row"), "source", F.xxhash64(F.lit(seed), key, "text").alias("turn"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")), "sized")
    targets = work.materialize(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    placed = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("block", F.expr("pmod(turn, n_blocks)")))
    blocks = work.materialize(_last_pass(
        placed.groupBy("source_number", "block").agg(F.sum("size").alias("words")), targets), "blocks")

    # One entry per time that a block is taken, numbered within its source.
    drawn = blocks.withColumn("times", F.col("passes") + F.col("room").isNotNull().cast("int")).filter("times > 0")
    drawn = drawn.select("source_number", "block", F.explode(F.expr("sequence(1, times)")).alias("time"))
    drawn = work.materialize(drawn.withColumn("entry", F.row_number().over(
        Window.partitionBy("source_number").orderBy("time", "block"))), "drawn")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    depth = math.ceil(math.log2(max(1, total / shard_words)))
    shares = split_quotas(drawn.groupBy("source_number").agg(F.count("*").alias("blocks")), depth, seed)
    ahead = Window.partitionBy("source_number").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    entries = (shares.withColumn("end", F.sum("blocks").over(ahead)).filter("blocks > 0")
               .select("source_number", "shard", F.explode(F.expr("sequence(end - blocks + 1, end)")).alias("entry")))
    dealt = (drawn.join(entries, ["source_number", "entry"]).groupBy("source_number", "block")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("time", "shard"))), lambda x: x["shard"]).alias("places")))
    blocks = work.materialize(blocks.drop("n_blocks").join(dealt, ["source_number", "block"], "left"), "dealt")

    joined = placed.join(blocks, ["source_number", "block"])
    whole = joined.filter("room is null").withColumn("more", F.lit(0))
    taken = whole.unionByName(_fill(joined.filter("room is not null")))
    places = F.coalesce(F.slice("places", F.lit(1), F.col("passes") + F.col("more")), F.array().cast("array<bigint>"))
    return taken.select("row", "size", "source_size", "target", "turn", places.alias("shards"))


def mix_documents(docs: DataFrame, key: str, seed: int = 0, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as drawn, shard by shard and shuffled within each."""
    dealt = deal_documents(docs, key, docs.columns, seed, shard_words)
    taken = dealt.select("row", "turn", F.posexplode("shards").alias("time", "shard"))
    order = F.xxhash64(F.lit(seed), "turn", "time")
    return taken.repartition("shard").sortWithinPartitions("shard", order).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    dealt = deal_documents(read_table(spark, folder, "documents"), "doc_id", ["doc_id"])
    return dealt.select("row.doc_id", "size", "source_size", "target",
                        (F.size("shards") * F.col("size")).alias("taken"), "shards")
