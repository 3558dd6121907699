"""Near-duplicate documents: groups linked by the Jaccard similarity of their 5-word shingles.

1. Every text gets its shingle set, a SuperMinHash signature and the hashes of the signature's bands.
   Texts with equal sets form a class, which is one node from here on.
2. Nodes that share a band are candidates. A band shared by very many nodes does not make all pairs:
   in each round every node is compared with one head only, and confirmed links join nodes into groups.
   The first heads are the nodes in the fullest bands, which are the originals of many copies. After these
   rounds most bands hold one group. In the others every node is compared with the band's fullest node once
   more. Two nodes can only be similar if both are similar to it, if they share enough shingles that it lacks,
   or if their sizes allow for a link without any. An index of these shingles finds such pairs, so no link
   between groups is missed, and copies that are not quite similar enough to each other do not make all pairs.
3. A candidate counts as a link when the similarity of the full shingle sets reaches the threshold.
   In the rounds, set sizes and signatures drop hopeless candidates before texts are fetched.
4. Union-find over the links gives the groups, and each group's smallest id names it.

With 32 bands of 4, a pair at a similarity of 0.75 shares no band once in 190,000 cases; more similar
pairs are missed far more rarely.

Defined cases: a NULL text, or one without words, has an empty set and stays alone; rows are compared
by text, so repeated ids with different texts are documents of their own; a NULL id is reported with
the smallest id of its group, or NULL if it has none; an empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_128_digest

from lendwise.llm.components import connect
from lendwise.llm.minhash import hash_bands, shingle_sets, super_min_hash
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace

BANDS, ROWS = 32, 4
SIMILAR_PERCENT = 75
#: Signature places, of 128, that must agree. A pair at the threshold agrees at 96 on average and at
#: fewer than this once in 63,000 cases.
LEAST_AGREEING = 75
HEAD_ROUNDS = 3
#: Sizes of sets in one class differ by less than this factor.
SIZE_STEP = 1.05

_SIGNED = "struct<node:binary,n_shingles:bigint,signature:array<bigint>,bands:array<bigint>>"
_COMPARED = "struct<n:bigint,shared:bigint,linked:boolean,rest:array<bigint>>"


def _sign_batch(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    filled = [i for i, s in enumerate(sets) if len(s)]
    nodes, signatures, bands = [None] * len(sets), [None] * len(sets), [None] * len(sets)
    at = 0
    while at < len(filled):  # about 200,000 shingles at a time
        end, held = at, 0
        while end < len(filled) and (end == at or held + len(sets[filled[end]]) <= 200_000):
            held += len(sets[filled[end]])
            end += 1
        signed = super_min_hash([sets[i] for i in filled[at:end]], BANDS * ROWS)
        for i, row, hashes in zip(filled[at:end], signed, hash_bands(signed, ROWS).view(np.int64)):
            nodes[i] = xxh3_128_digest(sets[i].tobytes())
            signatures[i] = row.astype(np.uint8).view(np.int64)
            bands[i] = hashes
        at = end
    return pa.StructArray.from_arrays(
        [pa.array(nodes, pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
         pa.array(signatures, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
        names=["node", "n_shingles", "signature", "bands"])


def _agreeing(one: str, other: str) -> Column:
    """Places at which two signatures agree, of which eight share a long, a byte each."""
    differ = F.lit(0)
    for i in range(BANDS * ROWS // 8):
        bits = F.col(one)[i].bitwiseXOR(F.col(other)[i])
        for step in (4, 2, 1):  # the lowest bit of a byte becomes 1 if any of its bits is
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        differ += F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return BANDS * ROWS - differ


def _likely(n_one: str, n_other: str, one: str, other: str) -> Column:
    """Whether the sizes and signatures of two sets allow for a similarity at the threshold."""
    near_size = 100 * F.least(n_one, n_other) >= SIMILAR_PERCENT * F.greatest(n_one, n_other)
    return near_size & (_agreeing(one, other) >= LEAST_AGREEING)


def _similar(one: pa.Array, other: pa.Array) -> pa.Array:
    found, sets = [], {}
    both = pa.concat_arrays([one, other]).dictionary_encode()  # a head stands beside many texts
    for a, b in both.indices.to_numpy().reshape(2, -1).T:
        for i in (a, b):
            if i not in sets:
                sets[i] = shingle_sets(both.dictionary.slice(i, 1))[0]
        a, b = sets[a], sets[b]
        shared = len(np.intersect1d(a, b, assume_unique=True))
        found.append(100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared))
    return pa.array(found, pa.bool_())


def _confirm(pairs: DataFrame, texts: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Links between the groups ``a`` and ``b`` of those pairs (``one``, ``other``) whose full shingle sets are similar enough."""
    pairs = work.materialize(pairs, f"{name}-candidates")
    for end in ("one", "other"):
        pairs = pairs.join(texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")), end)
    return work.materialize(pairs.filter(F.arrow_udf(_similar, "boolean")("text_one", "text_other")).select("a", "b"), name)


def _pairs_with_heads(held: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """Each node with the head of one of its bands that hold more than one group, if they may be similar.

    Heads come first by the rows in all their bands, later by a hash.
    """
    rank = F.struct(-F.col("crowd") if turn == 0 else F.xxhash64("node", F.lit(turn)), "node", "group")
    heads = (held.groupBy("band").agg(F.min(rank).alias("head"), F.min("group").alias("low"), F.max("group").alias("high"))
             .filter("low <> high").select("band", "head"))
    met = held.join(heads, "band").filter("group <> head.group")
    pairs = met.groupBy("node").agg(F.first("group").alias("a"), F.min("head").alias("head")).select(
        F.col("node").alias("one"), "a", F.col("head.node").alias("other"), F.col("head.group").alias("b"))
    for end in ("one", "other"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"),
                                        F.col("signature").alias(f"signature_{end}")), end)
    return pairs.filter(_likely("n_one", "n_other", "signature_one", "signature_other")).select("one", "other", "a", "b")


def _compare_batch(texts: pa.Array, heads: pa.Array) -> pa.Array:
    """Sizes of each text's shingle set and of what it shares with its head's set, whether they are similar, and the rest."""
    found, known = [], {}
    coded = heads.dictionary_encode()  # a head stands beside many texts
    for own, i in zip(shingle_sets(texts), coded.indices.to_pylist()):
        if i not in known:
            known[i] = shingle_sets(coded.dictionary.slice(i, 1))[0]
        rest = np.setdiff1d(own, known[i], assume_unique=True)
        shared = len(own) - len(rest)
        found.append((len(own), shared, 100 * shared >= SIMILAR_PERCENT * (len(own) + len(known[i]) - shared), rest.view(np.int64)))
    n, shared, linked, rest = zip(*found) if found else ((), (), (), ())
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(shared, pa.int64()), pa.array(linked, pa.bool_()),
                                       pa.array(rest, pa.list_(pa.int64()))], names=["n", "shared", "linked", "rest"])


def _least_shared(sizes: Column) -> Column:
    """Shingles that two similar sets share at least, from the sum of their sizes."""
    return F.ceil(SIMILAR_PERCENT * sizes / (100 + SIMILAR_PERCENT))


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n) / math.log(SIZE_STEP))


def _smaller_sizes(n: Column) -> Column:
    """Size classes of the sets that are no larger than one of ``n`` shingles and may be similar to it."""
    return F.sequence(_size_class(SIMILAR_PERCENT * n / 100), _size_class(n))


def _pairs_by_rest(compared: DataFrame) -> DataFrame:
    """Pairs that share enough shingles which their head lacks.

    Two sets that must share k shingles share one of those left when each drops its k - 1 most common ones.
    """
    each = compared.select("head", "node", "group", "linked", "n", "shared", F.explode("rest").alias("shingle"))
    common = (each.groupBy("head", "shingle").agg(F.count("*").alias("holders"), F.min("group").alias("low"), F.max("group").alias("high"))
              .filter("low <> high").select("head", "shingle", "holders"))
    rests = (each.join(common, ["head", "shingle"]).groupBy("head", "node", "group", "linked", "n", "shared")
             .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("rest")))

    def rarest(sets: DataFrame, sizes: Column, end: str) -> DataFrame:
        dropped = F.greatest(_least_shared(sizes) - F.col("shared") - 1, F.lit(0))
        kept = F.slice("rest", F.lit(1), F.greatest(F.size("rest") - dropped, F.lit(0)).cast("int"))
        return sets.select("head", "size", F.explode(kept["shingle"]).alias("shingle"),
                           *[F.col(c).alias(f"{c}_{end}") for c in ("node", "group", "linked", "n", "shared")])

    smaller = rarest(rests.withColumn("size", _size_class(F.col("n"))), 2 * F.col("n"), "one")
    larger = rarest(rests.withColumn("size", F.explode(_smaller_sizes(F.col("n")))),
                    F.col("n") + F.floor(F.pow(F.lit(SIZE_STEP), "size")), "other")
    return smaller.join(larger, ["head", "size", "shingle"]).filter(
        "group_one <> group_other and not (linked_one and linked_other) and (n_one < n_other or n_one = n_other and node_one < node_other)")


def _pairs_by_head(compared: DataFrame) -> DataFrame:
    """Pairs that may be similar by the shingles alone that both share with their head."""
    columns = ("node", "group", "n", "shared")
    # Sizes up to which a set can be similar to this one without other shingles.
    most = F.least(100 * F.col("n") / SIMILAR_PERCENT, (100 + SIMILAR_PERCENT) * F.col("shared") / SIMILAR_PERCENT - F.col("n"))
    apart = compared.filter(~F.col("linked")).withColumn("most", most).filter(100 * F.col("most") >= SIMILAR_PERCENT * F.col("n"))
    one = apart.select("head", F.explode(F.sequence(_size_class(SIMILAR_PERCENT * F.col("n") / 100), _size_class(F.col("most")))).alias("size"),
                       *[F.col(c).alias(f"{c}_one") for c in columns])
    other = compared.select("head", _size_class(F.col("n")).alias("size"), *[F.col(c).alias(f"{c}_other") for c in columns])
    return one.join(other, ["head", "size"]).filter(
        (F.col("group_one") != F.col("group_other"))
        & (_least_shared(F.col("n_one") + F.col("n_other")) <= F.least("shared_one", "shared_other")))


def _links_across_groups(held: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """All links between different groups in the same band.

    Copies of one text that are not quite similar enough to each other share little but that text's own shingles.
    So every node is compared with its band's head. Of nodes that are not both linked to it, only those are compared
    with each other whose sizes and shingles, inside and outside the head's set, allow for a link.
    """
    rank = F.struct(-F.col("crowd"), "node", "group")
    heads = (held.groupBy("band").agg(F.min(rank).alias("first"), F.min("group").alias("low"), F.max("group").alias("high"))
             .filter("low <> high").select("band", F.col("first.node").alias("head"), F.col("first.group").alias("head_group")))
    met = work.materialize(held.join(heads, "band").select("node", "group", "head", "head_group").distinct(), "met-heads")
    for end in ("node", "head"):
        met = met.join(texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")), end)
    compared = work.materialize(
        met.select("node", "group", "head", "head_group", F.arrow_udf(_compare_batch, _COMPARED)("text_node", "text_head").alias("c"))
        .select("node", "group", "head", "head_group", "c.*"), "compared")
    ends = [F.col("node_one").alias("one"), F.col("node_other").alias("other"), F.col("group_one").alias("a"), F.col("group_other").alias("b")]
    pairs = _pairs_by_rest(compared).select(*ends).unionByName(_pairs_by_head(compared).select(*ends)).distinct()
    to_heads = compared.filter("linked and group <> head_group").select(F.col("group").alias("a"), F.col("head_group").alias("b"))
    return to_heads.unionByName(_confirm(pairs, texts, work, "links-across"))


def group_near_duplicates(docs: DataFrame, key: str) -> DataFrame:
    """``n_shingles`` and group of every row of ``docs`` (``text``).

    Returns ``key``, ``n_shingles``, ``component_id`` (the group's smallest key), ``kept``, and ``content``, a
    hash of the text that tells apart rows with equal keys.
    """
    work = Workspace(docs.sparkSession, name="near-duplicates")
    texts = docs.select(F.col(key).alias("key"), "text")
    signed = work.materialize(texts.select("key", F.xxhash64("text").alias("content"), F.arrow_udf(_sign_batch, _SIGNED)("text").alias("s"))
                              .select("key", "content", "s.*"), "signed")
    members = signed.filter("node is not null")
    nodes = work.materialize(members.groupBy("node").agg(
        F.min("key").alias("key"), F.min(F.struct("key", "content")).alias("example"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = work.materialize(banded.join(shared, "band"), "shared-bands")
    groups = work.materialize(buckets.groupBy("node").agg(F.sum("n").alias("crowd")).withColumn("group", F.col("node")), "groups")
    texts = _texts_of(texts, nodes.join(groups.select("node"), "node", "left_semi"), work)

    for turn in range(HEAD_ROUNDS + 1):
        held = buckets.select("node", "band").join(groups, "node")
        links = (_confirm(_pairs_with_heads(held, nodes, turn), texts, work, f"links-{turn}") if turn < HEAD_ROUNDS
                 else _links_across_groups(held, texts, work))
        # Groups carry over, so only the new links between them are joined.
        joined = connect(links, work, f"round-{turn}")
        joined = joined.select(F.col("node").alias("group"), F.col("group").alias("joined"))
        groups = work.materialize(groups.join(joined, "group", "left").select(
            "node", "crowd", F.coalesce("joined", "group").alias("group")), f"groups-{turn}")

    # A group's name is the smallest key of its members, of all classes that it joins.
    named = nodes.select("node", "key").join(groups, "node")
    names = named.groupBy("group").agg(F.min("key").alias("component_id"))
    of_group = named.join(names, "group").select("node", "component_id")
    of_class = (nodes.select("node", F.col("key").alias("least")).join(of_group, "node", "left")
                .select("node", F.coalesce("component_id", "least").alias("component_id")))
    return (signed.select("key", "content", "n_shingles", "node").join(of_class, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")))
            .select(F.col("key").alias(key), "n_shingles", "component_id",
                    F.col("key").eqNullSafe(F.col("component_id")).alias("kept"), "content"))


def keep_one_of_each(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` without the near-duplicates of another row, with its columns unchanged; of equal rows one stays."""
    dropped = group_near_duplicates(docs, key).filter("not kept").select(F.col(key).alias("_key"), "content").distinct()
    rows = docs.select(F.col(key).alias("_key"), F.xxhash64("text").alias("content"), F.struct("*").alias("row"))
    same = rows["_key"].eqNullSafe(dropped["_key"]) & (rows["content"] == dropped["content"])
    return rows.join(dropped, same, "left_anti").dropDuplicates(["_key", "content"]).select("row.*")


def _texts_of(texts: DataFrame, nodes: DataFrame, work: Workspace) -> DataFrame:
    """One text of each node, found by the key and content of one of its rows."""
    wanted = nodes.select(F.col("example.key").alias("wanted"), F.col("example.content").alias("content"), "node")
    found = texts.withColumn("_content", F.xxhash64("text")).join(
        wanted, F.col("key").eqNullSafe(F.col("wanted")) & (F.col("_content") == F.col("content")))
    return work.materialize(found.select("node", "text").dropDuplicates(["node"]), "texts")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents"), "doc_id")
