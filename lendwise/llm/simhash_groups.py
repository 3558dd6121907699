"""Near-duplicate texts by SimHash: 64-bit fingerprints that differ in few bits, found with BK-trees.

1. Every text gets a fingerprint of its 3-word shingles. Equal fingerprints are one node from here on.
2. Fingerprints are cut into one block of bits more than may differ, so two that are close enough agree in a
   block. Those that agree in a block form a bucket.
3. A bucket's fingerprints are dealt to shards of bounded size. Each shard's tree is sent to every shard of its
   bucket that looks up its fingerprints there. In a BK-tree a child hangs at its distance from the
   parent, so a search follows only the edges whose distance lies within the radius around its own.
4. Links are joined to groups, and each group's smallest id names it.

All trees of a task grow and are searched level by level in numpy.

Defined cases: a text without words, or NULL, has the fingerprint zero, which is linked like any other;
repeated rows are reported each; a NULL id is reported with the smallest id of its group, or NULL if it has
none; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from lendwise.llm.components import connect
from lendwise.llm.words import copy_texts
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace

WORDS_PER_SHINGLE = 3
RADIUS = 2
#: Fingerprints in a tree, and about as many rows as a task handles at once.
TREE_SIZE = 4_000
ROWS_AT_ONCE = 100_000


def fingerprint(text: bytes) -> int:
    """The bits set in more than half of the hashes of a text's shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(WORDS_PER_SHINGLE, len(words))
    shingles, set_bits = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, shingles, 50_000):
        part = words[at:at + 50_000 + size - 1]
        hashes = np.fromiter((xxh64_intdigest(b" ".join(s), 42) for s in zip(*(part[i:] for i in range(size)))), "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > shingles, bitorder="little").view("<i8")[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(map(fingerprint, copy_texts(texts).cast(pa.large_binary()).to_pylist()), pa.int64())


class BKTrees:
    """A tree for every distinct number in ``trees``, which must be ascending, over 64-bit ``values``."""

    def __init__(self, values: np.ndarray, trees: np.ndarray):
        self.values = values
        self.trees, self.roots = np.unique(trees, return_index=True)
        # All values start at their root and go down together. The first to need an edge becomes its end.
        rest = np.setdiff1d(np.arange(len(values)), self.roots)
        at = self.roots[np.searchsorted(self.trees, trees[rest])]
        edges, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(rest):
            edge, first, same = np.unique(self._edge(at, self._distance(values[rest], at)), return_index=True, return_inverse=True)
            edges.append(edge)
            ends.append(rest[first])
            at, going = rest[first][same], np.ones(len(rest), bool)
            going[first] = False
            rest, at = rest[going], at[going]
        edges, ends = np.concatenate(edges), np.concatenate(ends)
        order = np.argsort(edges)
        self.edges, self.ends = edges[order], ends[order]

    @staticmethod
    def _edge(node: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return node * 65 + distance

    def _distance(self, values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count((values ^ self.values[nodes]).view(np.uint64)).astype(np.int64)

    def search(self, values: np.ndarray, trees: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``values`` and in the trees of all pairs within ``radius``; each value asks the tree named beside it."""
        asking, found = np.arange(len(values)), []
        at = self.roots[np.searchsorted(self.trees, trees)]
        while len(asking):
            distance = self._distance(values[asking], at)
            near = distance <= radius
            found.append((asking[near], at[near]))
            low = np.searchsorted(self.edges, self._edge(at, np.maximum(distance - radius, 0)))
            high = np.searchsorted(self.edges, self._edge(at, np.minimum(distance + radius, 64)), "right")
            count = high - low
            edge = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            asking, at = np.repeat(asking, count), self.ends[edge]
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (asking, at)


def _link(rows: pa.Table, radius: int) -> pa.Table:
    """Links between the fingerprints of each cell: those with ``asks`` are looked up among those with ``holds``."""
    rows = rows.sort_by([("bucket", "ascending"), ("low", "ascending"), ("high", "ascending")])
    values, holds, asks = (rows.column(c).to_numpy() for c in ("fingerprint", "holds", "asks"))
    cells = np.stack([rows.column(c).to_numpy() for c in ("bucket", "low", "high")])
    cell = np.cumsum(np.append(0, (cells[:, 1:] != cells[:, :-1]).any(axis=0)))
    held, asking = values[holds], values[asks]
    trees, a, b = BKTrees(held, cell[holds]), [], []
    for at in range(0, len(asking), 2_000):
        one, other = trees.search(asking[at:at + 2_000], cell[asks][at:at + 2_000], radius)
        one, other = asking[at:at + 2_000][one], held[other]
        a.append(np.minimum(one, other)[one != other])
        b.append(np.maximum(one, other)[one != other])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def link_fingerprints(nodes: DataFrame, radius: int, work: Workspace) -> DataFrame:
    """Pairs (``a``, ``b``) of the distinct ``fingerprint`` values of ``nodes`` that differ in ``radius`` bits at most."""
    blocks, cuts = radius + 1, [64 * i // (radius + 1) for i in range(radius + 2)]
    values = [F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - end), 64 - end + start) * blocks + i
              for i, (start, end) in enumerate(zip(cuts, cuts[1:]))]
    dealt = nodes.select("fingerprint", F.explode(F.array(*values)).alias("bucket"))
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = work.materialize(dealt.join(sizes, "bucket"), "buckets")

    # Shard i of a bucket meets shard j in the cell (i, j), where the lower one's tree is searched.
    shards = F.ceil(F.col("n") / TREE_SIZE)
    cells = (shared.withColumn("shard", F.pmod(F.xxhash64("fingerprint"), shards))
             .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), shards - 1)).alias("other"))
             .select("bucket", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "fingerprint",
                     (F.col("shard") <= F.col("other")).alias("holds"), (F.col("shard") >= F.col("other")).alias("asks")))
    rows = shared.agg(F.sum(shards)).first()[0] or 0
    groups = max(4 * int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_AT_ONCE))
    group = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(groups)).alias("group")

    def link(rows: pa.Table) -> pa.Table:
        return _link(rows, radius)

    return cells.groupBy(group).applyInArrow(link, "a bigint, b bigint")


def group_by_fingerprint(docs: DataFrame, key: str, radius: int = RADIUS) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest key of its group, of every row of ``docs`` (``text``)."""
    work = Workspace(docs.sparkSession, name="simhash")
    signed = work.materialize(docs.select(F.col(key).alias("key"), F.arrow_udf(_fingerprints, "bigint")("text").alias("fingerprint")), "signed")
    nodes = work.materialize(signed.groupBy("fingerprint").agg(F.min("key").alias("least")), "nodes")
    groups = connect(link_fingerprints(nodes, radius, work), work, "groups").withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    names = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = work.materialize(grouped.join(names, "group").select("fingerprint", "component_id"), "named")
    return signed.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint, in hexadecimal, and near-duplicate group of every document."""
    found = group_by_fingerprint(read_table(spark, folder, "documents"), "doc_id")
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
