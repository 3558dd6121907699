"""Prefix tree of conversations: which openings are shared, by how many, and how much text that saves.

Conversations that start with the same turns need those turns only once, for example in a cache of model
states or in packed training rows. Every distinct opening is a node of the tree; the root is the empty one.

1. A dictionary gives each distinct turn (role and text) an id, so texts are read once and never gathered.
2. Conversations become paths of ids. Equal paths are counted together, so copies cost nothing more.
3. Paths are dealt to shards by range, so each shard holds a connected part of the tree. Its task builds a
   ternary search tree, median path first, which keeps it balanced, and sums up members, leaves and savings.
4. Only openings of a shard's first and last path can lie in other shards too. These boundary nodes are
   merged, less what neighbouring shards counted twice.

A task holds one shard, or one conversation's ids if that is longer.

Defined cases: a NULL role or text counts as empty; turns are ordered by position, NULL first, and those
at equal positions in a fixed order of their contents; rows without a conversation key are left out;
conversations without turns end at the root; repeated rows are turns of their own; no conversations give no
nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_128

from lendwise.workspace import Workspace

#: Turns per shard, repeated paths counted once.
SHARD_TURNS = 200_000

_PART = ("shard int, opening binary, parent_opening binary, depth bigint, first {key}, parent_first {key}, members bigint,"
         " children bigint, leaves bigint, saved_bytes bigint, bytes_before bigint, bytes_through bigint,"
         " on_first boolean, on_last boolean, ending binary")


class TernaryTree:
    """Paths of turn ids. Node 0 is the root; ``down`` leads to a longer path, ``low`` and ``high`` to its siblings."""

    def __init__(self, paths: list[list[int]], sizes: list[list[int]]):
        """``paths`` are distinct and ascending; ``sizes`` has the bytes of each turn."""
        self.turn, self.size, self.low, self.high, self.down = [-1], [0], [-1], [-1], [-1]
        self.ends = {}  # number of the path that ends at a node
        spans = [(0, len(paths))]
        while spans:
            start, end = spans.pop()
            if start < end:
                middle = (start + end) // 2
                self.ends[self._insert(paths[middle], sizes[middle])] = middle
                spans += (start, middle), (middle + 1, end)

    def _insert(self, path: list[int], sizes: list[int]) -> int:
        at = 0
        for turn, size in zip(path, sizes):
            side, child = self.down, self.down[at]
            while child >= 0 and self.turn[child] != turn:
                side, at = (self.low if turn < self.turn[child] else self.high), child
                child = side[at]
            if child < 0:
                child = side[at] = len(self.turn)
                for values, value in ((self.turn, turn), (self.size, size), (self.low, -1), (self.high, -1), (self.down, -1)):
                    values.append(value)
            at = child
        return at

    def find(self, path: list[int]) -> list[int]:
        """The nodes of ``path`` from the root on."""
        nodes = [0]
        for turn in path:
            child = self.down[nodes[-1]]
            while self.turn[child] != turn:
                child = (self.low if turn < self.turn[child] else self.high)[child]
            nodes.append(child)
        return nodes

    def parents(self) -> dict[int, int]:
        """The parent of every node but the root, in an order that puts parents first."""
        found, waiting = {}, [(self.down[0], 0)]
        while waiting:
            node, parent = waiting.pop()
            if node >= 0:
                found[node] = parent
                waiting += (self.low[node], parent), (self.high[node], parent), (self.down[node], node)
        return found


def _hash_openings(path: list[int]) -> list[bytes]:
    """A hash of every opening of ``path``, the empty one first."""
    running = xxh3_128()
    found = [running.digest()]
    for turn in path:
        running.update(turn.to_bytes(8, "little"))
        found.append(running.digest())
    return found


def _sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard; those that other shards may share carry the hash of their ``opening``."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    rows, key = pa.Table.from_batches(batches).to_pydict(), batches[0].schema.field("first").type
    paths = rows["path"]
    tree = TernaryTree(paths, rows["sizes"])
    count = len(tree.turn)
    first, members, children, leaves, saved = [None] * count, [0] * count, [0] * count, [0] * count, [0] * count
    for node, row in tree.ends.items():
        first[node], members[node] = rows["first"][row], rows["members"][row]
    parents = tree.parents()
    for node in [*reversed(parents), 0]:
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * tree.size[node]
        if node:
            above = parents[node]
            first[above] = first[node] if first[above] is None else min(first[above], first[node])
            members[above] += members[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    depth, before = [0] * count, [0] * count
    for node, above in parents.items():
        depth[node], before[node] = depth[above] + 1, before[above] + tree.size[above]
    openings, on = {}, []
    for path in (paths[0], paths[-1]):
        nodes = tree.find(path)
        openings.update(zip(nodes, _hash_openings(path)))
        on.append(set(nodes))
    shard = TaskContext.get().partitionId()
    for start in range(0, count, 20_000):
        part = range(start, min(start + 20_000, count))
        above = [parents.get(node) for node in part]
        columns = [[shard] * len(part), [openings.get(node) for node in part], [openings.get(node) for node in above],
                   [depth[node] for node in part], [first[node] for node in part],
                   [None if node is None else first[node] for node in above], *([values[node] for node in part]
                   for values in (members, children, leaves, saved, before)), [before[node] + tree.size[node] for node in part],
                   [node in on[0] for node in part], [node in on[1] for node in part],
                   [rows["ending"][tree.ends[node]] if node in tree.ends else None for node in part]]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), key, key,
                 *[pa.int64()] * 6, pa.bool_(), pa.bool_(), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                              ["shard", "opening", "parent_opening", "depth", "first", "parent_first", "members", "children", "leaves",
                               "saved_bytes", "bytes_before", "bytes_through", "on_first", "on_last", "ending"])


def _merge_boundaries(parts: DataFrame) -> DataFrame:
    """Boundary nodes of all shards, each once.

    The openings that a shard's first path shares with an earlier shard were counted there already, as
    children and as text. A shard's last path is no leaf if a later shard continues it.
    """
    rows = parts.filter("opening is not null")
    rows = rows.join(rows.groupBy("opening").agg(F.min("shard").alias("earliest"), F.max("shard").alias("latest")), "opening")
    again = F.max(F.when(F.col("on_first") & (F.col("shard") > F.col("earliest")), F.struct("depth", "bytes_through")))
    last = F.max_by("latest", F.when(F.col("on_last"), F.col("depth")))
    shards = rows.groupBy("shard").agg(again.alias("again"), (last > F.col("shard")).alias("continued"))
    twice = F.col("on_first") & (F.col("depth") <= F.col("again.depth"))
    return (rows.join(shards, "shard").groupBy("opening").agg(
        F.first("parent_opening").alias("parent_opening"), F.first("depth").alias("depth"), F.min("first").alias("first"),
        F.sum("members").alias("members"),
        F.sum(F.col("children") - F.when(twice & (F.col("depth") < F.col("again.depth")), 1).otherwise(0)).alias("children"),
        F.sum(F.col("leaves") - F.when(F.col("on_last") & F.col("continued"), 1).otherwise(0)).alias("leaves"),
        F.sum(F.col("saved_bytes") + F.when(twice, F.col("again.bytes_through") - F.col("bytes_before")).otherwise(0)).alias("saved_bytes"),
        F.max("ending").alias("ending")))


def build_prefix_tree(turns: DataFrame, key: str, position: str, keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of ``turns`` (``key``, ``position``, ``role``, ``text``), and where conversations end.

    ``keys`` may list further conversations, which have no turns. Nodes have ``depth``, ``first`` (the smallest
    key of their members; with the depth it names a node), ``parent_first``, ``members``, ``children``,
    ``leaves``, ``saved_bytes`` (UTF-8 bytes of text in the node and below it that are stored once instead of
    once a member) and ``ending``. The second table has the ``key`` and ``ending`` of every conversation.
    """
    spark, work = turns.sparkSession, Workspace(turns.sparkSession, name="prefix-tree")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    read = work.materialize(turns.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(position).alias("position"), digest.alias("digest"), F.octet_length(text).alias("bytes")), "turns")
    codes = work.materialize(read.groupBy("digest").agg(F.max("bytes").alias("size"))
                             .select("digest", "size", F.monotonically_increasing_id().alias("turn")), "dictionary")

    ordered = F.sort_array(F.collect_list(F.struct("position", "digest", "turn", "size")))
    paths = (read.join(codes, "digest").groupBy("key").agg(ordered.alias("turns"))
             .select("key", F.col("turns.turn").alias("path"), F.col("turns.size").alias("sizes")))
    if keys is not None:
        silent = keys.select(F.col(key).alias("key")).filter("key is not null").distinct().join(read.select("key"), "key", "left_anti")
        paths = paths.unionByName(silent.select("key", F.expr("cast(array() as array<bigint>)").alias("path"),
                                                F.expr("cast(array() as array<int>)").alias("sizes")))
    ending = F.unhex(F.md5(F.array_join(F.col("path").cast("array<string>"), ",")))
    paths = work.materialize(paths.withColumn("ending", ending), "paths")
    distinct = work.materialize(paths.groupBy("ending").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                                                            F.min("key").alias("first"), F.count("*").alias("members")), "distinct-paths")

    total = distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_TURNS))
    kind = distinct.schema["first"].dataType.simpleString()
    parts = work.materialize(distinct.repartitionByRange(shards, "path").sortWithinPartitions("path")
                             .mapInArrow(_sum_shard, _PART.format(key=kind)), "parts")

    merged = work.materialize(_merge_boundaries(parts), "boundaries")
    shown = ["depth", "first", "parent_first", "members", "children", "leaves", "saved_bytes", "ending"]
    inner = parts.filter("opening is null")
    below = inner.filter("parent_opening is not null").drop("parent_first").select("parent_opening", *[c for c in shown if c != "parent_first"])
    below = below.unionByName(merged.drop("opening"))
    parents = merged.select(F.col("opening").alias("parent_opening"), F.col("first").alias("parent_first"))
    nodes = inner.filter("parent_opening is null").select(shown).unionByName(below.join(parents, "parent_opening", "left").select(shown))
    return nodes, paths.select("key", "ending")



def _hash_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per run of equal endings, however long the run is."""
    current, running = None, None
    for batch in batches:
        done = []
        for ending, text in zip(batch.column("ending").to_pylist(), batch.column("text").to_pylist()):
            if ending == current:
                running.update(b",")
            else:
                if running:
                    done.append((current, running.hexdigest()))
                current, running = ending, sha256()
            running.update(text.encode())
        if done:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), (pa.binary(), pa.string()))], ["ending", "members_sha256"])
    if running:
        yield pa.record_batch([pa.array([current], pa.binary()), pa.array([running.hexdigest()])], ["ending", "members_sha256"])


def hash_members(endings: DataFrame) -> DataFrame:
    """``members_sha256`` of each ``ending``: of its integer keys in decimal, ascending and separated by commas.

    Two runs over the same data can thus be compared by node. Keys are joined in blocks before the
    shuffle, so an ending with very many members sends few rows to its task.
    """
    texts = F.transform(F.sort_array(F.collect_list("key")), lambda key: key.cast("string"))
    blocks = endings.groupBy("ending", F.floor(F.col("key") / 10_000).alias("block")).agg(F.array_join(texts, ",").alias("text"))
    return (blocks.repartition("ending").sortWithinPartitions("ending", "block").select("ending", "text")
            .mapInArrow(_hash_group, "ending binary, members_sha256 string"))
