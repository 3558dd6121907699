"""Connected components of very many links, without gathering them anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lendwise.workspace import Workspace


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by a star around the root of each of its groups."""
    parent: dict = {}

    def root(node):
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent.setdefault(above, above)
        return node

    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    stars = [(node, top) for node in list(parent) if (top := root(node)) != node]
    for i in range(0, len(stars), 50_000):
        nodes, tops = zip(*stars[i:i + 50_000])
        yield pa.record_batch([pa.array(nodes, kind), pa.array(tops, kind)], ["a", "b"])


#: Links that one task joins at once.
TASK_LINKS = 500_000


def connect(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Group of every node that has a link: rows (``node``, ``group``), the group being one of its nodes.

    ``links`` has two columns ``a`` and ``b`` of the same type. Union-find shrinks each partition's
    links to stars. While they are too many for one task, rounds follow in which every node joins the
    least by hash of itself and its neighbours, and links are kept between the nodes joined. A round
    removes a constant share of the nodes on average, also in long chains. The last links are joined in
    one task. Every round is written, so a lost executor repeats one round at most.
    """
    kind = links.schema["a"].dataType.simpleString()
    links = work.materialize(links.select("a", "b").filter("a <> b").mapInArrow(_union_find, f"a {kind}, b {kind}"),
                             f"{name}-links-0")
    steps = []
    order = lambda node: F.struct(F.xxhash64(node), F.col(node).alias("node"))
    while count := links.count():
        turn = len(steps) + 1
        if count <= TASK_LINKS:
            stars = work.materialize(links.coalesce(1).mapInArrow(_union_find, f"a {kind}, b {kind}"), f"{name}-stars")
            centres = stars.select("b").distinct()
            steps.append(stars.select(F.col("a").alias("node"), F.col("b").alias("group"))
                         .unionByName(centres.select(F.col("b").alias("node"), F.col("b").alias("group"))))
            break
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = (both.groupBy("a").agg(F.min(order("b")).alias("other"))
                .select(F.col("a").alias("node"), F.least(F.col("other"), order("a"))["node"].alias("group")))
        step = work.materialize(step, f"{name}-step-{turn}")
        steps.append(step)
        moved = links
        for end in ("a", "b"):
            to = step.select(F.col("node").alias(end), F.col("group").alias(f"{end}_to"))
            moved = moved.join(to, end).drop(end).withColumnRenamed(f"{end}_to", end)
        moved = moved.select("a", "b").filter("a <> b").mapInArrow(_union_find, f"a {kind}, b {kind}")
        links = work.materialize(moved.distinct(), f"{name}-links-{turn}")
    if not steps:
        return work.materialize(links.select(F.col("a").alias("node"), F.col("b").alias("group")), f"{name}-groups")
    groups = steps[-1]
    for step in reversed(steps[:-1]):
        later = groups.select(F.col("node").alias("group"), F.col("group").alias("final"))
        groups = step.join(later, "group", "left").select("node", F.coalesce("final", "group").alias("group"))
    return work.materialize(groups, f"{name}-groups")
