"""The prefix tree of conversations against one built by plain loops. All chat turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from lendwise.llm import prefix_tree

SCHEMA = "conv long, turn long, role string, text string"


def direct_tree(paths):
    """Rows (depth, first, parent_first, members, children, leaves, saved_bytes, ids that end here)."""
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for key, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(key)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {(len(n), min(m), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             ",".join(str(k) for k in sorted(m) if paths[k] == n)) for n, m in members.items()}


def found_tree(turns, keys=None):
    nodes, endings = prefix_tree.build_prefix_tree(turns, "conv", "turn", keys)
    ends = defaultdict(list)
    for key, ending in endings.collect():
        ends[bytes(ending)].append(key)
    rows = nodes.collect()
    found = {(r.depth, r.first, r.parent_first, r.members, r.children, r.leaves, r.saved_bytes,
              ",".join(map(str, sorted(ends.get(r.ending and bytes(r.ending), []))))) for r in rows}
    assert len(found) == len(rows)
    return found, endings


@pytest.mark.parametrize("shard_turns", [1, 7, 1000])
def test_nodes_equal_those_of_a_direct_tree(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    draw = random.Random(5)
    words = ["yes", "no", "été", "", "a longer answer"]
    paths = {key: tuple((draw.choice(["user", "bot"]), draw.choice(words)) for _ in range(draw.choice([0, 1, 2, 3, 9]))) for key in range(60)}
    paths |= {key: paths[4] or (("user", "copy"),) for key in range(60, 100)}  # one conversation very many times
    rows = [(key, i, *turn) for key, path in paths.items() for i, turn in enumerate(path)]
    draw.shuffle(rows)
    found, endings = found_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k,) for k in paths], "conv long"))
    assert found == direct_tree(paths)
    hashes = {bytes(r.ending): r.members_sha256 for r in prefix_tree.hash_members(endings).collect()}
    ids = defaultdict(list)
    for key, ending in endings.collect():
        ids[bytes(ending)].append(key)
    assert hashes == {e: sha256(",".join(map(str, sorted(k))).encode()).hexdigest() for e, k in ids.items()}


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 1, None, None), (1, 1, None, None), (2, 5, "user", "first"), (None, 1, "user", "lost"),
            (3, 1, "user", "long " * 50_000)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS first", "2 AS size", "3 AS digest", "4 AS key")
    empty, first = ("", ""), ("user", "first")
    assert found_tree(turns)[0] == direct_tree({1: (first, empty, empty), 2: (first,), 3: (("user", "long " * 50_000),)})
    assert found_tree(turns.limit(0))[0] == set()


def test_long_conversations_beside_each_other(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", 50)
    paths = {key: tuple(("user", str(i)) for i in range(300 - key)) for key in range(4)}
    turns = spark.createDataFrame([(k, i, *t) for k, p in paths.items() for i, t in enumerate(p)], SCHEMA)
    assert found_tree(turns)[0] == direct_tree(paths)
