"""SimHash groups against a comparison of all pairs."""

import numpy as np
import pytest
import xxhash

from lendwise.llm import simhash_groups
from lendwise.workspace import Workspace


def direct_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    for text in ("", "one", "Two words", "a b c d a b c d a b c", "É É é Z z " * 40_000):
        assert simhash_groups.fingerprint(text.encode()) % (1 << 64) == direct_fingerprint(text)


def near_values(seed, count):
    """Random fingerprints and others that differ from them in up to four bits."""
    draw = np.random.default_rng(seed)
    values = draw.integers(0, 1 << 64, count, np.uint64)
    for _ in range(4):
        flips = np.uint64(1) << draw.integers(0, 64, len(values), np.uint64)
        values = np.append(values, values[:count] ^ flips[:count]) if draw.random() < 0.5 else values ^ flips
    return np.unique(values).view(np.int64)


@pytest.mark.parametrize("radius,tree_size", [(2, 4_000), (2, 3), (0, 5), (5, 40)])
def test_links_are_all_pairs_within_the_radius(spark, monkeypatch, radius, tree_size):
    monkeypatch.setattr(simhash_groups, "TREE_SIZE", tree_size)
    values = np.append(near_values(radius, 150), np.arange(0, 40))  # small numbers agree in most of their bits
    values = np.unique(values)
    nodes = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = simhash_groups.link_fingerprints(nodes, radius, Workspace(spark)).distinct().collect()
    differ = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64))
    assert {tuple(r) for r in found} == {(int(min(values[i], values[j])), int(max(values[i], values[j])))
                                         for i, j in zip(*np.nonzero(differ <= radius)) if i < j}


def test_groups_and_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper().replace("WORD", "Word")), (9, text), (7, None), (8, " \n"), (None, "alone here now"), (2, text + " end"),
            (2, text + " end")]
    docs = spark.createDataFrame(rows, "doc long, text string").selectExpr("*", "1 AS key", "2 AS fingerprint", "3 AS node")
    found = sorted(((r.doc, r.component_id) for r in simhash_groups.group_by_fingerprint(docs, "doc").collect()), key=str)
    near = (direct_fingerprint(text) ^ direct_fingerprint(text + " end")).bit_count() <= 2
    least = 2 if near else 3
    assert found == sorted([(5, least), (3, least), (9, least), (7, 7), (8, 7), (None, None), (2, 2), (2, 2)], key=str)
    assert simhash_groups.group_by_fingerprint(docs.limit(0), "doc").collect() == []
