"""Benchmark passages in documents, exact or slightly edited.

Every window of a document that is as long as a benchmark item gets a SimHash of its words. Items of that
length are found through the fingerprint's blocks: with one block more than the radius has bits, two
fingerprints within the radius agree in at least one whole block, so none is missed. A candidate counts
when the Jaccard similarity of its 5-word shingles and the item's reaches 0.75, plain or weighted. A
shingle weighs one over the number of items that hold it, so phrases common to many items count little;
one that no item holds weighs as much as the item's own do on average. A text shorter than an item is
compared with it as one window.

A window whose shingles of any items are fewer, and weigh less, than that similarity asks of an item of
its length cannot match, and is not fingerprinted.

Defined cases: a NULL or empty text holds nothing; an item without words is never found; repeated items
are all reported; repeated rows are reported alike; an empty table on either side gives no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.llm.minhash import WORDS_PER_SHINGLE, hash_shingles, hash_words
from lendwise.sources.files import read_table

LEAST_SIMILARITY = 0.75
RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)
#: Items sent to the tasks at once; a larger benchmark is searched in several parts.
ITEMS_AT_ONCE = 100_000

MATCHES = "array<struct<item_id:bigint,first_word:bigint,n_words:bigint,similarity:double>>"


def sim_hash(windows: np.ndarray) -> np.ndarray:
    """64-bit SimHash of each row of word hashes."""
    bits = np.unpackbits(np.ascontiguousarray(windows).view(np.uint8).reshape(*windows.shape, 8), axis=2)
    set_bits = bits.sum(axis=1, dtype=np.int32)
    return np.packbits(2 * set_bits > windows.shape[1], axis=1).view(np.uint64).reshape(-1)


class ItemsOfLength:
    """The benchmark items of one length in words, indexed by the blocks of their fingerprints."""

    def __init__(self, ids: list[int], words: np.ndarray):
        self.ids, self.length = ids, words.shape[1]
        self.fingerprints = sim_hash(words)
        self.shingles = [np.unique(hash_shingles(w)) for w in words]
        self.blocks = self.cut(self.fingerprints)

    @staticmethod
    def cut(fingerprints: np.ndarray) -> np.ndarray:
        shifts = np.arange(RADIUS + 1, dtype=np.uint64) * np.uint64(BLOCK_BITS)
        return (fingerprints[:, None] >> shifts) & np.uint64((1 << BLOCK_BITS) - 1)

    def near(self, fingerprints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs (place in ``fingerprints``, item) within the radius, found by their common blocks."""
        blocks = self.cut(fingerprints)
        step = max(1, (1 << 20) // len(self.ids))
        for at in range(0, len(blocks), step):
            common = (blocks[at:at + step, None, :] == self.blocks[None]).any(axis=2)
            windows, items = np.nonzero(common)
            near = np.bitwise_count(fingerprints[at + windows] ^ self.fingerprints[items]) <= RADIUS
            yield from zip((at + windows[near]).tolist(), items[near].tolist())


class Benchmark:
    """All items, by length, and the weights of their shingles."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        by_length: dict[int, list] = {}
        for item, words in zip(ids, hash_words(pa.array(texts, pa.string()))):
            if len(words):
                by_length.setdefault(len(words), []).append((item, words))
        self.lengths = [ItemsOfLength([i for i, _ in some], np.stack([w for _, w in some])) for some in by_length.values()]
        self.sizes = sorted({min(WORDS_PER_SHINGLE, length) for length in by_length})
        held = [s for items in self.lengths for s in items.shingles]
        self.shingles, counts = np.unique(np.concatenate(held) if held else np.empty(0, np.uint64), return_counts=True)
        self.weights = 1 / counts
        self.known = np.zeros(1 << 22, bool)
        self.known[self._slot(self.shingles)] = True
        for items in self.lengths:
            weights = [self.weigh(s, 0.0) for s in items.shingles]
            items.mean_weights = [float(w.mean()) for w in weights]
            items.least_weight = LEAST_SIMILARITY * min(w.sum() for w in weights) - 1e-9
            items.least_count = LEAST_SIMILARITY * min(map(len, weights))

    def _slot(self, shingles: np.ndarray) -> np.ndarray:
        return shingles & np.uint64(len(self.known) - 1)

    def weigh(self, shingles: np.ndarray, unknown: float) -> np.ndarray:
        """Weight of each shingle; ``unknown`` for those that no item holds."""
        weights = np.full(len(shingles), unknown)
        maybe = np.flatnonzero(self.known[self._slot(shingles)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.shingles, shingles[maybe]), len(self.shingles) - 1)
            weights[maybe] = np.where(self.shingles[at] == shingles[maybe], self.weights[at], unknown)
        return weights

    def similarity(self, window: np.ndarray, item: np.ndarray, unknown: float) -> float:
        """The larger of the plain and the weighted similarity; ``unknown`` is the weight of shingles that no item holds."""
        common, every = np.intersect1d(window, item, assume_unique=True), np.union1d(window, item)
        return float(max(len(common) / len(every), self.weigh(common, unknown).sum() / self.weigh(every, unknown).sum()))

    def search(self, words: np.ndarray) -> list[tuple]:
        """Best place of each item that a text holds: (item, first word, words, similarity)."""
        best: dict[int, tuple] = {}
        for size in self.sizes:
            weights = self.weigh(hash_shingles(words, size), 0.0) if len(words) >= size else np.empty(0)
            if not weights.any():
                continue
            before = np.concatenate([[0], np.cumsum(weights)])
            known = np.concatenate([[0], np.cumsum(weights > 0)])
            for items in self.lengths:
                if min(WORDS_PER_SHINGLE, items.length) != size:
                    continue
                run = min(items.length, len(words)) - size + 1
                starts = np.flatnonzero((before[run:] - before[:-run] >= items.least_weight)
                                        | (known[run:] - known[:-run] >= items.least_count))
                for at in range(0, len(starts), 4096):
                    self._match(words, items, starts[at:at + 4096], best)
        return sorted(best.values())

    def _match(self, words: np.ndarray, items: ItemsOfLength, starts: np.ndarray, best: dict[int, tuple]) -> None:
        length = min(items.length, len(words))
        windows = words[starts[:, None] + np.arange(length)]
        for place, item in items.near(sim_hash(windows)):
            alike = self.similarity(np.unique(hash_shingles(windows[place])), items.shingles[item], items.mean_weights[item])
            if alike >= LEAST_SIMILARITY and alike > best.get(items.ids[item], (0, 0, 0, 0.0))[3]:
                best[items.ids[item]] = (items.ids[item], int(starts[place]), length, alike)


def _search(texts: Column, benchmark: Broadcast) -> Column:
    names = ("item_id", "first_word", "n_words", "similarity")

    def search_batch(texts: pa.Array) -> pa.Array:
        kind = pa.struct([(n, pa.float64() if n == "similarity" else pa.int64()) for n in names])
        found = [[dict(zip(names, m)) for m in benchmark.value.search(words)] for words in hash_words(texts)]
        return pa.array(found, pa.list_(kind))

    return F.arrow_udf(search_batch, MATCHES)(texts)


def find_items(text: Column, items: DataFrame) -> Column:
    """Matches of all ``items`` (``item_id``, ``text``) in a text column, as an array."""
    spark = items.sparkSession
    parts, part = [], ([], [])
    for item, words in items.select("item_id", "text").toLocalIterator():
        part[0].append(item)
        part[1].append(words)
        if len(part[0]) == ITEMS_AT_ONCE:
            parts, part = [*parts, part], ([], [])
    return F.flatten(F.array(*[_search(text, spark.sparkContext.broadcast(Benchmark(*p))) for p in [*parts, part]]))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``) that hold no benchmark item, with their columns unchanged."""
    return docs.filter(F.size(find_items(F.col("text"), items)) == 0)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in each document, with its best place."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", F.explode(find_items(F.col("text"), read_table(spark, folder, "benchmark"))).alias("m"))
    return found.select("doc_id", "m.*")
