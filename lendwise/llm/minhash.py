"""Word shingles of texts and their SuperMinHash signatures, in numpy, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lendwise.llm.words import copy_texts

WORDS_PER_SHINGLE = 5
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """64-bit hash of every word of each text, in order; letters A-Z count as lower case."""
    if not len(texts):
        return []
    words = pc.ascii_split_whitespace(pc.ascii_lower(copy_texts(texts)))
    coded = words.flatten().dictionary_encode()
    distinct = np.fromiter((xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    numbers = coded.indices.to_numpy()
    # White space at a text's ends leaves an empty string there.
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[numbers]
    ends = np.concatenate([[0], np.cumsum(filled)])[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()]
    return np.split(distinct[numbers[filled]], ends[:-1])


def hash_shingles(words: np.ndarray, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, np.uint64)
    for i in range(size):
        total += mix(words[i:i + runs] * _ODD[i] + np.uint64(i))
    return mix(total)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, ascending."""
    return [np.unique(hash_shingles(words)) for words in hash_words(texts)]


def super_min_hash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signatures, one row per set; every set must have an element.

    Each element deals its ranks 0, 1, 2, ... to the places of a random permutation of its own, and a
    place keeps the least (rank, random fraction) it is dealt. In round j all elements deal rank j. A
    set whose places all hold less than rank j cannot change any more and stops early. Signatures of
    two sets agree at a place with a probability equal to the sets' Jaccard similarity.
    """
    lengths = np.array([len(s) for s in sets])
    least = np.full(len(sets) * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    seeds = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    places = None
    for rank in range(size):
        draw = mix(seeds + _ODD[:1] * np.uint64(rank + 1))
        swap = rank + ((draw >> np.uint64(32)) % np.uint64(size - rank)).astype(np.int64)
        fraction = draw & np.uint64(0xFFFFFFFF)
        if places is None:
            place = swap
        else:
            rows = np.arange(len(seeds))
            place = places[rows, swap].astype(np.int64)
            places[rows, swap] = places[:, rank]
        np.minimum.at(least, owner * size + place, (np.uint64(rank) << np.uint64(32)) | fraction)
        if rank + 1 == size:
            break
        open_sets = least.reshape(-1, size).max(axis=1) >= np.uint64(rank + 1) << np.uint64(32)
        going = open_sets[owner]
        if not going.any():
            break
        if places is None:
            places = np.tile(np.arange(size, dtype=np.uint16), (int(going.sum()), 1))
            places[np.arange(len(places)), swap[going]] = 0
        elif not going.all():
            places = places[going]
        if not going.all():
            seeds, owner = seeds[going], owner[going]
    return least.reshape(-1, size)


def hash_bands(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` neighbouring places; bands at different places never share one."""
    parts = signatures.reshape(len(signatures), -1, rows)
    total = np.arange(parts.shape[1], dtype=np.uint64)[None, :] * _ODD[1] + np.uint64(1)
    for i in range(rows):
        total = mix(total + parts[:, :, i] * _ODD[2])
    return total
