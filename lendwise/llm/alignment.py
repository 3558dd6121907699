"""Alignment of two tokenizers' tokens over the same texts, for example to carry embeddings from one vocabulary to another.

Both tokenizers see a text with a space before it. An A token and a B token are linked where their bytes
overlap. Where tokens of both end at the same byte the text is cut, and the tokens between two cuts are a group.

1. Tasks encode blocks of texts, write both sequences of ids to a file a block, and count its pairs of linked ids.
2. The counts are summed over all blocks, and sums go back to the blocks that hold the pair.
3. Each block is read and aligned again, now with the corpus-wide counts beside its links.

Within a block all documents are merged at once: one vector holds the current A and B token of each, and every
step links them, advances what ends first and drops what is finished. Long documents are cut into stretches of
A tokens that run side by side, so they take no more steps than others.

Defined cases: a text that is NULL or empty, or that a tokenizer does not give back byte by byte, has no tokens;
names of special tokens are plain text; repeated keys and rows are reported each; of equally frequent partners of a
B id all are best; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from lendwise.llm.storage import open_random, write_whole
from lendwise.llm.subwords import (
    PieceTable, SplitTexts, group_batches, join_ids, list_ids, load_tokenizer, piece_table, tokenizer_path)
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace

PIECE_FILE = "piece_bpe_32k.model"
#: A tokens of a document that are merged one after the other.
STRETCH = 256
#: Text encoded and merged at once.
BLOCK_BYTES = 4 << 20


def piece_model_path(folder: str | None = None) -> str:
    """The sentence-piece model in ``folder``, by default that of the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


class SentenceCoder:
    """Ids of a sentence-piece model, which puts a space before every text itself.

    A text whose pieces do not spell it gets the id after the last one, which has no bytes.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids]

    def encode(self, texts: list[str]) -> list[list[int]]:
        spell = self.bytes.__getitem__
        return [ids if b"".join(map(spell, ids)) == b" " + text.encode() else [len(self.bytes)]
                for text, ids in zip(texts, self.model.encode(texts, num_threads=1))]

    encode_spaced = encode

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        return list_ids(*join_ids(self.encode(pieces.to_pylist())))


@lru_cache(maxsize=1)
def sentence_table(path: str) -> PieceTable:
    return PieceTable(SentenceCoder(path), 500_000)


@lru_cache(maxsize=1)
def token_lengths(path_a: str, path_b: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every token of both vocabularies."""
    vocabulary = load_tokenizer(path_a).get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():  # a byte-level vocabulary writes a character for each byte
        lengths[i] = len(token)
    return lengths, np.array([*map(len, sentence_table(path_b).coder.bytes), 0])


def link_tokens(ends_a: np.ndarray, ends_b: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links of a block in order: A token, B token, and whether both end at the same byte.

    ``ends_a`` and ``ends_b`` are the bytes at which tokens end, over all documents on end; ``counts`` are the A
    tokens of each document.
    """
    stretches = -(-counts // STRETCH)
    owner = np.repeat(np.arange(len(counts)), stretches)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    start = (np.cumsum(counts) - counts)[owner] + number * STRETCH
    stop = np.append(start, len(ends_a))[1:]
    # A stretch starts within the B token that holds its first byte, and ends within the one that holds its last.
    a, b = start, np.searchsorted(ends_b, np.append(0, ends_a)[start], "right")
    room = (stop - start) + np.searchsorted(ends_b, ends_a[stop - 1]) - b
    place = np.cumsum(room) - room
    links_a, links_b = np.full(room.sum(), -1, np.int32), np.empty(room.sum(), np.int32)
    cuts = np.zeros(room.sum(), bool)
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links_a[place], links_b[place], cuts[place] = a, b, end_a == end_b
        a, b, place = a + (end_a <= end_b), b + (end_b <= end_a), place + 1
        going = a < stop
        if not going.all():
            a, b, place, stop = a[going], b[going], place[going], stop[going]
    used = links_a >= 0
    return links_a[used], links_b[used], cuts[used]


def _align(a: np.ndarray, b: np.ndarray, counts: np.ndarray, paths: tuple[str, str]):
    """Links and cuts of a block, and the number of each link's pair of ids by first appearance, with those pairs."""
    lengths_a, lengths_b = token_lengths(*paths)
    link_a, link_b, cuts = link_tokens(np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b]), counts)
    pairs = pa.array(a[link_a].astype(np.int64) << 32 | b[link_b]).dictionary_encode()
    return link_a, link_b, cuts, pairs.indices.to_numpy(), pairs.dictionary.to_numpy()


def _write_blocks(batches: Iterator[pa.RecordBatch], folder: str, paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Encode and store blocks of texts; returns their pairs of linked ids, and a row without a pair for each block."""
    for group in group_batches(batches, 1, BLOCK_BYTES):
        texts = SplitTexts(group.column(1))
        (a, n_a), (b, n_b) = texts.encode(piece_table(paths[0]), spaced=True), texts.encode(sentence_table(paths[1]))
        spelt = []
        for ids, sizes, lengths in zip((a, b), (n_a, n_b), token_lengths(*paths)):
            spelt.append(np.add.reduceat(np.append(lengths[ids], 0), np.cumsum(sizes) - sizes) * (sizes > 0))
        size = pc.binary_length(texts.texts).to_numpy()
        whole = (size > 0) & (spelt[0] == size + 1) & (spelt[1] == size + 1)
        a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
        n_a, n_b = n_a * whole, n_b * whole

        block = int.from_bytes(os.urandom(8), "little") >> 1  # of its own for every attempt of a task
        small = [list_ids(ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32), n) for ids, n in ((a, n_a), (b, n_b))]
        stored = pa.record_batch([group.column(0), *small], ["key", "a", "b"])
        with write_whole(f"{folder}/{block:016x}.arrow") as out:
            with pa.ipc.new_stream(out, stored.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(stored)
        *_, numbers, pairs = _align(a, b, n_a, paths)
        columns = [np.append(np.arange(len(pairs)), -1), np.append(pairs >> 32, -1), np.append(pairs & 0xFFFFFFFF, -1),
                   np.append(np.bincount(numbers, minlength=len(pairs)), 0)]
        for at in range(0, len(pairs) + 1, 50_000):
            part = [pa.array(c[at:at + 50_000], pa.int64()) for c in columns]
            yield pa.record_batch([pa.array(np.full(len(part[0]), block)), *part], ["block", "number", "a", "b", "links"])


def write_alignments(docs: DataFrame, key: str, folder: str, paths: tuple[str, str], work: Workspace) -> DataFrame:
    """Encode ``text`` of all rows with both tokenizers into files under ``folder``, about 4 MB of text each.

    Returns the pairs of linked ids of every block: ``block``, ``number``, ``a``, ``b`` and their ``links``.
    """
    texts = docs.select(F.col(key).alias("key"), "text")
    return work.materialize(texts.mapInArrow(partial(_write_blocks, folder=folder, paths=paths),
                                             "block long, number long, a long, b long, links long"), "pairs")


def count_links(pairs: DataFrame) -> DataFrame:
    """Links of each pair of ids in the whole corpus, and whether no other A id has more with the same B id."""
    totals = pairs.filter("number >= 0").groupBy("a", "b").agg(F.sum("links").alias("links"))
    most = totals.groupBy("b").agg(F.max("links").alias("most"))  # a row for each id of a vocabulary at most
    return totals.join(F.broadcast(most), "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def read_block(folder: str, block: int) -> pa.Table:
    """``key`` and ids ``a`` and ``b`` of every document of a block."""
    with open_random(f"{folder}/{block:016x}.arrow") as source, pa.ipc.open_stream(source) as stream:
        return stream.read_all().combine_chunks()


@lru_cache(maxsize=1)
def _token_names(size: int) -> np.ndarray:
    """Decimal ids, each followed by ``,``, ``|`` and ``;`` in turn."""
    return np.array([f"{i}{mark}" for i in range(size) for mark in ",|;"], "S")


def write_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """Ids of both sides as they stand in ``a1,a2|b1;a3|b2,b3``, a piece of text each.

    ``last_a`` and ``last_b`` mark the tokens that end a group.
    """
    ends_a, ends_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    names = _token_names(1 << int(max(a.max(initial=0), b.max(initial=0))).bit_length())
    text = np.empty(len(a) + len(b), names.dtype)
    text[np.arange(len(a)) + np.append(0, ends_b + 1)[group_a]] = names[3 * a.astype(np.int64) + last_a]
    text[np.arange(len(b)) + ends_a[group_b] + 1] = names[3 * b.astype(np.int64) + 2 * last_b]
    return text


def _measure_block(rows: pa.Table, folder: str, paths: tuple[str, str]) -> pa.Table:
    """Measures of the documents of one block, with the corpus-wide counts of its pairs in ``rows``."""
    block = read_block(folder, rows.column("block")[0].as_py())
    a, b = (block.column(c).combine_chunks() for c in ("a", "b"))
    n_a, n_b = (pc.list_value_length(side).to_numpy() for side in (a, b))
    a, b = a.flatten().to_numpy(), b.flatten().to_numpy()
    link_a, link_b, cuts, numbers, pairs = _align(a, b, n_a, paths)
    known = rows.filter(pc.greater_equal(rows.column("number"), 0))
    total, best = np.empty(len(pairs), np.int64), np.empty(len(pairs), bool)
    total[known.column("number").to_numpy()] = known.column("total").to_numpy()
    best[known.column("number").to_numpy()] = known.column("best").to_numpy()

    owner = np.repeat(np.arange(len(n_a)), n_a)[link_a]
    ends = np.searchsorted(owner, np.arange(len(n_a) + 1))  # links are in the order of documents
    add = lambda values: np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends])
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[link_a[cuts]] = last_b[link_b[cuts]] = True
    text, at = write_groups(a, b, last_a, last_b), np.append(0, np.cumsum(n_a + n_b))
    hashes = [sha256(text[start:end].tobytes().translate(None, b"\0")[:-1]).hexdigest() if end > start else ""
              for start, end in zip(at, at[1:])]
    return pa.table([block.column("key"), *map(pa.array, (n_a.astype(np.int64), n_b.astype(np.int64), add(cuts), np.diff(ends),
                     add(best[numbers]), add(total[numbers]), hashes))],
                    names=["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def measure_alignments(pairs: DataFrame, counts: DataFrame, folder: str, paths: tuple[str, str], key_type: str) -> DataFrame:
    """How each document aligns: tokens, groups, links, links to a best partner, the sum of its links' counts, and a hash of its groups."""
    known = pairs.join(counts.withColumnRenamed("links", "total"), ["a", "b"], "left").select("block", "number", "total", "best")

    def measure(rows: pa.Table) -> pa.Table:
        return _measure_block(rows, folder, paths)

    return known.groupBy("block").applyInArrow(measure, f"key {key_type}, n_a long, n_b long, n_groups long, n_links long,"
                                               " n_best long, count_sum long, groups_sha256 string")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece tokenizer over every document."""
    work, paths = Workspace(spark, name="alignment"), (tokenizer_path(), piece_model_path())
    files = work.path("blocks")
    pairs = write_alignments(read_table(spark, folder, "documents"), "doc_id", files, paths, work)
    counts = work.materialize(count_links(pairs), "counts")
    return measure_alignments(pairs, counts, files, paths, "long").withColumnRenamed("key", "doc_id")
