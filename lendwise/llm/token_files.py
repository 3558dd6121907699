"""Token ids of documents in compact binary files.

Documents are written in ascending order of their key, one file per range of keys. A file is a
sequence of blocks, each of about 6 MB of text. Within a block ids are replaced by their rank by
frequency, and each rank takes as few whole bytes as it needs (one for the 256 most frequent ids).
The lengths stand apart from the ranks in control bytes, two bits an id, so a reader finds all
lengths by one table lookup and needs no loop over ids.

Block layout, integers little-endian: ``b"TIDS"``, then five unsigned 64-bit sizes (documents, ids,
distinct ids, bytes of ranks, bytes of keys), then

- the distinct ids by falling frequency, smaller id first on ties, as unsigned 32-bit integers
- the number of ids of each document as unsigned 64-bit integers
- the control bytes, four ids each, lowest bits first
- the ranks' bytes, low byte first
- the documents' keys as an Arrow stream

Defined cases: a NULL text is encoded as empty and holds only the end id; repeated keys and rows are
all written, next to each other; NULL keys come first; an empty table gives no files and no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.llm.storage import open_random, write_whole
from lendwise.llm.subwords import encode_texts, group_batches, tokenizer_path
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace

MAGIC = b"TIDS"
END_ID = 2

#: The lengths in bytes of the four ranks that each value of a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids by frequency, control bytes and rank bytes of ``ids``."""
    # Ids of a vocabulary are small enough to be places in a table; others are numbered first.
    known, place = (None, ids) if ids.max(initial=0) < 1 << 22 else np.unique(ids, return_inverse=True)
    counts = np.bincount(place)
    order = np.flatnonzero(counts)
    order = order[np.argsort(-counts[order], kind="stable")]
    rank = np.empty(len(counts), "<u4")
    rank[order] = np.arange(len(order), dtype="<u4")
    ranks, distinct = rank[place], order if known is None else known[order]
    lengths = 1 + (ranks >= 1 << 8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return distinct.astype("<u4"), control, data


def unpack_ids(distinct: np.ndarray, control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ids that ``pack_ids`` packed, as unsigned 32-bit integers."""
    lengths = LENGTHS[control].reshape(-1)[:count]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[at].astype("<u4")
    for more in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > more)
        ranks[longer] |= data[at[longer] + more].astype("<u4") << np.uint32(8 * more)
    return distinct[ranks]


def _pack_block(keys: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    distinct, control, data = pack_ids(ids)
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([keys], ["key"])
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    named = sink.getvalue().to_pybytes()
    yield MAGIC
    yield np.array([len(sizes), len(ids), len(distinct), len(data), len(named)], "<u8").tobytes()
    yield distinct.tobytes()
    yield sizes.astype("<u8").tobytes()
    yield control.tobytes()
    yield data.tobytes()
    yield named


def _write_file(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode one range of documents into one file; returns its number, name and size."""
    groups = group_batches(batches, column=1)
    first = next(groups, None)
    if first is None:
        return
    number = TaskContext.get().partitionId()
    uri = f"{folder}/part-{number:06d}.ids"
    documents = total = 0
    with write_whole(uri) as out:
        for group in chain([first], groups):
            ids, sizes = encode_texts(group.column(1), tokenizer, plain=False)
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            for part in _pack_block(group.column(0), sizes + 1, ids):
                out.write(part)
            documents, total = documents + len(sizes), total + len(ids)
    pa.default_memory_pool().release_unused()  # the worker goes on to other tasks
    yield pa.record_batch([[number], [uri], [documents], [total]], ["number", "file", "documents", "ids"])


def write_token_files(docs: DataFrame, key: str, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of ``text`` of all rows, each document closed by ``end_id``, in order of ``key``.

    Returns one row per file: ``file``, ``documents``, ``ids`` and ``start``, the ids before it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), "text")
    # The text's hash splits a key that very many rows share, and fixes the order of its rows.
    order = ["key", F.xxhash64("text")]
    written = (texts.repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(partial(_write_file, folder=folder, tokenizer=tokenizer, end_id=end_id),
                           "number long, file string, documents long, ids long"))
    files, start = [], 0
    for row in sorted(written.collect()):  # one row per file
        files.append((row.file, row.documents, row.ids, start))
        start += row.ids
    return spark.createDataFrame(files, "file string, documents long, ids long, start long")


def read_blocks(uri: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, ids per document and all ids of each block of a file."""
    with open_random(uri) as source:
        while magic := source.read(4):
            if magic != MAGIC:
                raise ValueError(f"{uri} is not a token file, or is damaged")
            documents, ids, distinct, data, named = map(int, np.frombuffer(source.read(40), "<u8"))
            table = np.frombuffer(source.read(4 * distinct), "<u4")
            sizes = np.frombuffer(source.read(8 * documents), "<u8").astype(np.int64)
            control = np.frombuffer(source.read(-(-ids // 4)), np.uint8)
            ranks = np.frombuffer(source.read(data), np.uint8)
            keys = pa.ipc.open_stream(source.read(named)).read_all().column(0).combine_chunks()
            yield keys, sizes, unpack_ids(table, control, ranks, ids)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            start = file["start"]
            for keys, sizes, ids in read_blocks(file["file"]):
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[end - size:end].tobytes()) for end, size in zip(ends, sizes)]
                yield pa.record_batch([keys, pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                                      ["key", "start", "n_tokens", "ids_crc32"])
                start += int(ends[-1])


def describe_token_files(files: DataFrame, key_type: str) -> DataFrame:
    """Read all files back: place, size and checksum of each document's ids."""
    spread = files.repartition(max(1, files.count()), "start")
    return spread.mapInArrow(_describe, f"key {key_type}, start long, n_tokens long, ids_crc32 long")


def _read_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column("file").to_pylist():
            for keys, sizes, ids in read_blocks(file):
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.record_batch([keys, pa.ListArray.from_arrays(offsets, ids.astype(np.int32))], ["key", "ids"])


def read_token_files(files: DataFrame, key_type: str) -> DataFrame:
    """Key and ids of every document."""
    spread = files.repartition(max(1, files.count()), "start")
    return spread.mapInArrow(_read_ids, f"key {key_type}, ids array<int>")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and report, from the files, where each document lies."""
    docs = read_table(spark, folder, "documents")
    files = write_token_files(docs, "doc_id", Workspace(spark, name="tokens").path("ids"), tokenizer_path())
    return describe_token_files(files, "long").withColumnRenamed("key", "doc_id")
