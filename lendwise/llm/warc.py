"""WARC archives of fetched pages: writing without repeated payloads, and reading in splits.

Each record is a gzip member of its own, as the format asks. A payload that an earlier page has already
stored is written as a ``revisit`` record, which names that page and repeats only the HTTP headers.

Archives are read in byte ranges, many tasks to a file and without an index. A task looks for the gzip
magic in its range and takes a place as the start of a record only if it decodes to a WARC header, since the
magic also occurs inside compressed data. It owns the records that start in its range and reads the last one
to its end, so every record is read once, wherever ranges are cut.

Defined cases: NULL html counts as an empty payload; payloads of under 100 bytes are always stored, and so
is each row that repeats the first page with its payload; NULL urls are left out of the record; a page without
an id is stored unless a page with one holds its payload; an empty table gives no files and no rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.llm.storage import open_random, write_whole
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace

LEAST_SHARED_BYTES = 100
SPLIT_BYTES = 32 << 20
_READ_BYTES, _PIECE_BYTES = 1 << 20, 1 << 14
#: A gzip member as written here and by common crawlers: magic, deflate, known flags.
_MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]", re.DOTALL)
_HEADER_END = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
          "payload_digest string, payload binary")


def _page_uri(page: int | None, url: str | None) -> str:
    """Record id of a page's record; the same in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {url}')}>"


def encode_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                  fetched: datetime) -> bytes:
    """One gzip member that holds a ``response`` record, or a ``revisit`` if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _page_uri(page, url),
              "WARC-Date": fetched.strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
    if page is not None:
        fields["X-Page-ID"] = page
    if refers_to is not None:
        fields |= {"WARC-Profile": IDENTICAL, "X-Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write_archive(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    first = next(rows, None)
    if first is None:
        return
    uri = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    fetched, size = datetime.now(timezone.utc), 0
    with write_whole(uri) as out:
        while first is not None:
            record = encode_record(first["page_id"], first["url"], first["payload"], first["digest"],
                                   first["refers_to"], fetched)
            out.write(record)
            size += len(record)
            first = next(rows, None)
    yield pa.record_batch([[uri], [size]], ["file", "bytes"])


def find_first_copies(pages: DataFrame) -> DataFrame:
    """``pages`` with ``payload``, ``digest`` and ``refers_to``, the page that holds the same payload first."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (pages.filter(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null")
              .select(F.col("digest").alias("shared"), "first"))
    joined = pages.join(shared, F.col("digest") == F.col("shared"), "left")
    return joined.select("page_id", "url", "payload", "digest",
                         F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns ``file`` and ``bytes``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_archive(batches, folder)

    written = find_first_copies(pages).mapInArrow(write, "file string, bytes long").collect()  # one row per file
    return pages.sparkSession.createDataFrame(written, "file string, bytes long")


class _Reader:
    """Bytes of a file from a place that moves forward, read as they are needed."""

    def __init__(self, source: pa.NativeFile, start: int):
        self.source, self.held, self.at, self.first = source, b"", 0, start

    @property
    def place(self) -> int:
        return self.first + self.at

    def more(self) -> bool:
        """Read on; False at the end of the file. Bytes before the place are let go."""
        self.first, self.held, self.at = self.place, self.held[self.at:], 0
        self.source.seek(self.first + len(self.held))
        read = self.source.read(_READ_BYTES)
        self.held += read
        return bool(read)

    def find_magic(self) -> bool:
        while not (found := _MEMBER.search(self.held, self.at)):
            self.at = max(self.at, len(self.held) - 3)  # the magic may be cut here
            if not self.more():
                return False
        self.at = found.start()
        return True

    def decode_record(self) -> bytes | None:
        """The WARC record in the gzip member at this place, and move behind it; None if there is none."""
        unpacker, content, length = zlib.decompressobj(31), bytearray(), 0
        while not unpacker.eof:
            piece = self.held[self.at + length:self.at + length + _PIECE_BYTES]
            if not piece:
                if not self.more():
                    return None
                continue
            try:
                content += unpacker.decompress(piece)
            except zlib.error:
                return None
            length += len(piece)
            if not content.startswith(b"WARC/"[:len(content)]):
                return None
        self.at += length - len(unpacker.unused_data)
        return bytes(content) if content else None


def read_range(uri: str, start: int, end: int) -> Iterator[bytes]:
    """Every record that starts at ``start`` or later and before ``end``."""
    with open_random(uri) as source:
        reader = _Reader(source, start)
        while reader.find_magic() and reader.place < end:
            place = reader.place
            record = reader.decode_record()
            if record:
                yield record
            elif reader.place == place:
                reader.at += 1


def parse_record(record: bytes) -> dict | None:
    """The columns of ``RECORD``, from a response or revisit record; None for other types."""
    head, _, block = record.partition(_HEADER_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http, _, payload = block[:int(fields["Content-Length"])].partition(_HEADER_END)
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    number = lambda name: int(fields[name]) if name in fields else None
    response = fields["WARC-Type"] == "response"
    return {"page_id": number("X-Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("X-Refers-To-Page-ID"),
            "payload_bytes": len(payload) if response or not length else int(length[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if response else read_digest(fields["WARC-Payload-Digest"]),
            "payload": payload if response else None}


def read_digest(value: str) -> str:
    """Lower-case hexadecimal digits of a digest field, which may also be written in base 32."""
    digits = value.split(":", 1)[-1]
    return digits.lower() if re.fullmatch(r"[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64}", digits) else base64.b32decode(digits).hex()


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
    for batch in batches:
        for split in batch.to_pylist():
            held, size = [], 0
            for row in map(parse_record, read_range(split["file"], split["start"], split["end"])):
                if row:
                    held.append(row)
                    size += len(row["payload"] or b"") + 200
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(held, pa.schema(kinds))
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, pa.schema(kinds))


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All page records of ``files`` (``file``, ``bytes``), with the columns of ``RECORD``."""
    starts = F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {split_bytes}L)"))
    splits = files.select("file", starts.alias("start")).withColumn("end", F.col("start") + split_bytes)
    return splits.repartition(max(1, splits.count()), "file", "start").mapInArrow(_read_splits, RECORD)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe, from the archives, the record of each."""
    files = write_archives(read_table(spark, folder, "pages"), Workspace(spark, name="warc").path("archives"))
    return read_archives(files).drop("payload")
