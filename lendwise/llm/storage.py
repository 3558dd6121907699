"""Binary files on shared storage, written and read by tasks.

Paths are URIs that pyarrow can open (``file:``, ``hdfs:``, ``s3:``, ``gs:``); HDFS needs its native
client library on the executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def write_whole(uri: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name only when complete.

    A repeated or speculative task attempt writes to a name of its own and then replaces the file
    with equal content, so readers never see half a file.
    """
    store, path = locate(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(attempt) as out:
        yield out
    store.move(attempt, path)


def open_random(uri: str) -> NativeFile:
    store, path = locate(uri)
    return store.open_input_file(path)
