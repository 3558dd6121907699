"""Words and lines of UTF-8 texts, for code that runs inside tasks.

A word is a maximal run of characters other than the space and U+0009 to U+000D.
``bytes.split()`` cuts at exactly these six, and ``bytes.lower()`` changes A-Z only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a regular expression for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def copy_texts(texts: pa.Array) -> pa.Array:
    """Texts in buffers of their own, NULL as empty.

    Arrow's string functions can read the wrong bytes after a part of a larger array is cast.
    """
    return pc.fill_null(texts.take(pa.array(np.arange(len(texts)))), "").cast(pa.large_string())


def count_code_points(text: bytes) -> int:
    return len(text.translate(None, _CONTINUATION_BYTES))


def number_words(words: list[bytes]) -> np.ndarray:
    """Each word's number by first appearance, so that equal words have equal numbers."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def number_windows(numbers: np.ndarray, size: int) -> np.ndarray:
    """Number every window of ``size`` items so that equal windows, and only they, have equal numbers.

    Windows are numbered by joining two shorter ones, so no hash can collide.
    """
    if len(numbers) < size:
        return np.empty(0, np.int64)
    windows, width = numbers, 1
    while width < size:
        step = min(width, size - width)
        left, right = windows[:len(windows) - step], windows[step:]
        windows = np.unique(left * (int(windows.max()) + 1) + right, return_inverse=True)[1].reshape(-1)
        width += step
    return windows


def count_repeated_words(numbers: np.ndarray, size: int) -> int:
    """Words that lie in a window of ``size`` words found at least twice."""
    windows = number_windows(numbers, size)
    if not len(windows):
        return 0
    repeated = np.flatnonzero(np.bincount(windows)[windows] > 1)
    if not len(repeated):
        return 0
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + size, -1)
    return int((np.cumsum(edges) > 0).sum())
