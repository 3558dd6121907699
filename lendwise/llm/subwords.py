"""Subword ids of texts, encoded inside tasks with a byte-level tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendwise.llm.words import copy_texts

#: Tasks already use every core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Bytes of text whose distinct pieces are encoded together.
GROUP_BYTES = 6 << 20


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default that of the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


#: Letters of which every run is one word to the tokenizer, and marks that it always cuts off a word's end.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,;:!?"


@lru_cache(maxsize=2)
def load_tokenizer(path: str, plain: bool = True) -> Tokenizer:
    """The tokenizer as it is, or with ``plain`` one that takes names of special tokens for ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def _shown_bytes() -> dict[int, int]:
    """The character that a byte-level vocabulary writes for each byte: printable ones stand for themselves."""
    hidden = [byte for byte in range(256) if not (0x21 <= byte < 0x7F or 0xA1 <= byte and byte != 0xAD)]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


def join_ids(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in order, and how many each list has."""
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts


def list_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), pa.array(ids))


class ByteCoder:
    """Ids of a byte-level tokenizer."""

    def __init__(self, path: str, plain: bool = True):
        self.tokenizer, self.shown = load_tokenizer(path, plain), _shown_bytes()

    def _show(self, text: str) -> str:
        return text.encode().decode("latin-1").translate(self.shown)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_spaced(self, texts: list[str]) -> list[list[int]]:
        return self.encode([" " + text for text in texts])

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of every piece with a space before it; no piece may hold a line break.

        Plain words go straight to the model. The others go through the whole tokenizer in lines of 500; a
        line break next to a space is an id of its own.
        """
        plain = pc.match_substring_regex(pieces, f"^[{_LETTERS}]+$").to_numpy(zero_copy_only=False)
        words, rest = pieces.filter(pa.array(plain)).to_pylist(), pieces.filter(pa.array(~plain)).to_pylist()
        cut, space = self.tokenizer.model.tokenize, chr(self.shown[0x20])
        ids, counts = join_ids([[t.id for t in cut(space + (w if w.isascii() else self._show(w)))] for w in words])
        parts, sizes = [ids], [counts]
        mark = self.encode(["\n"])[0][0]
        for at in range(0, len(rest), 10_000):  # the tokenizer's results take far more memory than the ids
            some = rest[at:at + 10_000]
            ids, _ = join_ids(self.encode([" " + "\n ".join(some[i:i + 500]) + "\n" for i in range(0, len(some), 500)]))
            parts.append(ids[ids != mark])
            sizes.append(np.diff(np.flatnonzero(ids == mark), prepend=-1) - 1)
        place = np.empty(len(pieces), np.int64)
        place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(pieces))
        return list_ids(np.concatenate(parts), np.concatenate(sizes)).take(pa.array(place))


class PieceTable:
    """Ids of the pieces met lately. It lives as long as the worker and is started anew when full."""

    def __init__(self, coder: ByteCoder, most: int = 600_000):
        self.coder, self.most = coder, most
        self.pieces = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Ids of distinct ``pieces``, encoding only those that the table lacks."""
        if len(self.pieces) > self.most:
            self.pieces, self.ids = self.pieces[:0], self.ids[:0]
        place = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(pc.is_null(place))
        if len(new):
            place = place.to_numpy(zero_copy_only=False).copy()
            place[np.isnan(place)] = len(self.pieces) + np.arange(len(new))
            place = pa.array(place.astype(np.int64))
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.ids = pa.concat_arrays([self.ids, self.coder.encode_pieces(new)])
        return self.ids.take(place)


class ByteTable(PieceTable):
    """Looks words up without the marks at their end, which are tokens of their own."""

    def encode(self, pieces: pa.Array) -> pa.Array:
        ended = pc.extract_regex(pieces, f"^(?P<word>.*[0-9{_LETTERS}])(?P<marks>[{_MARKS}]+)$")
        cut = pa.array(ended.is_valid().to_numpy(zero_copy_only=False))
        words = pc.if_else(cut, ended.field("word"), pieces).dictionary_encode()
        marks = pc.if_else(cut, ended.field("marks"), "").dictionary_encode()
        known = pa.concat_arrays([super().encode(words.dictionary), list_ids(*join_ids(self.coder.encode(marks.dictionary.to_pylist())))])
        both = np.stack([words.indices.to_numpy(), marks.indices.to_numpy() + len(words.dictionary)], axis=1).reshape(-1)
        counts = pc.list_value_length(known).to_numpy()[both].reshape(-1, 2).sum(axis=1)
        return list_ids(known.take(pa.array(both)).flatten().to_numpy(), counts)


@lru_cache(maxsize=2)
def piece_table(path: str, plain: bool = True) -> PieceTable:
    return ByteTable(ByteCoder(path, plain))


class SplitTexts:
    """Texts cut at single spaces, so that each distinct piece is encoded once.

    The ids are those of each whole text: no token reaches across a single space between two other
    characters. Texts with other white space next to a space are encoded whole.
    """

    def __init__(self, texts: pa.Array):
        self.texts = copy_texts(texts)
        split = pc.split_pattern(self.texts, " ")
        self.starts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        self.numbers, self.pieces = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        self.firsts = split.flatten().take(pa.array(self.starts))
        trimmed = pc.utf8_trim_whitespace(self.pieces)
        joined = pc.or_(pc.equal(pc.binary_length(self.pieces), 0), pc.not_equal(trimmed, self.pieces)).to_numpy(zero_copy_only=False)
        self.sizes = np.diff(np.append(self.starts, len(self.numbers)))
        self.whole = (np.add.reduceat(joined[self.numbers].astype(np.int64), self.starts) > 0) & (self.sizes > 1)
        # A piece with a line break inside cannot share a line with others.
        broken = pc.match_substring_regex(self.pieces, r"[\r\n]").to_numpy(zero_copy_only=False)
        self.plain, self.apart = np.flatnonzero(~joined & ~broken), np.flatnonzero(~joined & broken)

    def encode(self, table: PieceTable, spaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has; ``spaced`` puts a space before every text."""
        known = table.encode(self.pieces.take(pa.array(self.plain)))
        # A text's first piece has no space before it; a text encoded whole is its own first piece.
        firsts = pc.if_else(pa.array(self.whole), self.texts, self.firsts).to_pylist()
        more, sizes = join_ids(table.coder.encode_spaced(self.pieces.take(pa.array(self.apart)).to_pylist())
                               + (table.coder.encode_spaced if spaced else table.coder.encode)(firsts))
        lists = pa.concat_arrays([known, list_ids(more, sizes)])
        place = np.zeros(len(self.pieces), np.int64)
        place[self.plain] = np.arange(len(self.plain))
        place[self.apart] = len(self.plain) + np.arange(len(self.apart))

        used = place[self.numbers]
        used[self.starts] = len(self.plain) + len(self.apart) + np.arange(len(self.texts))
        kept = ~np.repeat(self.whole, self.sizes)
        kept[self.starts] = True
        lengths = np.where(kept, pc.list_value_length(lists).to_numpy()[used], 0)
        return lists.take(pa.array(used[kept])).flatten().to_numpy(), np.add.reduceat(lengths, self.starts)


def encode_texts(texts: pa.Array, path: str, plain: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` in order, and how many each text has; NULL counts as empty."""
    if not len(texts):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    return SplitTexts(texts).encode(piece_table(path, plain))


def group_batches(batches: Iterator[pa.RecordBatch], column: int, most: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Join small batches, and cut large ones, to about ``most`` bytes of ``column``; longer rows stay whole."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        at = 0
        while at < len(lengths):
            end = at + max(1, int(np.searchsorted(np.cumsum(lengths[at:]), most - size, "right")))
            held.append(batch.slice(at, end - at))
            size += int(lengths[at:end].sum())
            at = end
            if size >= most or at < len(lengths):
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if size or any(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
