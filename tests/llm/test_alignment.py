"""Token alignment against a comparison of all token positions."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from lendwise.llm import alignment
from lendwise.llm.subwords import load_tokenizer, tokenizer_path
from lendwise.workspace import Workspace

TEXTS = ["Hello world, this is it.", "  two  spaces\tand\nlines \n", "été 中文 ①", "a <|endoftext|> </s> b", "x", "", None, "old▁mark",
         "unbelievable " * 700, "Hello world, this is it.", "\x00  z"]


def spans(pieces):
    ends = np.cumsum([len(p) for p in pieces])
    return [(int(end) - len(p), int(end)) for p, end in zip(pieces, ends)]


def test_measures_against_all_positions(spark):
    paths, work = (tokenizer_path(), alignment.piece_model_path()), Workspace(spark)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc long, text string").selectExpr("*", "1 AS key", "2 AS block", "3 AS a")
    files = work.path("blocks")
    pairs = alignment.write_alignments(docs, "doc", files, paths, work)
    counts = alignment.count_links(pairs)
    found = {r.key: tuple(r)[1:] for r in alignment.measure_alignments(pairs, counts, files, paths, "long").collect()}

    tokenizer, coder = load_tokenizer(paths[0]), alignment.SentenceCoder(paths[1])
    expected, total = {}, Counter()
    for doc, text in enumerate(TEXTS):
        if not text or "▁" in text:
            expected[doc] = None
            continue
        coded = tokenizer.encode(" " + text, add_special_tokens=False)
        shown = {character: byte for byte, character in coder_bytes(paths[0]).items()}
        a = [(i, bytes(shown[c] for c in tokenizer.id_to_token(i))) for i in coded.ids]
        b = [(i, coder.bytes[i]) for i in coder.model.encode(text)]
        assert b"".join(p for _, p in a) == b"".join(p for _, p in b) == b" " + text.encode()
        at_a, at_b = spans([p for _, p in a]), spans([p for _, p in b])
        links = [(a[i][0], b[j][0]) for i, (s, e) in enumerate(at_a) for j, (t, f) in enumerate(at_b) if s < f and t < e]
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [tuple(",".join(str(side[i][0]) for i, (_, e) in enumerate(at) if low < e <= high) for side, at in ((a, at_a), (b, at_b)))
                  for low, high in zip([0, *cuts], cuts)]
        expected[doc] = len(a), len(b), len(cuts), links, sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()
        total.update(links)
    most = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    assert {(r.a, r.b): (r.links, r.best) for r in counts.collect()} == {p: (n, n == most[p[1]]) for p, n in total.items()}
    for doc, row in expected.items():
        assert found[doc] == ((0,) * 6 + ("",) if row is None else (
            *row[:3], len(row[3]), sum(total[p] == most[p[1]] for p in row[3]), sum(total[p] for p in row[3]), row[4])), TEXTS[doc]


def coder_bytes(path):
    from lendwise.llm.subwords import ByteCoder

    shown = ByteCoder(path).shown
    return {byte: chr(shown.get(byte, byte)) for byte in range(256)}


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_links_do_not_depend_on_the_stretches(monkeypatch, stretch):
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    draw = np.random.default_rng(3)
    ends = [np.unique(np.append(draw.integers(1, 200, 60), [50, 120, 200])) for _ in range(2)]  # documents of 50, 70 and 80 bytes
    counts = np.diff(np.searchsorted(ends[0], [0, 50, 120, 200], "right"))
    a, b, cuts = alignment.link_tokens(*ends, counts)
    begins = [np.append(0, side[:-1]) for side in ends]
    overlap = (begins[0][:, None] < ends[1]) & (begins[1] < ends[0][:, None])
    assert np.array_equal(np.stack([a, b]), np.stack(np.nonzero(overlap)))
    assert np.array_equal(cuts, ends[0][a] == ends[1][b])


def test_empty_table(spark):
    paths, work = (tokenizer_path(), alignment.piece_model_path()), Workspace(spark)
    docs = spark.createDataFrame([], "doc long, text string")
    pairs = alignment.write_alignments(docs, "doc", work.path("blocks"), paths, work)
    assert alignment.measure_alignments(pairs, alignment.count_links(pairs), work.path("blocks"), paths, "long").collect() == []
