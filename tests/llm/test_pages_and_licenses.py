"""Web pages and licence notices, on small made-up rows."""

import hashlib

import numpy as np
import pytest

from lendwise.llm import  warc
from lendwise.workspace import Workspace

PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages(spark):
    long = "<p>" + "text é " * 40 + "</p>"
    magic = "\x1f\x8b\x08\x00 inside a payload " * 20
    rows = [(3, "http://a.b/3", long), (1, "http://a.b/1 x", long), (2, None, long), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", ""), (8, "u", magic), (9, "u", "y" * 300_000), (None, "u", long), (1, "http://a.b/1 x", long)]
    return spark.createDataFrame(rows, PAGES).repartition(2)


def test_archives_return_every_page(spark, pages):
    files = warc.write_archives(pages, Workspace(spark, name="warc").path("a"))
    rows = pages.collect()
    for split in (100, 1000, 1 << 20):
        read = warc.read_archives(files, split).collect()
        assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in read) == sorted(
            (str(r.page_id), len((r.html or "").encode()), hashlib.sha256((r.html or "").encode()).hexdigest()) for r in rows)
        kinds = {(r.page_id, r.record_type, r.refers_to) for r in read}
        assert {(1, "response", None), (2, "revisit", 1), (3, "revisit", 1), (None, "revisit", 1), (4, "response", None),
                (5, "response", None), (8, "response", None)} <= kinds
        stored = {r.page_id: r.payload for r in read if r.record_type == "response"}
        assert stored[9] == b"y" * 300_000 and stored[6] == b""
    nothing = warc.write_archives(pages.limit(0), Workspace(spark, name="warc").path("a"))
    assert warc.read_archives(nothing).count() == 0


def test_digests_in_base_32():
    assert warc.read_digest("sha1:" + "A" * 32) == "00" * 20
    assert warc.read_digest("sha256:" + "AB" * 32) == "ab" * 32


ARTICLE = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li>menu</li></ul></nav><div class="cookie-notice">We use <b>cookies</b><div>ok</div></div>
<article><h1>Title &amp;&nbsp;more</h1><p>One <b>bold</b>\n word<br>next &lt;tag&gt;<p class="ad">buy</p>
<p>Two<script>if (a < b) document.write("<p>no</p>")</script></p><!-- <p>no</p> --><form><p>name</p></form>
<div id="comments"><article class="comment"><p>reader</p></article></div><p hidden>no</p><p>Three &copy</p></article>
<aside>side</aside><footer>foot</footer></body></html>"""
