"""Secret scans that read every distinct content once.

Each version of a file or document is addressed by the SHA-256 of its content. A ledger on shared
storage holds what was found in every (content, rule version) pair, so a later run scans only
contents or rules that it has not seen, however many paths or versions hold them. Findings are then
joined back to all paths.

Defined cases: a NULL text counts as empty and has no findings; equal texts are scanned once and
report alike; a repeated row is reported as often as it occurs; an empty table gives no rows.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.llm.words import count_code_points
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace, path_exists

#: Rises with every change of the patterns below, so that known contents are scanned again.
RULE_VERSION = 1

#: Patterns per kind of secret, in the order in which findings at the same place are listed.
#: ``assign`` is matched against text whose letters A-Z are lower case.
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
PATTERNS = {
    "access": re.compile(rb"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(rb"[0-9a-f]{24,}"),
    "private_key": re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    "web_token": re.compile(rb"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    "service_token": re.compile(rb"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,})"),
}
KINDS = ("assign", *PATTERNS)
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 6
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, in code points, by start and then by kind as listed."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text.lower()) if len(m[1]) >= MIN_ASSIGNED]
    for kind, pattern in PATTERNS.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    places, at, points = {}, 0, 0
    for place in sorted({x for _, start, end in found for x in (start, end)}):
        points += count_code_points(text[at:place])
        places[place], at = points, place
    return sorted(((kind, places[start], places[end]) for kind, start, end in found),
                  key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _scan_batch(texts: pa.Array) -> pa.Array:
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    rows = ([dict(zip(("kind", "start", "end"), f)) for f in find_secrets(t.as_py() or b"")] for t in texts)
    return pa.array(list(rows), pa.list_(item))


def scan_text(text: Column) -> Column:
    return F.arrow_udf(_scan_batch, SPANS)(text.cast("binary"))


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def update_ledger(versions: DataFrame, ledger: str, rule_version: int = RULE_VERSION) -> DataFrame:
    """Scan the contents of ``versions`` (``text``) that ``ledger`` lacks, and return its findings.

    The ledger is a Parquet folder; one run at a time may write to it. Returns ``blob`` and ``spans``
    of the contents that hold a secret.
    """
    spark = versions.sparkSession
    contents = versions.select(content_address(F.col("text")).alias("blob"), "text")
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).filter(F.col("rule_version") == rule_version).select("blob")
        contents = contents.join(seen, "blob", "left_anti")
    # Copies are dropped before the shuffle too, so a text held by many rows is sent about once a task.
    scanned = contents.dropDuplicates(["blob"]).select(
        "blob", F.lit(rule_version).alias("rule_version"), scan_text(F.col("text")).alias("spans"))
    scanned.write.mode("append").parquet(ledger)
    return (spark.read.parquet(ledger)
            .filter((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).select("blob", "spans"))


def scan_versions(versions: DataFrame, paths: list[str], ledger: str,
                  rule_version: int = RULE_VERSION) -> DataFrame:
    """The columns in ``paths`` of every row of ``versions``, with its ``blob`` and ``spans``."""
    findings = update_ledger(versions, ledger, rule_version).withColumnRenamed("blob", "found_in")
    keyed = versions.select(F.struct(*paths).alias("path"), content_address(F.col("text")).alias("blob"))
    joined = keyed.join(findings, F.col("blob") == F.col("found_in"), "left")
    return joined.select("path.*", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of the basic kinds' spans."""
    work = Workspace(spark, name="secrets")
    found = scan_versions(read_table(spark, folder, "documents"), ["doc_id"], work.path("ledger"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(_listed(of_kind(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), "blob")
