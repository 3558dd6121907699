"""Round trips and extraction: CSV files, HTML pages, sampling."""

import html
import os
import re
import tempfile
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from lendwise.jobs import batch
from lendwise.schema import RAW_SCHEMA
from lendwise.sources import files
from lendwise.sources.files import read_csv, read_table, write_csv
from lendwise.sources.pages import extract_name_code
from lendwise.workspace import Workspace
from tests.conftest import rows_match


def test_csv_round_trip_keeps_every_value(spark, odd_dir):
    src = read_table(spark, odd_dir, "loan_extract")
    # made-up rows with awkward text: quotes, separators, line breaks, blanks, empty and NULL
    extra = spark.createDataFrame([
        (1, 'a "quoted", value', "", " lead", "trail ", None, 0.1 + 0.2, None, "x\r\ny", "CA", None, None, None,
         1e-300, "CA", 25.0, " 36 months", None, 1, "7 July 2016", True, "Joint App", "car", "ünïcödé\ttab"),
    ], RAW_SCHEMA)
    both = src.unionByName(extra)
    target = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    write_csv(both, os.path.join(target, "out"))
    back = read_csv(spark, os.path.join(target, "out"), RAW_SCHEMA)
    assert rows_match(back.collect(), both.collect(), rel=0, abs_tol=0)


class _Rows(HTMLParser):
    """Independent reader built on the standard library: body rows of tables, cells as text."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.rows, self.in_body, self.row, self.cell = [], 0, None, None

    def handle_starttag(self, tag, attrs):
        if tag == "tbody":
            self.in_body += 1
        elif tag == "tr" and self.in_body:
            self.row = []
        elif tag == "td" and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag == "tbody":
            self.in_body -= 1
        elif tag == "td" and self.cell is not None:
            self.row.append("".join(self.cell))
            self.cell = None
        elif tag == "tr" and self.row is not None:
            if len(self.row) >= 3:
                self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)

    def handle_entityref(self, name):
        if self.cell is not None:
            self.cell.append(html.unescape(f"&{name};"))

    def handle_charref(self, name):
        if self.cell is not None:
            self.cell.append(html.unescape(f"&#{name};"))


def _clean(text):
    return re.sub(r"\s+", " ", text.replace("\xa0", " ")).strip(" ")


def test_page_extraction_matches_html_parser(spark, odd_dir):
    pages = read_table(spark, odd_dir, "state_pages").select("page_id", "html")
    expected = set()
    for r in pages.dropDuplicates(["page_id"]).collect():
        p = _Rows()
        p.feed(r.html)
        for i, cells in enumerate(p.rows, start=1):
            expected.add((r.page_id, i, _clean(cells[0]), _clean(cells[2])))
    got = {tuple(r) for r in extract_name_code(pages).collect()}
    assert got == expected and len(got) > 0


def test_page_extraction_odd_markup(spark):
    # made-up page: upper-case tags, wrapped names, entities, a header row and a short row
    page = ("<table><thead><tr><th>N</th><th>K</th><th>C</th></tr></thead><TBODY>"
            "<tr><TD><a href='#'>New\n  Mexico</a></TD><td>State &amp; member</td><td> NM </td></tr>"
            "<tr><td>only</td><td>two</td></tr>"
            "<TR class='x'><td>A &lt;b&gt; &amp;lt;</td><td>k</td><td>ZZ</td><td>1900</td></TR>"
            "</TBODY></table><table><tr><td>a</td><td>b</td><td>c</td></tr></table>")
    pages = spark.createDataFrame([(1, page), (1, page), (2, "<p>no table</p>")], "page_id long, html string")
    got = sorted(tuple(r) for r in extract_name_code(pages).collect())
    assert got == [(1, 1, "New Mexico", "NM"), (1, 2, "A <b> &lt;", "ZZ")]


def test_page_extraction_follows_the_markup(spark):
    # made-up pages: end tags left out, a row in a comment, tables in cells, quotation marks in attributes
    row = "<tr><td>{}<td>State<td>{}"
    nested = "<table><tbody><tr><td>Inner</td><td>k</td><td>IN</td></tr></tbody></table>"
    pages = {
        1: "<table><tbody>" + row.format("Ohio", "OH") + row.format("Utah", "UT") + "</table><p>after</p>",
        2: "<table><tbody><!-- <tr><td>Gone</td><td>k</td><td>GO</td></tr> -->" + row.format("Iowa<!-- x -->", "IA") + "</tbody></table>",
        3: f"<table><tbody><tr><td>Outer {nested}</td><td>k</td><td>OU</td></tr>" + row.format("Maine", "ME") + "</tbody></table>",
        4: "<table><thead><tr><td>a<td>b<td>c<tbody>" + row.format("<b title='1 > 0' lang=it's>Texas</b>", "TX") + "<tfoot>" + row.format("no", "NO"),
        5: "<table><tbody><tr><th>Head<td>Guam<td>k<td>GU<script>'<td>'</script></table>",
        6: None, 7: "", 8: "<tbody><tr><td>cut<td>k<td>C"}
    got = sorted(tuple(r) for r in extract_name_code(spark.createDataFrame([*pages.items()], "page_id long, html string")).collect())
    assert got == [(1, 1, "Ohio", "OH"), (1, 2, "Utah", "UT"), (2, 1, "Iowa", "IA"), (3, 1, "Outer InnerkIN", "OU"), (3, 2, "Inner", "IN"),
                   (3, 3, "Maine", "ME"), (4, 1, "Texas", "TX"), (5, 1, "Guam", "GU"), (8, 1, "cut", "C")]


def test_sample_is_seeded_and_partition_independent(spark, mid_dir):
    a = batch.loan_sample(spark, mid_dir, 0.1, 7)
    n = read_table(spark, mid_dir, "loan_extract").count()
    k = a.count()
    assert abs(k - 0.1 * n) <= 5 * (n * 0.1 * 0.9) ** 0.5
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        b = batch.loan_sample(spark, mid_dir, 0.1, 7)
        assert b.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    c = batch.loan_sample(spark, mid_dir, 0.1, 8)
    assert sorted(map(tuple, c.collect()), key=str) != sorted(map(tuple, a.collect()), key=str)
    assert a.where(F.col("loan_id").isNull()).count() == 0


def test_csv_to_parquet_and_compacted_write(spark):
    from lendwise.sources.files import csv_to_parquet, write_parquet

    folder = tempfile.mkdtemp(prefix="convert-", dir="/tmp")
    # made-up loan rows, one with an empty description and one with NULLs
    rows = spark.createDataFrame([
        (1, "CU1", "nurse", "2 years", "RENT", 50000.0, None, "Verified", "123xx", "CA", 1.0, 2.0, "Current",
         1000.0, "CA", 1000.0, " 36 months", 0.1, 3, "7 July 2016", False, "Individual", "car", ""),
        (2, None, None, None, "OWN", 1.5, None, None, None, None, None, None, "Default", 25.0, None, 25.0, None,
         None, 35, None, None, None, "other", None),
    ], RAW_SCHEMA)
    write_csv(rows, os.path.join(folder, "csv"))
    back = csv_to_parquet(spark, os.path.join(folder, "csv"), os.path.join(folder, "pq"))
    assert rows_match(back.collect(), rows.collect(), rel=0, abs_tol=0)
    write_parquet(rows.repartition(4), os.path.join(folder, "one"), files=1)
    assert len([f for f in os.listdir(os.path.join(folder, "one")) if f.endswith(".parquet")]) == 1


def test_csv_files_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 10)
    target = Workspace(spark, name="csv").path("out")
    write_csv(spark.range(35).coalesce(1).withColumn("note", F.lit("two\nlines")), target)
    back = read_csv(spark, target, "id long, note string")
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(row["count"] for row in per_file) == [5, 10, 10, 10]
    assert sorted(map(tuple, back.collect())) == [(i, "two\nlines") for i in range(35)]


def test_enrich_with_repeated_dimension_keys(spark):
    from lendwise.operators.relational import conform_to_schema, enrich_with_default, top_n
    from pyspark.sql import types as T

    loans = spark.createDataFrame([(1, "CA"), (2, "ZZ"), (3, None), (4, "CA")], "loan_id long, addr_state string")
    dim = spark.createDataFrame([("CA", "California"), ("CA", "Calif."), ("NY", "New York")],
                                "state_code string, state_name string")
    got = {r.loan_id: r.state_name for r in
           enrich_with_default(loans, dim, "addr_state", "state_code", "state_name", "Unknown").collect()}
    assert got == {1: "Calif.", 2: "Unknown", 3: "Unknown", 4: "Calif."}
    target = T.StructType([T.StructField("addr_state", T.StringType()), T.StructField("extra", T.IntegerType()),
                           T.StructField("loan_id", T.IntegerType())])
    conformed = conform_to_schema(loans, target)
    assert conformed.columns == ["addr_state", "extra", "loan_id"] and conformed.schema == target
    ranked = top_n(loans, [F.col("addr_state").asc_nulls_last(), F.col("loan_id").desc()], 3).collect()
    assert [(r.position, r.loan_id) for r in ranked] == [(1, 4), (2, 1), (3, 2)]


def test_workspace_lives_under_the_checkpoint_dir(spark):
    from lendwise.workspace import Workspace, checkpoint_root

    root = checkpoint_root(spark)
    ws = Workspace(spark, name="probe")
    assert ws.root.startswith(root.rstrip("/") + "/lendwise-probe-")
    back = ws.materialize(spark.range(5), "five")
    assert back.count() == 5 and Workspace(spark).root != ws.root


def test_exports_are_read_by_their_headings(spark):
    from lendwise.sources.files import csv_to_parquet, read_export

    work = Workspace(spark, name="export-test")
    schema = "loan_id long, emp_title string, annual_inc double, pymnt_plan boolean"
    # made-up loans with awkward text
    rows = [(1, ' a, "b"\nc ', 0.1, True), (2, "", None, None), (3, None, 1e300, False), (3, "été", 2.0, True), (None, "x", 3.0, True)]
    table = spark.createDataFrame(rows, schema)
    titles = {"loan_id": "Loan Id", "emp_title": "Emp Title", "annual_inc": "Annual Inc", "pymnt_plan": " pymnt plan"}
    for i, order in enumerate([table.columns, table.columns[::-1], ["pymnt_plan", "loan_id", "annual_inc", "emp_title"]]):
        part = spark.createDataFrame(rows[2 * i:2 * i + 2], schema).select([F.col(c).alias(titles[c] if i else c) for c in order])
        write_csv(part.withColumn("Extra, Note", F.lit(1)) if i == 2 else part, work.path("csv", str(i)))
    for _ in range(2):  # loading again replaces the table
        back = csv_to_parquet(spark, work.path("csv"), work.path("table"), table.schema)
        assert back.schema == table.schema and sorted(back.collect(), key=str) == sorted(table.collect(), key=str)
    write_csv(table.drop("emp_title"), work.path("csv", "9"))
    with pytest.raises(ValueError, match="emp_title"):
        read_export(spark, work.path("csv"), table.schema)
