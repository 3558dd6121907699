"""Rows of HTML tables in scraped pages.

Pages are read in batches inside tasks, one page at a time. The reader follows the markup as browsers do:
tag names come in any case; ``tr``, ``td`` and ``th`` end where the next one begins or their table ends; comments,
scripts and styles hold no rows; a table may stand inside a cell of another. The rows of a nested table are rows
of their own, and its text also belongs to the cell around it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# A quotation mark opens an attribute's value only right after an equals sign; text between tags matches no group.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*){_ATTRIBUTES}>",
    re.DOTALL | re.IGNORECASE)
SECTIONS = ("tbody", "thead", "tfoot")

# Entities decoded in cell text; '&amp;' goes last so '&amp;lt;' becomes '&lt;', not '<'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]


@dataclass
class _Table:
    """An open table: whether its rows are body rows now, the cells of its open row, and the text of the open cell."""

    in_body: bool = False
    row: list[list[str]] | None = None
    cell: list[str] | None = field(default=None)


def read_body_rows(html: str) -> list[list[str]]:
    """Text of the ``td`` cells of every row inside a ``tbody``, in the order in which rows begin."""
    rows, tables, at = [], [_Table()], 0
    for tag in _MARKUP.finditer(html):
        text, at = html[at:tag.start()], tag.end()
        for table in tables:
            if table.cell is not None:
                table.cell.append(text)
        closing, name, table = bool(tag[2]), (tag[3] or "").lower(), tables[-1]
        if name == "table":
            if not closing:
                tables.append(_Table(in_body=table.in_body))
            elif len(tables) > 1:
                tables.pop()
        elif name in SECTIONS:
            table.row = table.cell = None
            table.in_body = name == "tbody" and not closing
        elif name == "tr":
            table.row, table.cell = None if closing else [], None
            if table.in_body and not closing:
                rows.append(table.row)
        elif name in ("td", "th"):
            table.cell = None if closing else []
            if name == "td" and not closing and table.row is not None:
                table.row.append(table.cell)
    for table in tables:  # the page ends inside a cell
        if table.cell is not None:
            table.cell.append(html[at:])
    return [["".join(cell) for cell in row] for row in rows]


def _read_batch(pages: pa.Array) -> pa.Array:
    return pa.array([read_body_rows(page.as_py() or "") for page in pages], pa.list_(pa.list_(pa.string())))


def cell_text(cell: Column) -> Column:
    """Text of a cell with common entities decoded and every run of white space as one blank."""
    for entity, char in ENTITIES:
        cell = F.replace(cell, F.lit(entity), F.lit(char))
    return F.btrim(F.regexp_replace(cell, r"\s+", " "), F.lit(" "))


def table_rows(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """(page_id, row_number, cells): body rows with at least three cells, numbered from 1 per page.

    A NULL page has no rows.
    """
    rows = pages.select(page_id, F.arrow_udf(_read_batch, "array<array<string>>")(html).alias("rows"))
    return rows.select(page_id, F.posexplode(F.filter("rows", lambda cells: F.size(cells) >= 3)).alias("pos", "cells")).select(
        page_id, (F.col("pos") + 1).cast("int").alias("row_number"), "cells")


def extract_name_code(pages: DataFrame, name_cell: int = 1, code_cell: int = 3) -> DataFrame:
    """(page_id, row_number, state_name, state_code) from cells ``name_cell`` and ``code_cell`` (1-based).

    Pages fetched twice hold the same HTML, so their rows are identical and
    are dropped after extraction, which shuffles only the small extracted rows.
    """
    rows = table_rows(pages)
    out = rows.select("page_id", "row_number",
                      cell_text(F.get(F.col("cells"), name_cell - 1)).alias("state_name"),
                      cell_text(F.get(F.col("cells"), code_cell - 1)).alias("state_code"))
    return out.dropDuplicates(["page_id", "row_number"])
