"""Parsing of the raw extract's textual terms, lengths and dates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from lendwise.functions.text import _col

# Issue dates look like '7 July 2016' or '07 July 2016'.
ISSUE_DATE_FORMAT = "d MMMM yyyy"


def first_digit_run(c: Column | str) -> Column:
    """The first run of ASCII digits as an int; NULL when there is none or it overflows."""
    return F.regexp_extract(_col(c), r"(\d+)", 1).try_cast("int")


def parse_term(c: Column | str) -> Column:
    """' 36 months' -> 36; 'n/a' and NULL -> NULL."""
    return first_digit_run(c)


def parse_emp_length(c: Column | str, under_one: int = 0) -> Column:
    """Employment length text as whole years.

    '< 1 year' becomes ``under_one`` (0 for the cleaning stage, 1 for the
    analysis table), '10+ years' becomes 10, anything else its first digit run.
    """
    col = _col(c)
    return (
        F.when(col == "< 1 year", F.lit(under_one))
        .when(col == "10+ years", F.lit(10))
        .otherwise(first_digit_run(col))
    )


def parse_issue_date(c: Column | str) -> Column:
    """'d MMMM yyyy' text to a date; malformed, empty or impossible dates give NULL."""
    text = _col(c)
    return F.when(text.rlike(r"^\d{1,2} "), F.try_to_date(text, ISSUE_DATE_FORMAT))
