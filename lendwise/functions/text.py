"""Text normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters removed from both ends of free text: blank, tab, line feed,
# carriage return, vertical tab and form feed.
EDGE_WHITESPACE = " \t\n\r\u000b\u000c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing blanks, tabs and line breaks (``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(EDGE_WHITESPACE))


def tidy_lower(c: Column | str) -> Column:
    return strip_blanks(F.lower(_col(c)))


def tidy_upper(c: Column | str) -> Column:
    return strip_blanks(F.upper(_col(c)))


def slug(c: Column | str) -> Column:
    """Lower-case, blanks and hyphens turned into ``_`` ('Late (16-30 days)' -> 'late_(16_30_days)')."""
    return F.translate(F.lower(_col(c)), " -", "__")


def slug_no_parens(c: Column | str) -> Column:
    """``slug`` with parentheses dropped, as database column names need ('late_16_30_days')."""
    return F.translate(F.lower(_col(c)), " -()", "__")


def spaced(c: Column | str) -> Column:
    """Lower-case with hyphens and underscores turned into blanks ('Late (16-30 days)' -> 'late (16 30 days)')."""
    return F.translate(F.lower(_col(c)), "-_", "  ")


def nan_to_null(c: Column | str) -> Column:
    """A float NaN becomes NULL, so it is neither counted nor averaged."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
