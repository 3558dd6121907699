"""Derived loan features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from lendwise.functions.text import _col
from lendwise.schema import GRADE_BOUNDS, GRADE_LETTERS


def discretize(c: Column | str, bounds: Sequence[float], labels: Sequence[str] | None = None,
               name: str | None = None) -> Column:
    """Label a value by ascending, right-inclusive bounds b_1..b_k.

    v <= b_1 gets label 0, b_i < v <= b_(i+1) label i, v > b_k label k; NULL stays
    NULL. Without labels they are '<name>_0' .. '<name>_k'.
    """
    col = _col(c)
    if list(bounds) != sorted(bounds):
        raise ValueError("bounds must ascend")
    if labels is None:
        if name is None:
            raise ValueError("a name is needed to generate default labels")
        labels = [f"{name}_{i}" for i in range(len(bounds) + 1)]
    if len(labels) != len(bounds) + 1:
        raise ValueError(f"{len(bounds)} bounds need {len(bounds) + 1} labels")
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(col <= bound, F.lit(label)) if expr is None else expr.when(col <= bound, F.lit(label))
    if expr is None:
        return F.when(col.isNotNull(), F.lit(labels[0]))
    return expr.when(col.isNotNull(), F.lit(labels[-1]))


def letter_grade(c: Column | str) -> Column:
    """Sub-grade 1..35 to a letter: A up to 5, B up to 10, ... F up to 30, G above."""
    return discretize(c, GRADE_BOUNDS, GRADE_LETTERS)


def monthly_installment(principal: Column | str, annual_rate: Column | str,
                        months: Column | str) -> Column:
    """Annuity payment P*r*(1+r)^n / ((1+r)^n - 1) with r the monthly rate.

    A zero rate gives P/n; a NULL input or zero months gives NULL.
    """
    p, n = _col(principal), _col(months)
    r = _col(annual_rate) / 12.0
    growth = F.pow(1.0 + r, n)
    annuity = F.try_divide(p * r * growth, growth - 1.0)
    return F.when(r == 0, F.try_divide(p, n)).otherwise(annuity)


def log1p(c: Column | str) -> Column:
    """ln(1+x); NULL for NULL and for x <= -1."""
    return F.log1p(_col(c))


def restore_log1p(c: Column | str, cents: bool = True) -> Column:
    """Inverse of ``log1p``; rounded to cents by default to give currency amounts back."""
    value = F.expm1(_col(c))
    return F.round(value, 2) if cents else value
