"""Helper expressions for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Alias each SQL expression by its keyword, e.g. `agg(*named_exprs(files="count(*)"))`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def percentage(numerator: str, denominator: str) -> Column:
    """Return the percentage rounded half up to one decimal place, or 0 if `denominator` is 0.

    Integer arithmetic keeps the rounding exact: with doubles, 23 of 80 would give 28.7, not 28.8.
    """
    return F.expr(
        f"((2000 * {numerator} + {denominator}) div greatest(2 * {denominator}, 1)) / 10"
    )
