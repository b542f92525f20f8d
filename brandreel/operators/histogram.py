"""Equal-width histograms with round-number bin edges."""

from __future__ import annotations

import itertools
import math
import sys
from fractions import Fraction

from pyspark.sql import DataFrame

from brandreel.functions.measures import named_exprs
from brandreel.runtime import materialize_with_metrics


def histogram(
    rows: DataFrame, column: str, max_bins: int = 20, weight: str = "1L"
) -> DataFrame:
    """Bin the finite values of `column`, returning bin_start, bin_end and count per non-empty bin.

    Bins are half-open, [start, end), except that the last bin also includes the maximum. Each row
    is weighted by the SQL expression `weight`.
    """
    weighted = rows.select(*named_exprs(value=column, weight=weight))
    grouped = weighted.where("abs(value) < double('inf')").groupBy("value")
    value_counts, bounds = materialize_with_metrics(
        grouped.agg(*named_exprs(count="sum(weight)")),
        low="min(value)",
        high="max(value)",
    )
    edges = compute_bin_edges(bounds["low"] or 0.0, bounds["high"] or 0.0, max_bins)
    edge_literals = [f"double('{edge!r}')" for edge in edges]
    bin_index = " + ".join(
        ["0", *(f"int(value >= {edge})" for edge in edge_literals[1:-1])]
    )
    edge_array = f"array({', '.join(edge_literals)})"
    return (
        value_counts.selectExpr(f"{bin_index} AS bin", "count")
        .groupBy("bin")
        .agg(*named_exprs(count="sum(count)"))
        .selectExpr(
            f"{edge_array}[bin] AS bin_start",
            f"{edge_array}[bin + 1] AS bin_end",
            "count",
        )
    )


def compute_bin_edges(low: float, high: float, max_bins: int) -> list[float]:
    """Return edges that cover the range in at most `max_bins` bins.

    Edges are multiples of the smallest suitable step of 1, 2 or 5 times a power of ten. Floats are
    interpreted by their decimal representation, so 0.3 falls exactly on an edge with step 0.1.
    """
    if max_bins < 2:
        raise ValueError("A histogram needs room for at least two bins.")
    if low == high:
        return [float(math.floor(low)), float(math.floor(low) + 1)]
    start = Fraction(repr(low))
    end = Fraction(repr(high))
    min_width = (end - start) / max_bins
    max_float = Fraction(sys.float_info.max)
    for exponent in itertools.count(
        len(str(min_width.numerator)) - len(str(min_width.denominator)) - 1
    ):
        for step in (factor * Fraction(10) ** exponent for factor in (1, 2, 5)):
            first_index, last_index = math.floor(start / step), math.ceil(end / step)
            if last_index - first_index <= max_bins:
                edges = (index * step for index in range(first_index, last_index + 1))
                return [float(max(-max_float, min(edge, max_float))) for edge in edges]
