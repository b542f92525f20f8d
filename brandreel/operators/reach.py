"""Brand reach and sentiment driver frequencies, computed from compact sketches and aggregates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from brandreel.analyses import MENTIONS, SENTIMENT, Analysis
from brandreel.functions.measures import named_exprs
from brandreel.functions.times import utc_month
from brandreel.operators.answers import (
    union_results,
    select_answers,
    normalize_name_columns,
)

# 2^14 registers: a standard error below 1% in at most 16 KB per sketch.
SKETCH_PRECISION = 14
SKETCH_SCHEMA = "brand string, period string, sketch binary"

_BRAND_LIST_FIELDS = {SENTIMENT: "brands_detected", MENTIONS: "brand_mentions"}


def build_reach_sketches(sentiment: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the files that show or mention each brand, per UTC month."""

    def select_brands(results: DataFrame, analysis: Analysis) -> DataFrame:
        columns = (
            "item.brand_name AS brand",
            "stage || '/' || file_path AS file",
            "stamped_at",
        )
        return select_answers(
            results, analysis, *columns, each=_BRAND_LIST_FIELDS[analysis]
        )

    brand_files = normalize_name_columns(
        union_results({SENTIMENT: sentiment, MENTIONS: mentions}, select_brands),
        "brand",
    )
    return brand_files.groupBy("brand", utc_month("stamped_at").alias("period")).agg(
        *named_exprs(sketch=f"hll_sketch_agg(file, {SKETCH_PRECISION})")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge into one sketch per brand and period. A file in several sketches counts once."""
    all_sketches = reduce(DataFrame.unionByName, sketches)
    return all_sketches.groupBy("brand", "period").agg(
        *named_exprs(sketch="hll_union_agg(sketch)")
    )


def estimate_brand_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct files per brand and month, plus an overall total as period 'all'."""
    overall = merge_sketches(sketches.selectExpr("brand", "'all' AS period", "sketch"))
    return sketches.unionByName(overall).selectExpr(
        "brand", "period", "hll_sketch_estimate(sketch) AS approx_files"
    )


def frequent_drivers(sentiment: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the drivers that make up at least `min_percent` of a sentiment's driver occurrences.

    Map-side aggregation keeps the shuffle small enough for exact counts, and one scan of the
    documents yields both the counts and the totals.
    """
    appearances = select_answers(
        sentiment,
        SENTIMENT,
        "item.sentiment",
        "item.sentiment_drivers",
        each="brands_detected",
    )
    drivers = appearances.where(
        "sentiment IN ('positive', 'neutral', 'negative')"
    ).selectExpr("sentiment", "explode(sentiment_drivers) AS driver")
    counts = (
        normalize_name_columns(drivers, "driver").groupBy("sentiment", "driver").count()
    )
    totals = counts.groupBy("sentiment").agg(*named_exprs(total="sum(count)"))
    return (
        counts.join(totals.hint("broadcast"), "sentiment")
        .where(f"100 * count >= {min_percent} * total")
        .withColumnRenamed("count", "approx_count")
    )
