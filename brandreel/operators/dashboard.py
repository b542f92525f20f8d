"""Dashboard metrics and review queues.

Inputs are the flattened views: `appearances` is BRAND_SENTIMENT_FLAT, `safety` is
CONTENT_SAFETY_SUMMARY and `compliance` is COMPLIANCE_SUMMARY. Model output is compared verbatim,
without normalization.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandreel.analyses import FAILING_RECOMMENDATIONS, FLAGGED_MODERATION_ACTIONS
from brandreel.functions.measures import named_exprs, percentage
from brandreel.operators.outcomes import FAILS_COMPLIANCE, NEEDS_MODERATION
from brandreel.operators.ranking import ranked_counts, with_row_number
from brandreel.runtime import materialize

TOP_BRANDS = 20
PLATFORMS = {
    "YouTube": "youtube_safe",
    "TikTok": "tiktok_safe",
    "Instagram": "instagram_safe",
}

BRAND_DETAIL_COLUMNS = (
    "file_name",
    "detected_brand",
    "brand_specific_sentiment",
    "brand_role",
    "sentiment_confidence",
    "screen_time_pct",
    "content_category",
)
MODERATION_QUEUE_COLUMNS = (
    "file_path",
    "file_name",
    "safety_rating",
    "moderation_action",
    "violence_level",
    "hate_speech_level",
    "age_rating",
)
COMPLIANCE_QUEUE_COLUMNS = (
    "file_path",
    "file_name",
    "placement_quality",
    "ftc_compliant",
    "brand_safety_score",
    "approval_recommendation",
)

# Chart metrics emitted for each row of a view, as SQL expressions for (panel, label, value).
APPEARANCE_METRICS = (
    "'top_brands', detected_brand, 1",
    "'sentiment', brand_specific_sentiment, 1",
)
SAFETY_METRICS = (
    "'moderation', moderation_action, 1",
    *(
        f"'platform_{status}', '{platform}', int({flag} {predicate})"
        for platform, flag in PLATFORMS.items()
        for status, predicate in (("safe", "IS TRUE"), ("unsafe", "IS NOT TRUE"))
    ),
)
COMPLIANCE_METRICS = ("'approval', approval_recommendation, 1",)


def brand_stats(appearances: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute appearance counts, positive_pct and `extra_aggs` per brand, including null."""
    counts = appearances.groupBy("detected_brand").agg(
        *named_exprs(
            total_appearances="count(*)",
            positive_count="count_if(brand_specific_sentiment = 'positive')",
            **extra_aggs,
        )
    )
    return counts.withColumn(
        "positive_pct", percentage("positive_count", "total_appearances")
    )


def top_brands(appearances: DataFrame, limit: int = TOP_BRANDS) -> DataFrame:
    """Return `brand_stats` for the most frequent brands, in descending order of frequency."""
    return brand_stats(appearances).orderBy(*_brand_frequency_order()).limit(limit)


def rank_brands(counts: DataFrame, limit: int = TOP_BRANDS) -> DataFrame:
    """Add positive_pct to per-brand `counts`, and a 1-based top_rank for the top `limit` brands."""
    sort_cols = _brand_frequency_order()
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("top_rank")
    top_ranks = (
        counts.orderBy(*sort_cols)
        .limit(limit)
        .select(F.col("detected_brand").alias("ranked"), rank)
    )
    stats = counts.withColumn(
        "positive_pct", percentage("positive_count", "total_appearances")
    )
    return stats.join(
        F.broadcast(top_ranks), F.expr("detected_brand <=> ranked"), "left"
    ).drop("ranked")


def _brand_frequency_order() -> list[Column]:
    return [F.desc("total_appearances"), F.asc_nulls_last("detected_brand")]


def brand_details(appearances: DataFrame) -> DataFrame:
    """Return every brand appearance with its role, confidence and screen time."""
    return appearances.selectExpr(*BRAND_DETAIL_COLUMNS)


def sentiment_distribution(appearances: DataFrame) -> DataFrame:
    """Count appearances per sentiment, most frequent first."""
    sentiments = appearances.selectExpr("brand_specific_sentiment AS sentiment")
    return ranked_counts(sentiments, "sentiment")


def moderation_breakdown(safety: DataFrame) -> DataFrame:
    """Count moderation results per action, most frequent first."""
    return ranked_counts(safety.selectExpr("moderation_action AS action"), "action")


def approval_breakdown(compliance: DataFrame) -> DataFrame:
    """Count compliance results per recommendation, most frequent first."""
    recommendations = compliance.selectExpr("approval_recommendation AS recommendation")
    return ranked_counts(recommendations, "recommendation")


def moderation_queue(safety: DataFrame) -> DataFrame:
    """Return all content that needs moderation, ranked with the most severe action first."""
    severity = F.expr(
        f"array_position(array{FLAGGED_MODERATION_ACTIONS}, moderation_action)"
    )
    return _build_review_queue(
        safety.where(NEEDS_MODERATION), severity, MODERATION_QUEUE_COLUMNS
    )


def compliance_queue(compliance: DataFrame) -> DataFrame:
    """Return all videos that failed the compliance audit, ranked by ascending safety score."""
    score_order = F.asc_nulls_last("brand_safety_score")
    return _build_review_queue(
        compliance.where(FAILS_COMPLIANCE), score_order, COMPLIANCE_QUEUE_COLUMNS
    )


def platform_suitability_wide(safety: DataFrame) -> DataFrame:
    """Count safe and unsafe results per platform. A null flag counts as unsafe."""
    flags = ", ".join(f"'{platform}', {flag}" for platform, flag in PLATFORMS.items())
    return (
        safety.selectExpr(f"stack({len(PLATFORMS)}, {flags}) AS (platform, is_safe)")
        .groupBy("platform")
        .agg(
            *named_exprs(
                safe="count_if(is_safe)", unsafe="count_if(is_safe IS NOT TRUE)"
            )
        )
    )


def platform_suitability(safety: DataFrame) -> DataFrame:
    """Unpivot `platform_suitability_wide` to one row per platform and status."""
    wide = platform_suitability_wide(safety)
    return wide.unpivot("platform", ["safe", "unsafe"], "status", "count")


def headline_kpis(
    appearances: DataFrame, safety: DataFrame, compliance: DataFrame
) -> DataFrame:
    """Return one row of KPIs: brand count, positive_pct, flagged count and compliance failures."""
    brands = brand_stats(appearances).selectExpr(
        "count(detected_brand) AS brands",
        "sum(positive_count) AS positive",
        "sum(total_appearances) AS appearances",
    )
    flagged = safety.selectExpr(f"count_if({NEEDS_MODERATION}) AS flagged")
    failing = compliance.selectExpr(f"count_if({FAILS_COMPLIANCE}) AS failing")
    combined = brands.unionByName(flagged, True).unionByName(failing, True)
    totals = combined.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in combined.columns)
    )
    return totals.withColumn(
        "positive_pct", percentage("positive", "appearances")
    ).selectExpr(
        "brands AS total_brands",
        "positive_pct",
        "flagged AS flagged_count",
        "failing AS compliance_fail_count",
    )


def panel_values(
    appearances: DataFrame, safety: DataFrame, compliance: DataFrame
) -> DataFrame:
    """Return all dashboard chart values as (panel, label, value) rows.

    Each input is scanned once; the KPIs are derived from the other panels' counts.
    """
    metric_dfs = [
        explode_metrics(appearances, APPEARANCE_METRICS),
        explode_metrics(safety, SAFETY_METRICS),
        explode_metrics(compliance, COMPLIANCE_METRICS),
    ]
    grouped = reduce(DataFrame.union, metric_dfs).groupBy("panel", "label")
    return build_panels_from_counts(grouped.agg(*named_exprs(value="sum(value)")))


def explode_metrics(
    df: DataFrame, metrics: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Explode each row into one (panel, label, value) row per metric, plus `passthrough_cols`."""
    stack_expr = f"stack({len(metrics)}, {', '.join(metrics)}) AS (panel, label, value)"
    return df.selectExpr(stack_expr, *passthrough_cols)


def build_panels_from_counts(counts: DataFrame) -> DataFrame:
    """Build the `panel_values` result from `explode_metrics` rows summed by panel and label."""
    counts = materialize(counts)
    sort_cols = [F.desc("value"), F.asc_nulls_last("label")]
    top_brands_panel = (
        counts.where("panel = 'top_brands'").orderBy(*sort_cols).limit(TOP_BRANDS)
    )
    other_panels = counts.where("panel != 'top_brands' AND label IS NOT NULL")
    return _build_kpi_panel(counts).union(top_brands_panel).union(other_panels)


def _build_kpi_panel(counts: DataFrame) -> DataFrame:
    def sum_expr(panel: str, condition: str = "true") -> str:
        return (
            f"coalesce(sum(value) FILTER (WHERE panel = '{panel}' AND {condition}), 0)"
        )

    positive_pct = percentage(
        sum_expr("sentiment", "label = 'positive'"), sum_expr("top_brands")
    )
    kpis = counts.agg(
        positive_pct.alias("positive_pct"),
        *named_exprs(
            total_brands="count_if(panel = 'top_brands' AND label IS NOT NULL)",
            flagged_count=sum_expr(
                "moderation", f"label IN {FLAGGED_MODERATION_ACTIONS}"
            ),
            compliance_fail_count=sum_expr(
                "approval", f"label IN {FAILING_RECOMMENDATIONS}"
            ),
        ),
    )
    return kpis.unpivot([], kpis.columns, "label", "value").selectExpr(
        "'kpi' AS panel", "*"
    )


def _build_review_queue(
    df: DataFrame, priority: Column, columns: tuple[str, ...]
) -> DataFrame:
    sort_cols = [priority, *map(F.asc_nulls_last, columns)]
    numbered = with_row_number(df.selectExpr(*columns), sort_cols, "queue_position")
    return numbered.selectExpr("queue_position", *columns)
