"""Dashboard metrics and review queues, computed over all stored model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandreel.jobs.reporting import refresh_dashboard
from brandreel.operators import dashboard
from brandreel.operators.histogram import histogram
from brandreel.operators.views import (
    BRAND_SENTIMENT_FLAT,
    COMPLIANCE_SUMMARY,
    CONTENT_SAFETY_SUMMARY,
    FlatView,
)
from brandreel.runtime import make_unique_path
from brandreel.sources.library import open_library


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent brands with their share of positive appearances."""
    return dashboard.top_brands(_read_brand_sentiments(spark, data_dir))


def brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appearance count and positive share of each detected brand."""
    return dashboard.brand_stats(_read_brand_sentiments(spark, data_dir))


def brand_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand appearance with its role, confidence and screen time."""
    return _read(spark, data_dir, BRAND_SENTIMENT_FLAT, *dashboard.BRAND_DETAIL_COLUMNS)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one KPI row: brands detected, positive share, flagged content, compliance failures."""
    return dashboard.headline_kpis(
        _read_brand_sentiments(spark, data_dir),
        _read_moderation_actions(spark, data_dir),
        _read_approval_recommendations(spark, data_dir),
    )


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brand appearances by sentiment, most frequent first."""
    return dashboard.sentiment_distribution(_read_brand_sentiments(spark, data_dir))


def moderation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moderation results by action, most frequent first."""
    return dashboard.moderation_breakdown(_read_moderation_actions(spark, data_dir))


def approval_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compliance results by recommendation, most frequent first."""
    return dashboard.approval_breakdown(_read_approval_recommendations(spark, data_dir))


def moderation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all content that needs moderator review, ranked with the most severe action first."""
    columns = dashboard.MODERATION_QUEUE_COLUMNS
    return dashboard.moderation_queue(
        _read(spark, data_dir, CONTENT_SAFETY_SUMMARY, *columns)
    )


def compliance_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all videos that failed the compliance audit, ranked by ascending safety score."""
    columns = dashboard.COMPLIANCE_QUEUE_COLUMNS
    return dashboard.compliance_queue(
        _read(spark, data_dir, COMPLIANCE_SUMMARY, *columns)
    )


def platform_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count safe and unsafe content in long format, one row per platform and status."""
    return dashboard.platform_suitability(_read_platform_flags(spark, data_dir))


def platform_suitability_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count safe and unsafe content in wide format, one row per platform."""
    return dashboard.platform_suitability_wide(_read_platform_flags(spark, data_dir))


def safety_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket brand safety scores into at most 20 equal-width bins with round-number edges."""
    scores = _read(spark, data_dir, COMPLIANCE_SUMMARY, "brand_safety_score")
    return histogram(scores, "brand_safety_score")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all dashboard panels and return the stored (panel, label, value) rows."""
    output_dir = output or make_unique_path(spark, "dashboard")
    return refresh_dashboard(open_library(spark, data_dir), output_dir)[
        "panel_values"
    ].read()


def _read_brand_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("detected_brand", "brand_specific_sentiment")
    return _read(spark, data_dir, BRAND_SENTIMENT_FLAT, *columns)


def _read_moderation_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, CONTENT_SAFETY_SUMMARY, "moderation_action")


def _read_approval_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, COMPLIANCE_SUMMARY, "approval_recommendation")


def _read_platform_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, CONTENT_SAFETY_SUMMARY, *dashboard.PLATFORMS.values())


def _read(
    spark: SparkSession, data_dir: str, view: FlatView, *columns: str
) -> DataFrame:
    return view.of(open_library(spark, data_dir).results(view.analysis), *columns)
