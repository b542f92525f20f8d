"""Video content queries: products, trends, harmful content, sponsorships and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import COMPLIANCE, MENTIONS, MODERATION, SENTIMENT, TREND
from brandreel.operators import channels, safety, themes, trends
from brandreel.sources.library import open_library, read_results


def rising_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing trends for each week."""
    return trends.rising_trends(*read_results(spark, data_dir, TREND))


def discover_trend_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trends into themes, so a trend with many name variants is reported once."""
    return themes.discover_trend_themes(*read_results(spark, data_dir, TREND))


def trend_theme_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trend name variant to its theme."""
    return themes.trend_theme_members(*read_results(spark, data_dir, TREND))


def archived_trend_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trend name variant in the archived videos to its theme."""
    return themes.trend_theme_members(open_library(spark, data_dir).archived_trends())


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each category by video count."""
    return trends.top_products_by_category(*read_results(spark, data_dir, TREND))


def harm_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of videos by severity level for the nine harm categories."""
    return safety.harm_category_levels(*read_results(spark, data_dir, MODERATION))


def flagged_moments_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each flagged moment to the source video's timeline, accounting for chunk offsets."""
    library = open_library(spark, data_dir)
    return safety.flagged_moments_timeline(
        library.results(MODERATION), library.read("probed_media")
    )


def source_video_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up chunk-level results to the source video."""
    results = read_results(spark, data_dir, SENTIMENT, COMPLIANCE, MODERATION)
    return safety.source_video_verdicts(*results)


def undisclosed_sponsorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sponsored videos whose disclosure is missing, inadequate or unchecked."""
    results = read_results(spark, data_dir, TREND, MENTIONS, COMPLIANCE)
    return safety.undisclosed_sponsorships(*results)


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's library size, moderation and compliance metrics, and most shown brand."""
    results = read_results(spark, data_dir, SENTIMENT, MODERATION, COMPLIANCE)
    return channels.channel_scorecard(open_library(spark, data_dir).catalog(), *results)
