"""Brand queries: performance, co-occurrence and name resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import COMPLIANCE, MENTIONS, MODERATION, SENTIMENT, TREND
from brandreel.jobs.reporting import update_reach_sketches
from brandreel.operators import brands, reach, spelling
from brandreel.runtime import make_unique_path
from brandreel.sources.library import open_library, read_results


def brand_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's weekly share of videos per content category."""
    return brands.brand_share_of_voice(*read_results(spark, data_dir, SENTIMENT))


def brand_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's net sentiment per day and over a rolling seven-day window."""
    return brands.brand_sentiment_trend(*read_results(spark, data_dir, SENTIMENT))


def brand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of brands that co-occur in videos, with their lift."""
    return brands.brand_pairs(*read_results(spark, data_dir, SENTIMENT))


def brand_rivalry_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by centrality in the graph of competitor references between brands."""
    return brands.brand_rivalry_rank(*read_results(spark, data_dir, SENTIMENT))


def seen_versus_spoken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare video model detections with transcript mentions for each brand."""
    return brands.seen_versus_spoken(
        *read_results(spark, data_dir, SENTIMENT, MENTIONS)
    )


def brand_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each brand appears in flagged or non-compliant videos."""
    results = read_results(spark, data_dir, SENTIMENT, MODERATION, COMPLIANCE)
    return brands.brand_risk_exposure(*results)


def paid_versus_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volume and sentiment of each brand's paid and organic spoken mentions."""
    return brands.paid_versus_organic(*read_results(spark, data_dir, MENTIONS))


def campaign_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top three safe, approved videos by campaign opportunity."""
    results = read_results(spark, data_dir, SENTIMENT, TREND, COMPLIANCE, MODERATION)
    return brands.campaign_shortlist(*results)


def resolve_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each brand spelling to the lexicon, allowing one typo."""
    spellings = spelling.count_brand_spellings(
        *read_results(spark, data_dir, SENTIMENT, MENTIONS)
    )
    lexicon = open_library(spark, data_dir).read("lexicon_terms")
    return spelling.resolve_brand_names(spellings, lexicon)


def brand_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled brand names without a lexicon by transitively linking single typos."""
    spellings = spelling.count_brand_spellings(
        *read_results(spark, data_dir, SENTIMENT, MENTIONS)
    )
    return spelling.brand_spelling_groups(spellings)


def approx_brand_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the results into the stored sketches and estimate distinct files per brand and month."""
    path = output or make_unique_path(spark, "reach")
    sketches = update_reach_sketches(
        path, *read_results(spark, data_dir, SENTIMENT, MENTIONS)
    )
    return reach.estimate_brand_reach(sketches.read())


def approx_frequent_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent free-text drivers of positive, neutral and negative brand sentiment."""
    return reach.frequent_drivers(*read_results(spark, data_dir, SENTIMENT))
