"""Flattened, typed views of the stored model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import FILE_ANALYSES
from brandreel.operators import views
from brandreel.sources.library import open_library


def brand_sentiment_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per brand appearance in a video."""
    return _read(spark, data_dir, views.BRAND_SENTIMENT_FLAT)


def content_safety_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per moderation response: ratings, harm levels and platform flags."""
    return _read(spark, data_dir, views.CONTENT_SAFETY_SUMMARY)


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per compliance audit: placement, tone, disclosure, score, recommendation."""
    return _read(spark, data_dir, views.COMPLIANCE_SUMMARY)


def products_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product detected in a video."""
    return _read(spark, data_dir, views.PRODUCTS_FLAT)


def trends_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trend detected in a video, with the model's evidence."""
    return _read(spark, data_dir, views.TRENDS_FLAT)


def safety_flags_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per safety flag in a compliance audit, with the audit's required edits."""
    return _read(spark, data_dir, views.SAFETY_FLAGS_FLAT)


def brand_mentions_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per brand mentioned in an audio or video transcript."""
    return _read(spark, data_dir, views.BRAND_MENTIONS_FLAT)


def video_combined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cataloged video to the payload, error and time of its analyses and transcript."""
    library = open_library(spark, data_dir)
    results = library.results_of(FILE_ANALYSES)
    return views.video_combined_view(library.catalog(), results, library.is_sharded)


def _read(spark: SparkSession, data_dir: str, view: views.FlatView) -> DataFrame:
    return view.of(open_library(spark, data_dir).results(view.analysis))
