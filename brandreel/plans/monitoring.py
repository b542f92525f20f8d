"""Operational monitoring queries: backlog, failures, data quality and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import ANALYSES, FILE_ANALYSES, MENTIONS, TREND, VIDEO_ANALYSES
from brandreel.operators import catalog, monitoring, validation
from brandreel.sources.library import open_library


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog, with one row per cataloged file and pending analysis."""
    library = open_library(spark, data_dir)
    find_pending = (
        monitoring.pending_in_shards if library.is_sharded else monitoring.pending_files
    )
    return find_pending(library.catalog(), library.results_of(FILE_ANALYSES))


def analysis_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, failed and pending files by upload date and analysis."""
    library = open_library(spark, data_dir)
    return monitoring.analysis_coverage(
        library.catalog(), library.results_of(FILE_ANALYSES)
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from file arrival to first result, per analysis."""
    library = open_library(spark, data_dir)
    return monitoring.latency_quantiles(
        library.catalog(), library.results_of(FILE_ANALYSES)
    )


def response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed model calls across all analyses."""
    library = open_library(spark, data_dir)
    return monitoring.response_errors(library.catalog(), library.results_of(ANALYSES))


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schema violations in stored payloads: required fields, types and allowed values."""
    library = open_library(spark, data_dir)
    results = library.results_of([*VIDEO_ANALYSES, MENTIONS])
    results[TREND] = results[TREND].union(library.archived_trends())
    return validation.validate_responses(results)


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that were computed from an older version of their file."""
    library = open_library(spark, data_dir)
    return monitoring.stale_results(
        library.catalog(),
        library.read("stage_changes"),
        library.results_of(FILE_ANALYSES),
    )


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalogs to the stage listing for missing, deleted, changed and duplicate files."""
    library = open_library(spark, data_dir)
    return catalog.reconcile_catalog(library.read("stage_files"), library.catalog())
