"""Run each streaming job once over a library's available data and return its output table.

A later call with the same `output` resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import (
    AUDIO,
    COMPLIANCE,
    MENTIONS,
    MODERATION,
    SENTIMENT,
    TRANSCRIPTION,
    VIDEO,
    Analysis,
)
from brandreel.functions.measures import named_exprs
from brandreel.jobs.catalog import import_library
from brandreel.operators.catalog import CATALOG_COLUMNS
from brandreel.operators.partitioning import repartition_narrow_scan
from brandreel.runtime import make_unique_path
from brandreel.sources.filesystem import escape_glob
from brandreel.sources.library import open_library
from brandreel.sources.warehouse import Warehouse
from brandreel.streaming import catalog, reports
from brandreel.streaming.running import await_all_queries, start
from brandreel.streaming.waiting import stream_pending_files


def sync_video_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each change feed insert to the video catalog exactly once and return the catalog."""
    return _run_catalog_sync(spark, data_dir, output, VIDEO)


def sync_audio_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each change feed insert to the audio catalog exactly once and return the catalog."""
    return _run_catalog_sync(spark, data_dir, output, AUDIO)


def stream_first_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the change feed into a catalog with one row per file and its upload count."""
    table = catalog.first_arrivals_table(
        spark, output or make_unique_path(spark, "first-arrivals")
    )
    changes = open_library(spark, data_dir).stream("stage_changes")
    await_all_queries(catalog.track_first_arrivals(changes, table, interval=None))
    return table.read()


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the change feed's inserts, deletes, bytes and oversized files by stage and hour."""
    table = catalog.hourly_arrivals_table(
        spark, output or make_unique_path(spark, "hourly-arrivals")
    )
    changes = open_library(spark, data_dir).stream("stage_changes")
    await_all_queries(catalog.track_hourly_arrivals(changes, table, interval=None))
    return table.read()


def stream_brand_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate sentiment responses by brand: appearances, positive share and last-seen time."""
    table = reports.brand_stats_table(
        spark, output or make_unique_path(spark, "brand-stats")
    )
    sentiment = _read_results_stream(spark, data_dir, SENTIMENT, table.path)
    await_all_queries(reports.track_brand_stats(sentiment, table, interval=None))
    return table.read()


def stream_release_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive each video's release decision from its moderation and compliance responses."""
    table = reports.release_decisions_table(
        spark, output or make_unique_path(spark, "decisions")
    )
    results = (
        _read_results_stream(spark, data_dir, analysis, table.path)
        for analysis in (MODERATION, COMPLIANCE)
    )
    await_all_queries(reports.track_release_decisions(*results, table, interval=None))
    return table.read()


def stream_waiting_transcripts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return transcribed files with no mentions result yet, each with its latest `reminder`."""
    path = output or make_unique_path(spark, "waiting")
    pending_stream = stream_pending_files(
        *(
            _read_results_stream(spark, data_dir, analysis, path)
            for analysis in (TRANSCRIPTION, MENTIONS)
        )
    )
    writer = pending_stream.writeStream.format("parquet").option("path", f"{path}/rows")
    await_all_queries(start(writer, f"{path}/checkpoint", interval=None))
    reminders_df = spark.read.schema(pending_stream.schema).parquet(
        escape_glob(f"{path}/rows")
    )
    completed_keys = (
        open_library(spark, data_dir).results(MENTIONS).select("stage", "file_path")
    )
    latest_df = reminders_df.groupBy(*completed_keys.columns).agg(
        *named_exprs(reminder="max(reminder)")
    )
    return latest_df.join(
        completed_keys.distinct(), completed_keys.columns, "left_anti"
    )


def _read_results_stream(
    spark: SparkSession, data_dir: str, analysis: Analysis, state: str
) -> DataFrame:
    library = open_library(spark, data_dir)
    return repartition_narrow_scan(
        library.stream_results(analysis, state), library.results(analysis)
    )


def _run_catalog_sync(
    spark: SparkSession, data_dir: str, output: str | None, stage: str
) -> DataFrame:
    library = open_library(spark, data_dir)
    warehouse = Warehouse(spark, output or make_unique_path(spark, "warehouse"))
    import_library(warehouse, library, analyses=(), stages=[stage])
    await_all_queries(
        catalog.sync_catalog(
            warehouse, stage, library.stream("stage_changes"), interval=None
        )
    )
    return warehouse.catalog(stage).read().selectExpr(*CATALOG_COLUMNS)
