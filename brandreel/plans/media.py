"""Queries for inspecting and preparing media before upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandreel.jobs import preparation
from brandreel.media.wav import WavTool
from brandreel.operators import chunking, media
from brandreel.operators.partitioning import repartition_narrow_scan
from brandreel.sources.library import open_library


def probe_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe each stored recording's bytes and return its codec and duration, or the error."""
    recordings = open_library(spark, data_dir).read("media_blobs")
    return media.probe_media(repartition_narrow_scan(recordings), WavTool())


def check_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each video against the models' input limits before making any billable call."""
    return chunking.check_model_eligibility(_read_probed_media(spark, data_dir))


def route_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to re-encode each video, and whether to then split, copy or skip it."""
    routed_df = chunking.route_media(_read_probed_media(spark, data_dir))
    return routed_df.selectExpr(
        "file_path", "needs_reencode", "encoded_name", "action", "chunk_s"
    )


def plan_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and time range of each chunk planned for the oversized videos."""
    return chunking.plan_chunks(_read_probed_media(spark, data_dir))


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned output files of each video. See `chunk_totals` for the totals."""
    return chunking.chunk_manifest(_read_probed_media(spark, data_dir))


def chunk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the number of videos that produce output and the output file count."""
    return chunking.chunk_totals(chunk_manifest(spark, data_dir))


def missing_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned chunks of partially uploaded videos that are missing from the catalog."""
    library = open_library(spark, data_dir)
    return chunking.find_missing_chunks(library.read("probed_media"), library.catalog())


def transcode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one transcode task per output file of the probed videos, or why it cannot be written.

    `jobs.preparation.transcode_videos` executes these tasks.
    """
    return preparation.plan_transcode_tasks(_read_probed_media(spark, data_dir))


def _read_probed_media(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_library(spark, data_dir).read("probed_media")
