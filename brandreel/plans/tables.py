"""Queries that build or rewrite tables from a library and return the written data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import ANALYSES, AUDIO, FILE_ANALYSES, VIDEO, Analysis
from brandreel.jobs.catalog import merge_changes, rebuild_catalog
from brandreel.jobs.maintenance import compact_table, write_typed_results
from brandreel.jobs.organizing import shard_by_path
from brandreel.operators.answers import union_results, filter_by_stage
from brandreel.operators.catalog import CATALOG_COLUMNS, filter_existing_files
from brandreel.plans import monitoring, views
from brandreel.runtime import make_unique_path, run_concurrently
from brandreel.sources.library import open_library
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse


def rebuild_video_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the video catalog in the warehouse at `output` from the stage listing."""
    return _run_catalog_rebuild(spark, data_dir, output, VIDEO)


def rebuild_audio_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the audio catalog in the warehouse at `output` from the stage listing."""
    return _run_catalog_rebuild(spark, data_dir, output, AUDIO)


def merge_stage_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into a snapshot of the listing and return the files that exist now."""
    library = open_library(spark, data_dir)
    path = output or make_unique_path(spark, "listing")
    merged_table = merge_changes(
        path, library.read("stage_files"), library.read("stage_changes")
    )
    return filter_existing_files(merged_table.read())


def compact_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six result tables deduplicated by file and report the rows dropped per file."""
    library = open_library(spark, data_dir)
    output_dir = output or make_unique_path(spark, "compacted")

    def compact(analysis: Analysis) -> DataFrame:
        target = Table(spark, f"{output_dir}/{analysis.table}", analysis.schema)
        return compact_table(library.results(analysis), analysis, target)

    def select_report_columns(df: DataFrame, analysis: Analysis) -> DataFrame:
        document_expr = f"{analysis.document} AS document"
        return df.selectExpr(
            "analysis",
            "stage",
            "file_path",
            document_expr,
            "stamped_at",
            "dropped_rows",
        )

    compacted_dfs = run_concurrently(
        spark, (partial(compact, analysis) for analysis in ANALYSES)
    )
    return union_results(dict(zip(ANALYSES, compacted_dfs)), select_report_columns)


def unwrap_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write stored responses to typed tables and return each one's layout, error and field count."""
    results = open_library(spark, data_dir).results_of(ANALYSES)
    tables = write_typed_results(results, output or make_unique_path(spark, "typed"))
    columns = (
        "analysis",
        "stage",
        "file_path",
        "stamped_at",
        "layout",
        "error",
        "field_count",
    )
    typed_results = {analysis: table.read() for analysis, table in tables.items()}
    return union_results(typed_results, lambda df, _: df.selectExpr(*columns))


def sharded_combined_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shard the tables by path and build the combined video view using per-shard joins."""
    return views.video_combined_view(
        spark, _build_sharded_library(spark, data_dir, output)
    )


def sharded_backlog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shard the tables by path and find the files with a pending analysis in each shard."""
    return monitoring.pending_files(
        spark, _build_sharded_library(spark, data_dir, output)
    )


def _build_sharded_library(
    spark: SparkSession, data_dir: str, output: str | None
) -> str:
    root = output or make_unique_path(spark, "sharded")
    analyses = ANALYSES if output else FILE_ANALYSES
    return shard_by_path(open_library(spark, data_dir), root, analyses=analyses).root


def _run_catalog_rebuild(
    spark: SparkSession, data_dir: str, output: str | None, stage: str
) -> DataFrame:
    warehouse = Warehouse(spark, output or make_unique_path(spark, "warehouse"))
    listing = filter_by_stage(open_library(spark, data_dir).read("stage_files"), stage)
    return (
        rebuild_catalog(warehouse, stage, listing).read().selectExpr(*CATALOG_COLUMNS)
    )
