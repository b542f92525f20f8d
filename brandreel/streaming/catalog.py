"""Streams from upload directories and change feeds into catalogs and upload statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brandreel.jobs.catalog import append_inserts
from brandreel.jobs.watching import ARRIVALS_SCHEMA, record_arrivals, record_changes
from brandreel.operators.answers import filter_by_stage
from brandreel.operators.catalog import first_arrivals, hourly_arrivals, filter_inserts
from brandreel.sources.filesystem import Location, escape_glob
from brandreel.sources.table import STREAM_OPTIONS, KeyedTable
from brandreel.sources.warehouse import Warehouse
from brandreel.streaming.running import (
    SYNC_INTERVAL,
    upsert_aggregate_stream,
    start,
    create_heartbeat_stream,
)


def watch_folder(
    spark: SparkSession,
    root: str,
    path: str,
    max_files_per_batch: int | None = None,
    interval: str | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Append an insert event to the Parquet table at `path` for each new file under `root`.

    Spark's built-in file source would keep every file name it has seen on the driver. Instead, the
    executors list the directory tree, and the output table tracks which files were emitted.
    """
    writer = create_heartbeat_stream(spark).writeStream.foreachBatch(
        lambda *_: record_arrivals(spark, root, path, max_files_per_batch)
    )
    return start(writer, f"{path}/_checkpoint", interval)


def stream_media(spark: SparkSession, path: str) -> DataFrame:
    """Stream the insert events that `watch_folder` writes to `path`."""
    Location(spark, path).make_folder()
    reader = spark.readStream.schema(ARRIVALS_SCHEMA).options(**STREAM_OPTIONS)
    return reader.parquet(escape_glob(path))


def watch_stage(
    warehouse: Warehouse, stage: str, interval: str | None = SYNC_INTERVAL
) -> StreamingQuery:
    """Poll the upload directory of `stage` on every trigger and record changes in its change feed.

    Unlike `watch_folder`, this also detects replaced, deleted and restored files, and skips files
    already in an imported or rebuilt catalog. If nothing has changed, neither the catalog nor the
    change feed is read.
    """
    warehouse.changes(stage).create_if_absent()
    writer = create_heartbeat_stream(warehouse.spark).writeStream.foreachBatch(
        lambda *_: record_changes(warehouse, stage)
    )
    return start(writer, warehouse.checkpoint(f"{stage}_watch"), interval)


def stage_changes(warehouse: Warehouse, stage: str) -> DataFrame:
    """Stream the changes recorded by `watch_stage`, as input to `sync_catalog` and the analyses."""
    return (
        warehouse.changes(stage)
        .stream_generations()
        .drop("generation", "catalog_generation")
    )


def sync_catalog(
    warehouse: Warehouse,
    stage: str,
    changes_df: DataFrame,
    interval: str | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Append each insert in the `changes_df` stream to the catalog of `stage` exactly once."""
    writer = filter_inserts(
        filter_by_stage(changes_df, stage)
    ).writeStream.foreachBatch(
        lambda inserts_df, _: append_inserts(warehouse, stage, inserts_df)
    )
    return start(writer, warehouse.checkpoint(f"{stage}_catalog"), interval)


def first_arrivals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `track_first_arrivals`."""
    schema = (
        "stage string, file_path string, file_name string, file_size_bytes bigint, "
        "ingested_at timestamp, uploads bigint"
    )
    return KeyedTable(spark, path, schema, ["stage", "file_path"])


def track_first_arrivals(
    changes_df: DataFrame,
    table: KeyedTable,
    interval: str | None = SYNC_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain a catalog with one row per file, deduplicating repeated uploads."""
    return upsert_aggregate_stream(
        first_arrivals(changes_df), table, interval, state_partitions
    )


def hourly_arrivals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `track_hourly_arrivals`."""
    schema = (
        "stage string, hour_start timestamp, inserts bigint, deletes bigint, "
        "inserted_bytes bigint, oversized bigint"
    )
    return KeyedTable(spark, path, schema, ["stage", "hour_start"])


def track_hourly_arrivals(
    changes_df: DataFrame,
    table: KeyedTable,
    interval: str | None = SYNC_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain hourly upload metrics per stage. Late events update the hour they belong to."""
    return upsert_aggregate_stream(
        hourly_arrivals(changes_df), table, interval, state_partitions
    )
