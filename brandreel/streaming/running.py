"""Helpers for starting, awaiting and stopping streaming queries."""

from __future__ import annotations

import time
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brandreel.sources.table import KeyedTable

SYNC_INTERVAL = "1 minute"
ANALYSIS_INTERVAL = "5 minutes"

_POLL_SECONDS = 5
_HEARTBEAT_OPTIONS = {"rowsPerBatch": "1", "numPartitions": "1"}


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start `writer`, or resume it from its `checkpoint`."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a zero-column stream that forces a batch at every trigger, even without new data."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(**_HEARTBEAT_OPTIONS)
        .load()
        .select()
    )


def upsert_aggregate_stream(
    aggregate_df: DataFrame,
    table: KeyedTable,
    interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    """Upsert the rows of the streaming `aggregate_df` that each batch updates into `table`.

    `state_partitions` cannot be changed after the first start, so size it for the expected key
    cardinality. It defaults to the session's number of shuffle partitions.
    """
    if state_partitions is not None:
        aggregate_df = with_isolated_session(
            aggregate_df, {"spark.sql.shuffle.partitions": state_partitions}
        )
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(writer, table.checkpoint, interval)


def await_next_batch(*queries: StreamingQuery) -> None:
    """Wait until each query has completed a batch that started after this call.

    The queries must include a heartbeat stream; see `create_heartbeat_stream`.
    """
    now = datetime.now(UTC)
    for query in queries:
        while not query.awaitTermination(0.1):
            progress = query.lastProgress
            if progress and datetime.fromisoformat(progress.timestamp) > now:
                break


def stop_between_batches(*queries: StreamingQuery, timeout_s: float = 10) -> None:
    """Stop each query once it is idle between triggers, or after `timeout_s` at the latest."""
    for query in queries:
        deadline = time.monotonic() + timeout_s
        while query.status["isTriggerActive"] and time.monotonic() < deadline:
            time.sleep(0.01)
        query.stop()


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def with_isolated_session(df: DataFrame, conf_overrides: dict) -> DataFrame:
    """Rebind `df` to a copy of its session, so that `conf_overrides` affect no other query."""
    parent_session = df.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    isolated_session = parent_session.newSession()
    for key, value in (parent_session.conf.getAll | conf_overrides).items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{parent_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)
