"""Streams that keep brand metrics and release decisions up to date as stored answers change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brandreel.analyses import SENTIMENT
from brandreel.operators.answers import select_answers
from brandreel.operators.dashboard import brand_stats, rank_brands
from brandreel.operators.safety import release_decisions
from brandreel.operators.views import BRAND_SENTIMENT_FLAT
from brandreel.sources.table import KeyedTable, Table
from brandreel.streaming.following import maintain_sums
from brandreel.streaming.running import ANALYSIS_INTERVAL, upsert_aggregate_stream


def brand_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `track_brand_stats`."""
    schema = (
        "detected_brand string, total_appearances bigint, positive_count bigint, "
        "positive_pct double, last_seen_at timestamp"
    )
    return KeyedTable(spark, path, schema, ["detected_brand"])


def track_brand_stats(
    sentiment: DataFrame,
    table: KeyedTable,
    interval: str | None = ANALYSIS_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each brand's appearance count and positive share from a sentiment result stream."""
    columns = ("detected_brand", "brand_specific_sentiment", "analyzed_at")
    stats = brand_stats(
        BRAND_SENTIMENT_FLAT.of(sentiment, *columns), last_seen_at="max(analyzed_at)"
    )
    return upsert_aggregate_stream(stats, table, interval, state_partitions)


def brand_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `maintain_brand_counts`."""
    schema = "detected_brand string, total_appearances bigint, positive_count bigint"
    return KeyedTable(spark, path, schema, ["detected_brand"])


def maintain_brand_counts(
    sentiment: Table, counts: KeyedTable, interval: str | None = ANALYSIS_INTERVAL
) -> StreamingQuery:
    """Keep the per-brand `counts` in sync with the current rows of the `sentiment` table.

    Unlike `track_brand_stats`, this handles retries, reanalyses and purges by subtracting the
    deleted rows. Only a compaction, which rewrites every row anyway, triggers a full recount.
    """

    def compute_deltas(df: DataFrame) -> DataFrame:
        positive_expr = "if(item.sentiment = 'positive', sign, 0) AS positive_count"
        columns = (
            "item.brand_name AS detected_brand",
            "sign AS total_appearances",
            positive_expr,
        )
        return select_answers(df, SENTIMENT, *columns, each="brands_detected")

    return maintain_sums(sentiment, compute_deltas, counts, interval)


def compute_brand_metrics(counts: KeyedTable) -> DataFrame:
    """Return the `counts` of brands with at least one appearance, plus positive_pct and top_rank."""
    return rank_brands(counts.read().where("total_appearances > 0"))


def release_decisions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `track_release_decisions`."""
    schema = (
        "file_path string, moderation_action string, approval_recommendation string, "
        "decision string, decided_at timestamp"
    )
    return KeyedTable(spark, path, schema, ["file_path"])


def track_release_decisions(
    moderation: DataFrame,
    compliance: DataFrame,
    table: KeyedTable,
    interval: str | None = ANALYSIS_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each video's release decision from two result streams, regardless of arrival order."""
    decisions = release_decisions(moderation, compliance)
    return upsert_aggregate_stream(decisions, table, interval, state_partitions)
