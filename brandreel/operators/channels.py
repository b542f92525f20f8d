"""Metrics per upload channel. A file's channel is the top-level directory of its path."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandreel.analyses import SENTIMENT, VIDEO
from brandreel.functions.measures import named_exprs
from brandreel.functions.paths import get_channel
from brandreel.operators.answers import (
    join_by_file,
    filter_by_stage,
    select_latest_answers,
    normalize_name_columns,
)
from brandreel.operators.outcomes import (
    FAILS_COMPLIANCE,
    NEEDS_MODERATION,
    brands_per_video,
    compliance_outcomes,
    moderation_outcomes,
)
from brandreel.operators.ranking import median_per_group
from brandreel.runtime import materialize


def channel_scorecard(
    catalog: DataFrame,
    sentiment: DataFrame,
    moderation: DataFrame,
    compliance: DataFrame,
) -> DataFrame:
    """Summarize each channel's cataloged videos, bytes, safety metrics and most frequent brand."""
    latest_size_expr = "max(struct(ingested_at, file_size_bytes)).file_size_bytes"
    sizes = (
        filter_by_stage(catalog, VIDEO)
        .groupBy("file_path")
        .agg(*named_exprs(size=latest_size_expr))
    )
    outcomes = moderation_outcomes(moderation), compliance_outcomes(compliance)
    videos = materialize(
        join_by_file(sizes, brands_per_video(sentiment), *outcomes, how="left")
        .withColumn("channel", get_channel("file_path"))
        .drop("file_path")
    )
    totals = videos.groupBy("channel").agg(
        *named_exprs(
            videos="count(*)",
            total_bytes="sum(size)",
            flagged_videos=f"count_if({NEEDS_MODERATION})",
            failing_videos=f"count_if({FAILS_COMPLIANCE})",
        )
    )
    medians = median_per_group(videos, "channel", "brand_safety_score")
    top_brands = (
        videos.selectExpr("channel", "explode(brands) AS brand")
        .groupBy("channel", "brand")
        .count()
        .groupBy("channel")
        .agg(*named_exprs(top_brand="min_by(brand, struct(-count, brand))"))
    )
    return (
        totals.join(medians, "channel", "left")
        .join(top_brands, "channel", "left")
        .withColumnRenamed("median", "median_safety_score")
    )


def count_channel_categories(sentiment: DataFrame) -> DataFrame:
    """Count `videos` per channel and content category."""
    videos = select_latest_answers(
        sentiment, SENTIMENT, "file_path", "payload.content_category AS category"
    )
    return (
        normalize_name_columns(videos, "category")
        .groupBy(get_channel("file_path").alias("channel"), "category")
        .agg(*named_exprs(videos="count(*)"))
    )
