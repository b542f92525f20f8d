"""Latest analysis outcomes, as one-row-per-video tables for reports to join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandreel.analyses import (
    COMPLIANCE,
    FAILING_RECOMMENDATIONS,
    FLAGGED_MODERATION_ACTIONS,
    MODERATION,
    SENTIMENT,
)
from brandreel.functions.text import distinct_name_keys
from brandreel.operators.answers import select_latest_answers

NEEDS_MODERATION = f"moderation_action IN {FLAGGED_MODERATION_ACTIONS}"
FAILS_COMPLIANCE = f"approval_recommendation IN {FAILING_RECOMMENDATIONS}"


def brands_per_video(sentiment: DataFrame) -> DataFrame:
    """Return each video's file_path and sorted, distinct, lowercase `brands` (possibly empty)."""
    names_sql = "payload.brands_detected.brand_name AS names"
    latest = select_latest_answers(sentiment, SENTIMENT, "file_path", names_sql)
    return latest.select("file_path", distinct_name_keys("names").alias("brands"))


def moderation_outcomes(moderation: DataFrame) -> DataFrame:
    """Return file_path and moderation_action from each video's latest moderation answer."""
    return select_latest_answers(
        moderation, MODERATION, "file_path", "payload.moderation_action"
    )


def compliance_outcomes(compliance: DataFrame) -> DataFrame:
    """Return each video's file_path and latest approval_recommendation and brand_safety_score."""
    fields = ("payload.approval_recommendation", "payload.brand_safety_score")
    return select_latest_answers(compliance, COMPLIANCE, "file_path", *fields)
