"""Predict from a video's transcript the risk that moderation will flag it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandreel.analyses import TRANSCRIPTION, VIDEO
from brandreel.learning.holdout import HELD_OUT_EXPR
from brandreel.learning.text import TextModel, classify, train_classifiers
from brandreel.operators.answers import (
    join_by_file,
    filter_by_stage,
    select_latest_answers,
)
from brandreel.operators.outcomes import NEEDS_MODERATION, moderation_outcomes

LABELS = {"flagged": (False, True)}


def build_triage_examples(
    transcriptions_df: DataFrame, moderation_df: DataFrame
) -> DataFrame:
    """Return each video's latest transcript `text` and its `flagged` label (null if unknown)."""
    videos_df = filter_by_stage(transcriptions_df, VIDEO)
    texts_df = select_latest_answers(
        videos_df, TRANSCRIPTION, "file_path", "payload.text"
    )
    flagged_expr = f"""CASE WHEN {NEEDS_MODERATION} THEN true
                       WHEN moderation_action = 'approve' THEN false END"""
    joined_df = join_by_file(
        texts_df.where("text IS NOT NULL"),
        moderation_outcomes(moderation_df),
        how="left",
    )
    return joined_df.selectExpr(
        "file_path", HELD_OUT_EXPR, f"{flagged_expr} AS flagged", "text"
    )


def train_triage_model(examples_df: DataFrame) -> TextModel:
    """Train a `flagged` text classifier on the non-holdout rows of `build_triage_examples`."""
    return train_classifiers(examples_df.where("NOT held_out"), "text", LABELS)


def score_risk(transcripts_df: DataFrame, model: TextModel) -> DataFrame:
    """Add a `risk` score in [0, 1] based on `text`. The score ranks well but is not calibrated."""
    scored_df = classify(transcripts_df, "text", LABELS, model)
    return scored_df.selectExpr(*transcripts_df.columns, "flagged_chances[1] AS risk")
