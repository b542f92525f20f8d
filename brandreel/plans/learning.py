"""Queries that train models on the stored responses and save them for later use.

20% of the files form a holdout set (`held_out`), whose rows can be used to evaluate predictions.
`model_path` must not already exist.
"""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import (
    COMPLIANCE,
    MENTIONS,
    MODERATION,
    SENTIMENT,
    TRANSCRIPTION,
)
from brandreel.learning import mentions, safety_score, segments, triage
from brandreel.learning.text import TextModel
from brandreel.operators.channels import count_channel_categories
from brandreel.runtime import make_unique_path, materialize
from brandreel.sources.library import read_results

M = TypeVar("M", Model, TextModel)


def learn_mention_labels(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train classifiers to predict each mention's sentiment and paid status from its context."""
    examples = materialize(
        mentions.build_mention_examples(*read_results(spark, data_dir, MENTIONS))
    )
    model = _save_model(spark, mentions.train_mention_classifiers(examples), model_path)
    return mentions.predict_mention_labels(examples, model).drop("mention_context")


def learn_moderation_triage(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a model and score each transcribed video's risk of being flagged, for review triage."""
    results = read_results(spark, data_dir, TRANSCRIPTION, MODERATION)
    examples = materialize(triage.build_triage_examples(*results))
    model = _save_model(spark, triage.train_triage_model(examples), model_path)
    return triage.score_risk(examples, model).drop("text")


def learn_safety_score(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a model and predict each video's brand safety score from its moderation response."""
    results = read_results(spark, data_dir, MODERATION, COMPLIANCE)
    examples = materialize(safety_score.build_safety_examples(*results))
    model = _save_model(spark, safety_score.train_safety_model(examples), model_path)
    return safety_score.predict_safety_score(examples, model)


def segment_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into eight content segments so campaigns can target similar creators."""
    return segments.segment_channels(
        count_channel_categories(*read_results(spark, data_dir, SENTIMENT))
    )


def _save_model(spark: SparkSession, model: M, path: str | None) -> M:
    path = path or make_unique_path(spark, "model")
    model.save(path)
    return model
