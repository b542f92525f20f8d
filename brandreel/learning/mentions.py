"""Classifiers for mention sentiment and type, trained on the text model's stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandreel.analyses import MENTIONS
from brandreel.learning.holdout import HELD_OUT_EXPR
from brandreel.learning.text import TextModel, classify, train_classifiers
from brandreel.operators.answers import select_latest_answers

LABELS = {
    "sentiment": ("positive", "neutral", "negative", "mixed"),
    "mention_type": ("organic", "paid"),
}


def build_mention_examples(mentions: DataFrame) -> DataFrame:
    """Return the mentions with a context from each file's latest result, nulling invalid labels."""
    label_exprs = (
        f"if(item.{label} IN {values}, item.{label}, NULL) AS {label}"
        for label, values in LABELS.items()
    )
    columns = (
        "stage",
        "file_path",
        "position",
        HELD_OUT_EXPR,
        *label_exprs,
        "item.mention_context",
    )
    examples = select_latest_answers(
        mentions, MENTIONS, *columns, each="brand_mentions"
    )
    return examples.where("mention_context != ''")


def train_mention_classifiers(examples: DataFrame) -> TextModel:
    """Train both classifiers on the mention context of the training split of `examples`."""
    return train_classifiers(examples.where("NOT held_out"), "mention_context", LABELS)


def predict_mention_labels(mentions: DataFrame, model: TextModel) -> DataFrame:
    """Add predicted_sentiment and predicted_type to rows that have a mention_context."""
    return classify(mentions, "mention_context", LABELS, model).selectExpr(
        *mentions.columns,
        "predicted_sentiment",
        "predicted_mention_type AS predicted_type",
    )
