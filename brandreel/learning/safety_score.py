"""Estimate a video's brand safety score from its moderation result when it has no audit yet."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import MODERATION
from brandreel.learning.holdout import HELD_OUT_EXPR
from brandreel.operators.answers import join_by_file, select_latest_answers
from brandreel.operators.outcomes import compliance_outcomes
from brandreel.shapes import ListType, RecordType

LOWEST_SCORE, HIGHEST_SCORE = 1, 10


def extract_moderation_features(moderation: DataFrame) -> DataFrame:
    """Return file_path and numeric `features` per video whose latest result has a payload."""
    features_expr = f"array({', '.join(_build_feature_exprs(MODERATION.shape, 'payload'))}) AS features"
    latest = select_latest_answers(
        moderation,
        MODERATION,
        "file_path",
        "payload IS NOT NULL AS answered",
        features_expr,
    )
    return latest.where("answered").drop("answered")


def build_safety_examples(moderation: DataFrame, compliance: DataFrame) -> DataFrame:
    """Label moderation features with the audited brand_safety_score, null if absent or invalid."""
    in_range = f"brand_safety_score BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}"
    scores = compliance_outcomes(compliance).where(in_range)
    examples = join_by_file(extract_moderation_features(moderation), scores, how="left")
    return examples.selectExpr(
        "file_path", HELD_OUT_EXPR, "brand_safety_score", "features"
    )


def train_safety_model(examples: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression in a single pass over the labeled examples in the training split."""
    labeled = examples.where("NOT held_out AND brand_safety_score IS NOT NULL")
    # Two low-weight synthetic rows at the score bounds keep the fit solvable with no labeled data.
    num_features = len(list(_build_feature_exprs(MODERATION.shape, "payload")))
    synthetic_rows = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(double(id), {num_features})",
        f"if(id = 0, {LOWEST_SCORE}, {HIGHEST_SCORE})",
        "1e-6",
    )
    training_rows = labeled.selectExpr(
        "features", "brand_safety_score AS label", "1D AS weight"
    )
    regression = LinearRegression(
        solver="normal", regParam=0.02, standardization=False, weightCol="weight"
    )
    return regression.fit(_vectorize_features(training_rows.union(synthetic_rows)))


def predict_safety_score(videos: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Replace the `features` column with a predicted_score clamped to the audit's score range."""
    passthrough_columns = [name for name in videos.columns if name != "features"]
    score_expr = f"least({HIGHEST_SCORE}D, greatest({LOWEST_SCORE}D, prediction)) AS predicted_score"
    return model.transform(_vectorize_features(videos)).selectExpr(
        *passthrough_columns, score_expr
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


def _build_feature_exprs(schema: RecordType, parent: str) -> Iterator[str]:
    """Yield SQL expressions that one-hot encode scalar fields and log-scale list lengths."""
    for name, field in schema.fields.items():
        field_path = f"{parent}.{name}"
        if isinstance(field, RecordType):
            yield from _build_feature_exprs(field, field_path)
        elif isinstance(field, ListType):
            yield f"log1p(coalesce(array_size({field_path}), 0))"
        else:
            levels = map(repr, field.allowed) if field.allowed else ("true", "false")
            yield from (f"double({field_path} <=> {level})" for level in levels)
