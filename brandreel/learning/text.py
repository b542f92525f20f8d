"""Naive Bayes text classifiers over word unigrams and bigrams.

Training is an aggregation and the model is a DataFrame, so neither limits the number of rows or
the vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.functions.text import lower_case, words
from brandreel.operators.skew import lookup_join
from brandreel.runtime import materialize, materialize_with_metrics, store_as_table
from brandreel.sources.filesystem import escape_glob

Labels = Mapping[str, Sequence]
"""Mapping from each label column to its two or more class values."""

# Every text contains this token, so its weights also encode the class priors.
_START_TOKEN = "<start>"
# Weights are integer multiples of this unit, so sums do not depend on the aggregation order.
_FIXED_POINT_UNIT = 1e-9


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood `weights` with one row per term and one column per class of each label.

    `terms` is the vocabulary size.
    """

    weights: DataFrame
    terms: int

    def save(self, path: str) -> None:
        self.weights.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        weights = spark.read.parquet(escape_glob(path))
        return cls(weights, weights.count())


def train_classifiers(
    examples_df: DataFrame, text_col: str, labels: Labels
) -> TextModel:
    """Train one classifier per label, using all terms of the rows that have a listed class."""
    count_exprs = {
        name: F.count_if(F.col(label) == value).alias(name)
        for label, values in labels.items()
        for name, value in zip(_get_class_names(label, values), values)
    }
    terms_df = examples_df.select(
        F.explode(_extract_ngrams(text_col)).alias("term"), *labels
    )
    counts_df, totals = materialize_with_metrics(
        terms_df.groupBy("term")
        .agg(*count_exprs.values())
        .where(f"{' + '.join(count_exprs)} > 0"),
        store_as_table,
        terms="count(*)",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )

    def build_weight_expr(name: str) -> str:
        # Laplace smoothing keeps a term unseen in a class from giving that class zero probability.
        log_likelihood = (
            f"ln({name} + 1) - {math.log(totals[name] + totals['terms'] + 1)!r}D"
        )
        log_prior = f"if(term = '{_START_TOKEN}', ln({name} + 1), 0)"
        return (
            f"bigint(({log_likelihood} + {log_prior}) / {_FIXED_POINT_UNIT}) AS {name}"
        )

    return TextModel(
        counts_df.selectExpr("term", *map(build_weight_expr, count_exprs)),
        totals["terms"],
    )


def classify(
    df: DataFrame, text_col: str, labels: Labels, model: TextModel
) -> DataFrame:
    """Add `predicted_<label>` and the class probabilities `<label>_chances` for each label.

    Out-of-vocabulary terms are ignored, and ties resolve to the class listed first.
    """
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    terms_df = indexed_df.select(
        "_row", F.explode(_extract_ngrams(text_col)).alias("term")
    )
    score_exprs = {
        f"_{label}": f"array({', '.join(f'sum({name}) * {_FIXED_POINT_UNIT}' for name in _get_class_names(label, values))})"
        for label, values in labels.items()
    }
    weighted_df = lookup_join(
        terms_df, model.weights, ["term"], lookup_rows=model.terms
    )
    scored_df = indexed_df.join(
        weighted_df.groupBy("_row").agg(*named_exprs(**score_exprs)), "_row", "left"
    )
    predictions = (
        col
        for label, values in labels.items()
        for col in _build_prediction_columns(label, values)
    )
    return scored_df.select(*df.columns, *predictions)


def _get_class_names(label: str, values: Sequence) -> list[str]:
    return [f"{label}_{index}" for index in range(len(values))]


def _build_prediction_columns(label: str, values: Sequence) -> list[Column]:
    log_scores = F.coalesce(f"_{label}", F.lit([0.0] * len(values)))
    exp_scores = F.transform(log_scores, lambda x: F.exp(x - F.array_max(log_scores)))
    total = F.reduce(exp_scores, F.lit(0.0), lambda acc, x: acc + x)
    best_position = F.array_position(log_scores, F.array_max(log_scores)).cast("int")
    return [
        F.element_at(F.lit(list(values)), best_position).alias(f"predicted_{label}"),
        F.transform(exp_scores, lambda x: x / total).alias(f"{label}_chances"),
    ]


def _extract_ngrams(text_col: str) -> Column:
    """Return the distinct unigrams and bigrams. Bigrams distinguish 'not great' from 'great'."""
    unigrams = F.array_prepend(words(lower_case(text_col)), _START_TOKEN)
    bigrams = F.regexp_extract_all(
        F.array_join(unigrams, " "), F.lit(r"(?=(\S+ \S+))\S+"), 1
    )
    return F.array_union(unigrams, bigrams)
