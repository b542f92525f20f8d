"""An interpretable quality classifier built from a few weighted rules over text statistics.

A random forest generates candidate rules, one per root-to-node path. Lasso logistic regression
shrinks most rule weights to zero, and the remaining rules are compiled into a single column
expression (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.llm.columns import temp_column_name
from brandreel.llm.text_statistics import STATISTIC_FIELDS, text_statistics
from brandreel.llm.training import MAX_TRAINING_ROWS, sample_labelled_docs
from brandreel.llm.words import to_list_array
from brandreel.runtime import materialize, materialize_with_metrics

_BRANCH_PATTERN = re.compile(
    r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: str) -> Column:
        """Return the predicted probability, given the name of a `text_statistics` column."""
        terms = (
            f"if({_compile(rule, statistics)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def __str__(self) -> str:
        sorted_weights = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = (
            f"{weight:+.3f} if {_compile(rule, 'text')}"
            for rule, weight in sorted_weights
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 24,
    depth: int = 4,
    penalty: float = 2e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the texts of up to `max_training_rows` labelled documents.

    Each rule has at most `depth` conditions, and a larger L1 `penalty` selects fewer rules. Unless
    both classes are present, the model predicts the smoothed positive rate (0.5 with no examples).
    """
    sample_df = sample_labelled_docs(docs, labels, label, max_training_rows)
    examples_df, class_counts = materialize_with_metrics(
        sample_df.select("doc_id", "label", text_statistics().alias("statistics")),
        good="count_if(label = 1)",
        bad="count_if(label = 0)",
    )
    # A single sorted partition makes training deterministic. It holds only a few numbers per row.
    examples_df = examples_df.coalesce(1).sortWithinPartitions("doc_id")
    rules = (
        _generate_candidate_rules(examples_df, trees, depth, seed)
        if class_counts["good"] and class_counts["bad"]
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((class_counts["good"] + 1) / (class_counts["bad"] + 1)), {}
        )
    return _fit_rule_weights(examples_df, rules, penalty)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`, which is 1 if score >= 0.5.

    Scores depend only on the text. Null and empty texts are scored with all-zero statistics.
    """
    stats_col = temp_column_name()
    scored_df = docs.withColumn(stats_col, text_statistics()).withColumn(
        "score", model.probability(stats_col)
    )
    return scored_df.drop(stats_col).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def keep_good_documents(
    docs: DataFrame, model: RuleEnsemble, least: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows with a quality score >= `least`, leaving the columns unchanged."""
    stats_col = temp_column_name()
    stats_df = docs.withColumn(stats_col, text_statistics())
    return stats_df.where(model.probability(stats_col) >= least).drop(stats_col)


def _compile(rule: Rule, statistics: str) -> str:
    return " AND ".join(
        f"{statistics}.{name} {comparison} {threshold!r}D"
        for name, comparison, threshold in rule
    )


def _generate_candidate_rules(
    examples_df: DataFrame, trees: int, depth: int, seed: int
) -> list[Rule]:
    features = array_to_vector(F.expr("array(statistics.*)")).alias("features")
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=256,
        featureSubsetStrategy="0.4",
        seed=seed,
    ).fit(examples_df.select("label", features))
    return sorted(set(_parse_tree_paths(forest.toDebugString)))


def _parse_tree_paths(description: str) -> Iterator[Rule]:
    """Parse an indented tree debug string and yield the conditions on each root-to-node path."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(description):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            STATISTIC_FIELDS[int(feature)], comparison, float(threshold)
        )
        # Deduplicate bounds by statistic and comparison; the deepest one is always the tightest.
        tightest_bounds = {
            (cond.statistic, cond.comparison): cond for cond in path.values()
        }
        yield tuple(sorted(tightest_bounds.values()))


def _evaluate_rules(rules: list[Rule], statistics: str) -> Column:
    """Return a boolean array column indicating which `rules` match each row.

    A forest generates thousands of conditions. They are sent to the tasks as data because the Spark
    driver would otherwise have to parse and compile them all as one expression.
    """

    def evaluate_batch(rows: pa.Array) -> pa.Array:
        values = {
            name: rows.field(name).to_numpy(zero_copy_only=False)
            for name in STATISTIC_FIELDS
        }
        matches = np.ones((len(rules), len(rows)), bool)
        for rule_mask, rule in zip(matches, rules):
            for name, comparison, threshold in rule:
                rule_mask &= (values[name] <= threshold) == (comparison == "<=")
        return to_list_array(matches.T.ravel(), np.full(len(rows), len(rules)))

    return F.arrow_udf(evaluate_batch, "array<boolean>")(statistics)


def _fit_rule_weights(
    examples_df: DataFrame, rules: list[Rule], penalty: float
) -> RuleEnsemble:
    matches_df = examples_df.select(
        "label", _evaluate_rules(rules, "statistics").alias("holds")
    )
    grouped_matches = matches_df.coalesce(1).groupBy("label", "holds")
    features = array_to_vector(F.col("holds").cast("array<double>")).alias("features")
    counts_df = (
        grouped_matches.count().coalesce(1).sortWithinPartitions("label", "holds")
    )
    training_df = materialize(counts_df.select("label", "count", features))
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        weightCol="count",
        maxIter=80,
        tol=1e-5,
    ).fit(training_df)
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )
