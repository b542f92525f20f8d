"""Heuristic quality rules, run as a short-circuiting cascade that rejects documents cheaply.

Rule order affects the cost and which rule is reported in `rejected_by`, but never which documents
are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.llm.columns import with_struct_fields
from brandreel.llm.text_statistics import text_counts

# SQL predicates that reject a document. They can use `text` and the `with_text_counts` columns.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
STANDARD_RULES = BASE_RULES | {
    "symbols": "5 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines >= 5 AND 2 * n_dup_lines > n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words",
    "shouting": r"2L * regexp_count(text, r'\p{Lu}') > word_chars",
    "few_real_words": r"100L * regexp_count(text, r'(?<!\S)[^\s\p{L}]++(?!\S)') > 35 * n_words",
    "stuttering": r"100L * regexp_count(text, r'(?<!\S)(\S++)(?=\s++\1(?!\S))') > 30 * n_words",
    "bullet_list": r"n_lines >= 5 AND 10L * regexp_count(text, r'(?m)^\h*+[-*•]\h') > 9 * n_lines",
    "teasers": r"n_lines >= 5 AND 2L * regexp_count(text, r'(?m)(?:\.\.\.|…)$') > n_lines",
    "placeholder": r"text RLIKE r'(?i)lorem ipsum dolor'",
}


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its cost per document and rejection rate over the full sample."""

    name: str
    condition: str
    nanoseconds: float = 0.0
    selectivity: float = 0.0


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words to `docs`."""
    return with_struct_fields(docs, text_counts())


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, str] = STANDARD_RULES, sample_rows: int = 2000
) -> DataFrame:
    """Run `rules` as a cascade, adding the text counts, `rejected_by` and `kept` to `docs`.

    Rules are ordered by profiling about `sample_rows` documents, then applied to the full text of
    every document. Null and empty texts have no words, so the standard rules reject them as too
    short.
    """
    sample_df = docs.sample(
        fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    return run_cascade(
        with_text_counts(docs), plan_cascade(with_text_counts(sample_df), rules)
    )


def plan_cascade(sample_df: DataFrame, rules: Mapping[str, str]) -> list[CascadeStep]:
    """Profile every rule on all of `sample_df` and order the rules by rejections per unit cost.

    Only rows that pass the earlier rules count toward a rule's rejections, so redundant rules are
    placed later. Ties go to the cheaper rule. An empty sample preserves the input order.
    """
    outcomes = _profile_rules(sample_df, list(rules.values())) if rules else []
    total_rows = max(sum(outcome["rows"] for outcome in outcomes), 1)
    remaining_steps = {
        index: CascadeStep(
            name,
            condition,
            max(
                sum(outcome["nanoseconds"][index] for outcome in outcomes) / total_rows,
                1.0,
            ),
            sum(outcome["rows"] for outcome in outcomes if outcome["rejects"][index])
            / total_rows,
        )
        for index, (name, condition) in enumerate(rules.items())
    }

    def get_priority(index: int) -> tuple[float, float]:
        num_rejected = sum(
            outcome["rows"] for outcome in outcomes if outcome["rejects"][index]
        )
        return (
            num_rejected / remaining_steps[index].nanoseconds,
            -remaining_steps[index].nanoseconds,
        )

    cascade = []
    while remaining_steps:
        best_index = max(remaining_steps, key=get_priority)
        cascade.append(remaining_steps.pop(best_index))
        outcomes = [
            outcome for outcome in outcomes if not outcome["rejects"][best_index]
        ]
    return cascade


def run_cascade(df: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Add `rejected_by`, the first matching step's name, and `kept`, true if no step matches.

    Evaluation short-circuits at the first match. A null condition does not reject the row.
    """
    rejection_reasons = [F.when(F.expr(step.condition), step.name) for step in cascade]
    evaluated_df = df.withColumn(
        "rejected_by", F.coalesce(*rejection_reasons, F.lit(None).cast("string"))
    )
    return evaluated_df.withColumn("kept", F.isnull("rejected_by"))


def _nano_time() -> Column:
    return F.expr("bigint(java_method('java.lang.System', 'nanoTime'))")


def _profile_rules(sample_df: DataFrame, conditions: list[str]) -> list[dict]:
    """Return the row count and total time per rule for each combination of rule results."""
    # Take timestamps on the executor between rules, so the timings exclude job overhead.
    trace_cols = [_nano_time()]
    for condition in conditions:
        # The always-true branch stops Spark from hoisting common subexpressions ahead of the timer.
        is_rejected = F.when(F.spark_partition_id() >= 0, F.expr(condition))
        trace_cols += [is_rejected.eqNullSafe(True).cast("long"), _nano_time()]
    trace = F.col("trace")
    result_indices = range(1, len(trace_cols), 2)
    durations = F.array(*(F.sum(trace[i + 1] - trace[i - 1]) for i in result_indices))
    outcomes_df = (
        sample_df.select(F.array(*trace_cols).alias("trace"))
        .groupBy(F.array(*(trace[i] for i in result_indices)).alias("rejects"))
        .agg(F.count("*").alias("rows"), durations.alias("nanoseconds"))
    )
    return [row.asDict() for row in outcomes_df.collect()]
