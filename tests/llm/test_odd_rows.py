"""Test operators with nulls, duplicates, invalid UTF-8, column collisions, empty input and task failures."""

import os
from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from brandreel.llm.factorization_machine import FactorizationMachine
from brandreel.llm.fingerprints import with_fingerprints
from brandreel.llm.language_model import fit_and_score
from brandreel.llm.license_scan import scan_licenses
from brandreel.llm.mixing import apply_mixture, plan_mixture
from brandreel.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from brandreel.llm.periodic_runs import find_periodic_runs
from brandreel.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    keep_good_documents,
    score_quality,
)
from brandreel.llm.quality_rules import apply_quality_rules
from brandreel.llm.queries import MIXTURE, URL_RULES, pack_for_training
from brandreel.llm.secret_scan import redact_secrets, scan_secrets
from brandreel.llm.toxicity import TermEncoder, ToxicityModel, score_toxicity
from brandreel.llm.url_filter import judge_urls
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_text

QUALITY_MODEL = RuleEnsemble(-1.0, {(Condition("words", ">", 0.5),): 2.0})
TOXICITY_MODEL = ToxicityModel(
    TermEncoder(np.array([1]), np.array([True]), np.array([False])),
    FactorizationMachine(np.array([-1.0]), np.ones(1), np.ones((2, 1))),
)
# The invalid UTF-8 bytes are synthetic test data.
ROWS = [
    *[(1, generate_text(0, 30).encode(), "web")] * 3,
    (2, None, "web"),
    (3, b"", None),
    (None, b"no id", None),
    (None, None, None),
    (4, b"broken \xff\xc3 bytes", "web"),
]
COLLIDING_COLUMNS = """
    a b it count size weight score Predicted kept labels label terms host secrets n_words
    fingerprint component component_id copies target row_key start ids trace statistics x.y
    runs collapsed held_out chunk words classes
""".split()

# Each operator with its expected output row count for ROWS, or None if the count is not fixed.
OPERATORS = {
    "scan_secrets": (scan_secrets, 8),
    "redact_secrets": (redact_secrets, 8),
    "score_quality": (partial(score_quality, model=QUALITY_MODEL), 8),
    "keep_good_documents": (partial(keep_good_documents, model=QUALITY_MODEL), 5),
    "pack_for_training": (pack_for_training, None),
    "group_near_duplicates": (group_near_duplicates, 6),
    "drop_near_duplicates": (drop_near_duplicates, 6),
    "scan_licenses": (scan_licenses, 8),
    "with_fingerprints": (with_fingerprints, 8),
    "apply_quality_rules": (apply_quality_rules, 8),
    "score_toxicity": (partial(score_toxicity, model=TOXICITY_MODEL), 8),
    "judge_urls": (partial(judge_urls, rules=URL_RULES), 8),
    "plan_mixture": (partial(plan_mixture, mixture=MIXTURE), 8),
    "apply_mixture": (partial(apply_mixture, mixture=MIXTURE), None),
    "find_periodic_runs": (find_periodic_runs, 8),
    "fit_and_score": (
        lambda docs_df: fit_and_score(docs_df, F.col("doc_id") == 4)[1],
        8,
    ),
}


def collect_readable_rows(df, columns):
    hex_columns = {name: F.hex(name) for name in ("text", "url") if name in columns}
    return collect_sorted_rows(df.select(*columns).withColumns(hex_columns))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_colliding_columns_and_empty_input(spark, name):
    operator, expected_count = OPERATORS[name]
    docs_df = make_df(
        spark, "doc_id bigint, text binary, source string", ROWS
    ).selectExpr("doc_id", "string(text) AS text", "source", "string(text) AS url")
    result_df = operator(docs_df)
    expected = collect_readable_rows(result_df, result_df.columns)
    assert len(expected) == expected_count or (expected_count is None and expected)

    extra_columns_df = operator(
        docs_df.withColumns({column: F.lit("mine") for column in COLLIDING_COLUMNS})
    )
    assert collect_readable_rows(extra_columns_df, result_df.columns) == expected
    if "url" in result_df.columns:
        passthrough_columns = [
            f"`{column}`"
            for column in COLLIDING_COLUMNS
            if column.lower() not in result_df.columns
        ]
        assert set(collect_sorted_rows(extra_columns_df, *passthrough_columns)) == {
            ("mine",) * len(passthrough_columns)
        }

    empty_df = operator(docs_df.limit(0))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize(
    "name",
    ["group_near_duplicates", "plan_mixture", "pack_for_training", "fit_and_score"],
)
def test_task_failure_after_emitting_rows_does_not_affect_results(spark, name):
    def crash_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    operator, _ = OPERATORS[name]
    docs_df = make_documents_df(
        spark, (generate_text(i % 30, 100 + i % 7) for i in range(90))
    )
    flaky_df = docs_df.mapInArrow(crash_on_first_attempt, docs_df.schema)
    assert collect_sorted_rows(operator(flaky_df)) == collect_sorted_rows(
        operator(docs_df)
    )


def test_large_corpus_deduplication_keeps_rows_with_null_ids(spark, as_if_huge):
    rows = [(doc_id, generate_text(0, 30)) for doc_id in (1, 2, 3, None, None)]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 0, 1]
