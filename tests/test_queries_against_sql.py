"""Check queries with a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from functools import partial

import pytest

from brandreel.cli import get_named_queries
from brandreel.plans.duckdb_sql import load_sql_statements
from brandreel.runtime import run_concurrently
from tests.comparison import assert_matches_sql

QUERIES = get_named_queries()
STATEMENTS = load_sql_statements()

SIZE_DEPENDENT_QUERIES = [
    "approval_breakdown",
    "brand_spelling_groups",
    "channel_scorecard",
    "compliance_queue",
    "flagged_moments_timeline",
    "lexicon_mentions",
    "moderation_queue",
    "response_errors",
    "stale_results",
    "ungrounded_mentions",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def compare(data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])

    run_concurrently(
        spark,
        (partial(compare, data_dir) for data_dir in (sample_dir, odd_dir, empty_dir)),
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_sql(spark, odd_dir, as_if_huge, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_sql_handles_empty_library(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
