"""Tests for periodic run detection and its indexes. The repetitive texts are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandreel.llm import queries
from brandreel.llm.periodic_runs import find_periodic_runs
from brandreel.llm.suffix_array import build_suffix_array
from brandreel.llm.wavelet_tree import NO_SUCCESSOR, WaveletTree
from tests.comparison import collect_dicts, collect_sorted_rows
from tests.llm.brute_force import collapse_runs, build_run_report, find_runs
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate randomly truncated nested repeats of three words, so blocks are also periodic."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = sum(
        (generate_nested_repeats(rng, rng.randrange(depth)) for _ in range(3)), []
    )
    return (unit * rng.randint(2, 9))[rng.randrange(len(unit)) :][:3000]


def assert_runs_match_reference(spark, texts, **thresholds):
    for row in collect_dicts(
        find_periodic_runs(make_documents_df(spark, texts), **thresholds)
    ):
        words = split_words(row["text"])
        runs = find_runs(words, **thresholds)
        assert [tuple(run.values()) for run in row["runs"]] == runs, row["text"]
        assert (row["n_words"], row["collapsed"]) == (
            len(words),
            collapse_runs(words, runs),
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), max_size=200), st.randoms())
def test_range_successors_match_linear_scan(values, rng):
    range_queries = [
        (*sorted(rng.choices(range(len(values) + 1), k=2)), rng.randint(-5, 600))
        for _ in range(20)
    ]
    actual = WaveletTree(np.array(values, np.int32)).successor(
        *np.array(range_queries).T
    )
    assert actual.tolist() == [
        min(
            (value for value in values[start:stop] if value >= lower_bound),
            default=NO_SUCCESSOR,
        )
        for start, stop, lower_bound in range_queries
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_is_sorted_and_indexes_block_occurrences(symbols):
    suffixes, levels = build_suffix_array(np.array(symbols, np.int64))
    assert suffixes.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    for width, *blocks in levels:
        occurrences = {start: sorted(suffixes[lo:hi]) for start, lo, hi in zip(*blocks)}
        for start in range(0, len(symbols) - width + 1, width):
            block = symbols[start : start + width]
            positions = [
                i for i in range(len(symbols)) if symbols[i : i + width] == block
            ]
            assert occurrences.get(start, [start]) == positions


def test_all_short_binary_texts_match_reference(spark):
    assert_runs_match_reference(
        spark, [" ".join(words) for words in product("ab", repeat=13)]
    )


@pytest.mark.parametrize(
    "bounds", [{}, {"min_words": 1}, {"min_words": 40, "min_repeats": 5}]
)
def test_nested_repeats_match_reference(spark, bounds):
    rng = random.Random(0)
    assert_runs_match_reference(
        spark,
        [" ".join(generate_nested_repeats(rng, 1 + i % 4)) for i in range(600)],
        **bounds,
    )


def test_detects_long_period_at_end_of_long_text(spark):
    text = " ".join([generate_text(0, 100_000), "x", *[generate_text(1, 20_000)] * 4])
    runs_df = find_periodic_runs(make_documents_df(spark, [text, "la " * 300_000]))
    assert collect_sorted_rows(runs_df, "doc_id", "inline(runs)") == [
        (0, 100_001, 80_000, 20_000),
        (1, 0, 300_000, 1),
    ]


def test_reports_first_run_when_exponents_tie(spark):
    report_df = queries.report_periodic_runs(
        make_documents_df(spark, ["x " + "a b " * 6 + "c " * 6])
    )
    assert collect_sorted_rows(
        report_df, "n_runs", "start", "length", "period", "exponent_milli"
    ) == [(2, 1, 12, 2, 6000)]


def test_reports_match_brute_force(spark, corpus_dir):
    expected = [
        build_run_report(doc["doc_id"], split_words(doc["text"]))
        for doc in read_table_rows(corpus_dir)
    ]
    assert collect_sorted_rows(
        queries.periodic_run_findings(spark, corpus_dir)
    ) == sorted(expected)


def test_rejects_min_repeats_below_four(spark):
    with pytest.raises(ValueError, match="4 repeats"):
        find_periodic_runs(make_documents_df(spark, []), min_repeats=3)
