"""Tests for per-source mixture targets and the balanced sampling used to meet them."""

from collections import Counter
from itertools import batched, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandreel.llm import queries
from brandreel.llm.cube_sampling import draw_balanced_sample, run_flight_phase
from brandreel.llm.mixing import (
    MixtureConfig,
    apply_mixture,
    cycled_weights,
    fixed_weights,
    plan_mixture,
)
from tests.builders import make_df
from tests.comparison import collect_dicts, collect_sorted_rows
from tests.llm.corpus import generate_text, read_table_rows, split_words

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def compute_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        targets |= capped or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_valid_mix(rows, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    expected = Counter((doc["doc_id"], len(split_words(doc["text"]))) for doc in docs)
    assert Counter((row["doc_id"], row["size"]) for row in rows) == expected
    for source, target in compute_targets(sizes).items():
        source_rows = [row for row in rows if row["source"] == source]
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
            )
        tolerance = (
            0.01 * target
            if len(source_rows) >= 50
            else max(row["size"] for row in source_rows) / 2
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= tolerance


def test_each_source_meets_target_within_tolerance(spark, corpus_dir):
    assert_valid_mix(
        collect_dicts(queries.source_mixture(spark, corpus_dir)),
        read_table_rows(corpus_dir),
    )


def test_capped_source_excess_is_redistributed_regardless_of_partitioning(
    spark, as_if_huge
):
    counts = {"hot": 900, "": 2, "B": 1, "a": 70, "é": 5, None: 60}
    sources = Counter(counts).elements()
    rows = [
        (i, source, generate_text(i, 1 + i % 40)) for i, source in enumerate(sources)
    ]
    docs_df = make_df(
        spark, SOURCE_DOCS_SCHEMA, [*rows, (None, "silent", None), *[rows[20]] * 451]
    )
    mixture = MixtureConfig(cycled_weights(1, 2, 3), block_rows=300)
    plan_df = plan_mixture(docs_df, mixture)
    assert_valid_mix(collect_dicts(plan_df), collect_dicts(docs_df))
    assert collect_sorted_rows(
        plan_mixture(docs_df.repartition(5), mixture)
    ) == collect_sorted_rows(plan_df)

    copies = Counter(
        row["doc_id"] for row in collect_dicts(plan_df) for _ in range(row["copies"])
    )
    assert (
        Counter(row["doc_id"] for row in collect_dicts(apply_mixture(docs_df, mixture)))
        == copies
    )


def test_fixed_weights_exclude_unlisted_sources(spark):
    docs_df = make_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        ((i, ("a", None, "c")[i % 3], "one two") for i in range(300)),
    )
    mixed_df = apply_mixture(
        docs_df, MixtureConfig(fixed_weights({"a": 4, None: 1}), volume=0.5)
    )
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("a", 120),
        (None, 30),
    ]


def test_sources_are_interleaved_and_copies_are_rarely_adjacent(spark):
    docs_df = make_df(
        spark, SOURCE_DOCS_SCHEMA, ((i, "ab"[i >= 200], "one two") for i in range(1200))
    )
    mixture = MixtureConfig(fixed_weights({"a": 1, "b": 1}))

    def collect_mixed_ids(df, **options):
        return [row.doc_id for row in apply_mixture(df, mixture, **options).collect()]

    mixed_ids = collect_mixed_ids(docs_df)
    assert sorted(mixed_ids) == sorted(collect_mixed_ids(docs_df, interleave=False))
    assert mixed_ids == collect_mixed_ids(docs_df.repartition(3))
    assert sum(left == right for left, right in pairwise(mixed_ids)) < 10
    assert all(
        120 < sum(doc_id < 200 for doc_id in batch) < 180
        for batch in batched(mixed_ids, 300)
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5) | st.integers(0, 9999), st.integers(0, 100)))
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(units):
    sizes, percents = np.array(units, int).reshape(-1, 2).T
    probabilities = run_flight_phase(sizes, percents / 100, np.random.default_rng(0))
    assert probabilities.sum() == pytest.approx(percents.sum() / 100, abs=1e-6)
    assert probabilities @ sizes == pytest.approx(percents @ sizes / 100, abs=1e-3)
    assert np.all(np.abs(probabilities - 0.5) <= 0.5 + 1e-9)
    assert np.sum(np.abs(probabilities - 0.5) < 0.5 - 1e-9) <= 2


def test_inclusion_probability_is_independent_of_document_length():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.lognormal(5, 1, 60).astype(int))
    samples = np.array(
        [draw_balanced_sample(sizes, np.full(60, 0.3), rng) for _ in range(200)]
    )
    assert samples.reshape(200, 6, 10).mean(axis=(0, 2)) == pytest.approx(0.3, abs=0.04)
    assert np.abs(samples.sum(axis=1) - 18).max() <= 1
    assert np.abs(samples @ sizes / (0.3 * sizes.sum()) - 1).max() < 0.02


def test_size_outlier_in_large_source_does_not_bias_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.array([200_000, *range(170, 469)])
    samples = np.array(
        [draw_balanced_sample(sizes, np.full(300, 0.25), rng, 2e5) for _ in range(120)]
    )
    assert set(samples.sum(axis=1)) == {75}
    assert samples[:, 0].mean() == pytest.approx(0.25, abs=0.1)
    assert samples.reshape(120, 6, 50).mean(axis=(0, 2)) == pytest.approx(
        0.25, abs=0.02
    )


def test_small_source_meets_word_target_despite_size_outlier():
    sizes = np.array([200_000, *range(170, 469)])
    sample = draw_balanced_sample(
        sizes, np.full(300, 0.25), np.random.default_rng(0), 100
    )
    assert sample @ sizes == pytest.approx(sizes.sum() / 4, abs=100)


def test_blocks_share_a_single_landing_phase(spark):
    docs_df = make_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        ((i, "web", "word " * (1 + i**2 % 97)) for i in range(2000)),
    )
    mixture = MixtureConfig(
        fixed_weights({"web": 1}), volume=0.37, block_rows=20, tolerance=0
    )
    plan_df = plan_mixture(docs_df, mixture)
    assert collect_sorted_rows(
        plan_df, "sum(copies)", "abs(sum(taken) - max(target)) < 1"
    ) == [(740, True)]
