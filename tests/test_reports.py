"""Edge-case tests for the reports, using synthetic rows and hand-computed expected values."""

from itertools import combinations

import pytest

from brandreel.analyses import COMPLIANCE, MODERATION, SENTIMENT
from brandreel.operators import dashboard
from brandreel.operators.brands import brand_pairs
from brandreel.operators.histogram import compute_bin_edges, histogram
from brandreel.operators.lexicon import lexicon_mentions
from brandreel.operators.spelling import brand_spelling_groups, resolve_brand_names
from brandreel.operators.views import (
    BRAND_SENTIMENT_FLAT,
    COMPLIANCE_SUMMARY,
    CONTENT_SAFETY_SUMMARY,
)
from tests.builders import make_df, results
from tests.comparison import collect_sorted_rows


def make_sentiment_answer(*brands: tuple) -> dict:
    return {
        "brands_detected": [
            {"brand_name": name, "sentiment": sentiment} for name, sentiment in brands
        ]
    }


def make_appearances_df(spark, *brands: tuple):
    return BRAND_SENTIMENT_FLAT.of(
        results(spark, SENTIMENT, ("a.mp4", make_sentiment_answer(*brands)))
    )


def test_percentages_round_half_up(spark):
    acme_rows = [("Acme", "positive")] + [("Acme", None)] * 15
    zembla_rows = [("Zembla", "positive")] * 23 + [("Zembla", "Positive")] * 57
    stats_df = dashboard.brand_stats(
        make_appearances_df(spark, *acme_rows, *zembla_rows)
    )
    assert collect_sorted_rows(stats_df) == [
        ("Acme", 16, 1, 6.3),
        ("Zembla", 80, 23, 28.8),
    ]


def test_top_brands_breaks_ties_by_name_with_nulls_last(spark):
    names = [None, "b", "a", "z", "z", "B"]
    top_df = dashboard.top_brands(
        make_appearances_df(spark, *((name, None) for name in names)), limit=4
    )
    assert [row.detected_brand for row in top_df.collect()] == ["z", "B", "a", "b"]


def test_compliance_queue_orders_lowest_score_first(spark):
    audits = [
        ("a", {"approval_recommendation": "reject", "brand_safety_score": 2}),
        ("b", {"approval_recommendation": "escalate"}),
        (
            "c",
            {"approval_recommendation": "approve_with_edits", "brand_safety_score": 1},
        ),
        (
            "d",
            {
                "approval_recommendation": "approve",
                "disclosure_compliance": {"ftc_compliant": False},
            },
        ),
    ]
    queue_df = dashboard.compliance_queue(
        COMPLIANCE_SUMMARY.of(results(spark, COMPLIANCE, *audits))
    )
    assert collect_sorted_rows(queue_df, "queue_position", "file_path") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_empty_moderation_answer_is_unsafe_on_all_platforms_but_not_flagged(spark):
    safety_df = CONTENT_SAFETY_SUMMARY.of(results(spark, MODERATION, ("a", {})))
    assert (
        collect_sorted_rows(
            dashboard.platform_suitability_wide(safety_df), "safe", "unsafe"
        )
        == [(0, 1)] * 3
    )
    assert collect_sorted_rows(dashboard.moderation_queue(safety_df)) == []


@pytest.mark.parametrize(
    ("scores", "bins"),
    [
        ([1, 5.2, 10], [(1, 1.5, 1), (5, 5.5, 1), (9.5, 10, 1)]),
        ([0, 0.3, 0.3, 1.7], [(0, 0.1, 1), (0.3, 0.4, 2), (1.6, 1.7, 1)]),
        ([7, 7], [(7, 8, 2)]),
        ([-0.5, None, float("nan"), float("inf")], [(-1, 0, 1)]),
    ],
)
def test_histogram(spark, scores, bins):
    assert (
        collect_sorted_rows(
            histogram(make_df(spark, "score double", zip(scores)), "score")
        )
        == bins
    )


@pytest.mark.parametrize(
    ("low", "high"), [(-1.7e308, 1.7e308), (0, 5e-324), (1e-9, 2e-9), (-3, 99)]
)
def test_bin_edges_cover_any_range(low, high):
    edges = compute_bin_edges(low, high, 20)
    assert edges[0] <= low and high <= edges[-1] and len(edges) <= 21


def test_brand_pairs_emits_each_pair_once_when_list_exceeds_tile_size(spark):
    names = [f"brand {i:03}" for i in range(150)]
    videos = [
        ("long", make_sentiment_answer(*((name, None) for name in names))),
        ("short", make_sentiment_answer((names[0], None))),
    ]
    pairs_df = brand_pairs(results(spark, SENTIMENT, *videos))
    assert collect_sorted_rows(pairs_df, "brand_a", "brand_b", "files", "lift") == [
        (a, b, 1, 1.0 if a == names[0] else 2.0) for a, b in combinations(names, 2)
    ]


def test_lexicon_matches_whole_words_and_uses_cues_from_same_sentence(spark):
    text = (
        "I love Brand#2. I hate brand#2!\n We saw Brand#21, sponsored by a a a. xa a a"
    )
    transcripts_df = make_df(
        spark, "file_path string, transcript string", [("a", text)]
    )
    cue_terms = [
        ("Love", "positive"),
        ("hate", "negative"),
        ("sponsored by", "sponsor"),
    ]
    brand_terms = [
        (term, "brand") for term in ("Brand#2", " brand#2", "Brand#21", "a a", "")
    ]
    assert collect_sorted_rows(
        lexicon_mentions(
            transcripts_df, make_df(spark, "lexicon_terms", brand_terms + cue_terms)
        )
    ) == [
        ("a", "a a", 2, "We saw Brand#21, sponsored by a a a.", "neutral", "paid"),
        ("a", "brand#2", 2, "I love Brand#2.", "mixed", "organic"),
        ("a", "brand#21", 1, "We saw Brand#21, sponsored by a a a.", "neutral", "paid"),
    ]


def test_edit_distance_is_measured_in_code_points(spark):
    names = ["Vel🎬ra", " VELORA", "Vleora", "Velo", "Acmx", "xvelora", ""]
    spellings_df = make_df(
        spark, "spelling string, occurrences bigint", [(name, 1) for name in names]
    )
    brand_terms = [
        (term, "brand") for term in ("Velora", "Velara", "Acme", "Velor", " ")
    ]
    resolved_df = resolve_brand_names(
        spellings_df, make_df(spark, "lexicon_terms", brand_terms)
    )
    assert collect_sorted_rows(
        resolved_df.where("brand IS NOT NULL"), "spelling", "brand", "distance"
    ) == [
        (" VELORA", "velora", 0),
        ("Vel🎬ra", "velara", 1),
        ("xvelora", "velora", 1),
    ]
    assert resolved_df.count() == len(names)


def test_spelling_groups_are_transitive_across_long_chain(spark):
    chain = [("acme" + "x" * length, 5 if length == 17 else 1) for length in range(40)]
    groups_df = brand_spelling_groups(
        make_df(spark, "spelling string, occurrences bigint", chain)
    )
    assert set(collect_sorted_rows(groups_df, "group_name", "group_size")) == {
        ("acme", 1),
        (chain[17][0], 39),
    }
