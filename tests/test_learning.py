"""Tests for ML models, summaries and themes. Models are evaluated on holdout rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from brandreel.analyses import MENTIONS, MODERATION, SENTIMENT, TRANSCRIPTION, TREND
from brandreel.learning import mentions, safety_score, segments, triage
from brandreel.learning.text import TextModel, classify, train_classifiers
from brandreel.operators import summaries, themes
from brandreel.plans import content, learning, transcripts
from brandreel.sources.library import Library
from tests import brute_force
from tests.builders import make_df, results
from tests.comparison import collect_dicts, collect_sorted_rows


def held_out(predictions, label: str) -> pd.DataFrame:
    rows = predictions.where(f"held_out AND {label} IS NOT NULL").toPandas()
    assert len(rows) >= 150
    return rows


def test_mention_labels_are_accurate_and_saved_model_labels_new_text(
    spark, sample_dir, tmp_path
):
    predictions = learning.learn_mention_labels(
        spark, sample_dir, str(tmp_path / "model")
    )
    sentiments = held_out(predictions, "sentiment")
    types = held_out(predictions, "mention_type")
    assert (sentiments.sentiment == sentiments.predicted_sentiment).mean() >= 0.75
    assert (types.mention_type == types.predicted_type).mean() >= 0.9

    new_df = make_df(
        spark,
        "mention_context string",
        [("I love the Acme tent, brought to you by Acme.",)],
    )
    labelled_df = mentions.predict_mention_labels(
        new_df, TextModel.load(spark, str(tmp_path / "model"))
    )
    assert collect_sorted_rows(
        labelled_df, "predicted_sentiment", "predicted_type"
    ) == [("positive", "paid")]


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir):
    examples = mentions.build_mention_examples(
        Library(spark, odd_dir).results(MENTIONS)
    )
    relabelled = examples.withColumn(
        "sentiment", F.expr("if(held_out, 'mixed', sentiment)")
    )
    first, second = (
        collect_sorted_rows(
            mentions.predict_mention_labels(
                examples, mentions.train_mention_classifiers(train_df)
            )
        )
        for train_df in (examples, relabelled)
    )
    assert first == second and not examples.where("held_out").isEmpty()


def test_rare_terms_are_used_as_features(spark, as_if_huge):
    rows = [(f"word{i}", i % 2 == 0) for i in range(40)]
    examples = make_df(spark, "text string, even boolean", rows)
    labels = {"even": (False, True)}
    predictions = classify(
        examples, "text", labels, train_classifiers(examples, "text", labels)
    )
    assert collect_sorted_rows(predictions, "text", "predicted_even") == sorted(rows)


def test_triage_ranks_flagged_videos_first(spark, sample_dir, tmp_path):
    rows = held_out(
        learning.learn_moderation_triage(spark, sample_dir, str(tmp_path / "m")),
        "flagged",
    )
    flagged, approved = (
        rows.risk[rows.flagged == label].to_numpy() for label in (True, False)
    )
    assert (flagged[:, None] > approved).mean() >= 0.68

    new_df = make_df(spark, "text string", [("",), ("words never heard before",)])
    risks = collect_sorted_rows(
        triage.score_risk(new_df, TextModel.load(spark, str(tmp_path / "m"))), "risk"
    )
    assert all(0 < risk < 1 for (risk,) in risks)


def test_safety_score_beats_mean_baseline_and_stays_in_range(
    spark, sample_dir, tmp_path
):
    predictions = learning.learn_safety_score(spark, sample_dir, str(tmp_path / "m"))
    rows = held_out(predictions, "brand_safety_score")
    [(train_mean,)] = collect_sorted_rows(
        predictions.where("NOT held_out"), "avg(brand_safety_score)"
    )
    model_error, baseline_error = (
        np.linalg.norm(rows.brand_safety_score - estimate)
        for estimate in (rows.predicted_score, train_mean)
    )
    assert model_error <= 0.75 * baseline_error

    outliers = [
        ("a", {}),
        ("b", {"age_rating": "21_plus", "flagged_moments": [{}] * 5000}),
    ]
    features = safety_score.extract_moderation_features(
        results(spark, MODERATION, *outliers)
    )
    scored_df = safety_score.predict_safety_score(
        features, LinearRegressionModel.load(str(tmp_path / "m"))
    )
    assert scored_df.where("predicted_score BETWEEN 1 AND 10").count() == 2


def test_every_edge_case_row_gets_a_prediction(spark, odd_dir):
    checks = {
        learning.learn_mention_labels: "predicted_sentiment || predicted_type IS NOT NULL",
        learning.learn_moderation_triage: "risk BETWEEN 0 AND 1",
        learning.learn_safety_score: "predicted_score BETWEEN 1 AND 10",
        learning.segment_channels: "segment BETWEEN 0 AND 7",
        transcripts.summarize_transcripts: "summary IS NOT NULL AND size(key_themes) <= 5",
        content.discover_trend_themes: "files <= mentions AND main_wordings[0] = theme",
    }
    for query, condition in checks.items():
        assert set(collect_sorted_rows(query(spark, odd_dir), condition)) == {(True,)}


def test_segments_are_cohesive_and_deterministic(spark, sample_dir):
    counts_by_channel = defaultdict(Counter)
    for row in brute_force.read_latest_answers(sample_dir, SENTIMENT):
        channel, slash, _ = row["file_path"].partition("/")
        if category := brute_force.normalize_name(
            (row["payload"] or {}).get("content_category")
        ):
            counts_by_channel[channel if slash else ""][category] += 1
    actual = collect_sorted_rows(learning.segment_channels(spark, sample_dir))
    assert actual == collect_sorted_rows(learning.segment_channels(spark, sample_dir))
    assert [row[:3] for row in actual] == [
        (channel, counts.total(), min(counts, key=lambda name: (-counts[name], name)))
        for channel, counts in sorted(counts_by_channel.items())
    ]

    video_counts = pd.DataFrame(counts_by_channel).T.fillna(0)
    profiles = video_counts.div(video_counts.sum(axis=1), axis=0)
    centroids = profiles.groupby({row[0]: row[3] for row in actual}).transform("mean")
    within_sse, total_sse = (
        ((profiles - mean) ** 2).to_numpy().sum()
        for mean in (centroids, profiles.mean())
    )
    assert within_sse <= 0.55 * total_sse


def test_identical_profiles_share_a_segment(spark):
    category_counts = [("a", "tech", 1), ("b", "tech", 7), ("c", "food", 2)]
    segments_df = segments.segment_channels(
        make_df(
            spark, "channel string, category string, videos bigint", category_counts
        )
    )
    segment_by_channel = dict(collect_sorted_rows(segments_df, "channel", "segment"))
    assert segment_by_channel["a"] == segment_by_channel["b"] != segment_by_channel["c"]


def test_summary_categories_agree_with_text_model(spark, sample_dir):
    actual = collect_dicts(transcripts.summarize_transcripts(spark, sample_dir))
    summaries_by_file = {(row["stage"], row["file_path"]): row for row in actual}
    stored_rows = brute_force.read_answers(sample_dir, TRANSCRIPTION)
    assert Counter(
        (row["stage"], row["file_path"], row["transcribed_at"]) for row in actual
    ) == Counter(
        (row["stage"], row["file_path"], row["stamp"])
        for row in stored_rows
        if row["error"] is None
    )

    agreements = []
    for row in brute_force.read_latest_answers(sample_dir, MENTIONS):
        match row["payload"], summaries_by_file.get((row["stage"], row["file_path"])):
            case {
                "marketing_insights": {"content_category": str(model_category)}
            }, dict(summary):
                agreements.append(summary["content_category"] == model_category)
    assert len(agreements) > 500 and np.mean(agreements) >= 0.85


def test_summary_extracts_key_sentences_from_anywhere_in_transcript(spark):
    # Synthetic transcripts.
    texts = {f"camp {i}": f"The tent and the tarp. Item {i}." for i in range(20)}
    texts |= {f"chat {i}": "Hello friends." for i in range(20)}
    texts |= {"late": "Hello friends. " * 5000 + "We love our tarp!"}
    texts |= {"rambling": "and so on " * 999 + "to the tent", "empty": "", "none": None}
    transcripts_df = make_df(
        spark, "file_path string, transcript string", texts.items()
    )
    actual = {
        row.pop("file_path"): row
        for row in collect_dicts(summaries.summarize_transcripts(transcripts_df))
    }
    assert actual["late"]["content_category"] == "outdoors"
    assert (
        "We love our tarp!" in actual["late"]["summary"]
        and "tarp" in actual["late"]["key_themes"]
    )
    truncated_summary = actual["rambling"]["summary"]
    assert truncated_summary.endswith("tent") and len(truncated_summary) <= 401
    assert (
        actual["empty"]
        == actual["none"]
        == {"summary": "", "content_category": "general", "key_themes": []}
    )


def test_categories_are_learned_for_texts_without_seed_words(spark):
    rng = random.Random(0)
    topics = {name: [f"{name}{i}" for i in range(30)] for name in ("ant", "bee", "cod")}
    noise_words = [f"chat{i}" for i in range(100)]
    rows = [
        (
            name,
            seeded,
            " ".join(
                rng.sample(topic_words, 4)
                + rng.sample(noise_words, 20)
                + [name] * seeded
            ),
        )
        for name, topic_words in topics.items()
        for seeded in (False, True) * 40
    ]
    transcripts_df = make_df(
        spark, "topic string, seeded boolean, transcript string", rows
    )
    summaries_df = summaries.summarize_transcripts(
        transcripts_df, seeds=dict(zip(topics, topics))
    )
    assert (
        summaries_df.where("NOT seeded AND content_category = topic").count()
        >= 0.95 * len(rows) / 2
    )


def test_themes_on_labelled_data_have_no_false_merges_and_few_missed_merges(spark):
    # Synthetic pairs of opposite trends. Each pair shares two of its five evidence terms.
    trends = [
        ["makeup look", "full glam", "#MakeupLook", "makeup look for teens"],
        ["no makeup look", "bare face", "no makeup look in the park", "no makeop look"],
        ["dress up", "black tie", "more dress up", "dressing up"],
        ["dress down", "laid-back style", "viral dress down", "#dressdown"],
        ["sugar snacks", "sweet treats", "sugar snack", "candy breaks"],
        [
            "sugar free snacks",
            "unsweetened nibbles",
            "no sugar snacks",
            "sugar-free snacks",
        ],
        [
            "thrifting",
            "second-hand shopping",
            "pre-loved hauls",
            "thrifting for students",
        ],
        ["fast fashion", "brand-new hauls", "the rise of fast fashion", "fast fashon"],
    ]
    rng, answers = random.Random(0), []
    for trend_id, wordings in enumerate(trends):
        terms = [f"own{trend_id}x{i}" for i in range(3)] + [
            f"{prefix}{trend_id // 2}" for prefix in "pq"
        ]
        for wording in (
            name for name, count in zip(wordings, (40, 9, 3, 1)) for _ in range(count)
        ):
            evidence = f"{rng.choice(['shots', 'glimpses'])} of {' and '.join(rng.sample(terms, 4))}"
            answers.append(
                {"emerging_trends": [{"trend_name": wording, "evidence": evidence}]}
            )
    results_df = results(
        spark, TREND, *((str(i), answer) for i, answer in enumerate(answers))
    )
    theme_by_wording = dict(
        collect_sorted_rows(themes.trend_theme_members(results_df), "wording", "theme")
    )
    theme_sets = [
        {theme_by_wording[wording.lower()] for wording in wordings}
        for wordings in trends
    ]
    assert all(left.isdisjoint(right) for left, right in combinations(theme_sets, 2))
    assert sum(len(theme_set) - 1 for theme_set in theme_sets) <= 2


def test_themes_merge_paraphrases_but_not_related_trends(spark):
    wordings = [
        *[("Slow mornings", "journaling at sunrise with coffee")] * 5,
        *[("unhurried wake-ups", "a journal and coffee before sunrise")] * 3,
        *[("slow swaps", f"shots of item{i}") for i in range(40)],
        ("the slow morning", None),
        ("mornings, slowed", ""),
        ("slow mornings in the city park", "a bench"),
        ("slow swapping", "a market"),
        ("retro mornings", "a radio"),
        ("no slow mornings", None),
        ("!!!", None),
    ]
    answers = [
        (str(i), {"emerging_trends": [{"trend_name": name, "evidence": evidence}]})
        for i, (name, evidence) in enumerate(wordings)
    ]
    themes_df = themes.discover_trend_themes(results(spark, TREND, *answers))
    assert collect_sorted_rows(themes_df, "theme", "files", "wordings") == [
        ("!!!", 1, 1),
        ("no slow mornings", 1, 1),
        ("retro mornings", 1, 1),
        ("slow mornings", 11, 5),
        ("slow swaps", 41, 2),
    ]


def test_rejected_frequent_candidate_does_not_block_other_merges(spark):
    wordings = [
        *[("camping", "tarp lantern canoe")] * 12,
        *[("garden nights", "tarp lantern")] * 8,
        *[("backyard evenings", "lantern tarp")] * 6,
        *[("tidy up", "basket drawer")] * 12,
        *[("declutter", "basket drawer")] * 8,
        *[("tidy", "basket drawer")] * 6,
        *[("swaps", f"item{i}") for i in range(300)],
    ]
    answers = [
        (str(i), {"emerging_trends": [{"trend_name": name, "evidence": evidence}]})
        for i, (name, evidence) in enumerate(wordings)
    ]
    members = themes.trend_theme_members(results(spark, TREND, *answers))
    assert collect_sorted_rows(
        members.where("wording != theme"), "wording", "theme"
    ) == [
        ("backyard evenings", "garden nights"),
        ("declutter", "tidy up"),
        ("tidy", "tidy up"),
    ]


def test_shared_stem_pair_does_not_produce_quadratic_candidates(spark):
    stems = "array('own' || id div 2, 'lantern', 'tarp')"
    profiles = spark.range(2000).selectExpr(
        "'name' || id AS node",
        "5 AS sightings",
        f"{stems} AS cited",
        f"{stems} AS typical",
    )
    assert themes.find_link_candidates(profiles).count() == 2 * 2000


def test_every_wording_is_in_exactly_one_theme(spark, sample_dir):
    rows = brute_force.read_latest_answers(sample_dir, TREND)
    trends = (
        trend for row in rows for trend in brute_force.elements(row, "emerging_trends")
    )
    counts = Counter(
        filter(
            None,
            (brute_force.normalize_name(trend.get("trend_name")) for trend in trends),
        )
    )
    members = content.trend_theme_members(spark, sample_dir)
    assert collect_sorted_rows(members, "wording", "mentions") == sorted(counts.items())
