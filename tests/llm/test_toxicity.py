"""Tests for the factorization machine and toxicity classifier. Insults and groups are fictional."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brandreel.llm import queries
from brandreel.llm.factorization_machine import FactorizationMachine, SparseRows
from brandreel.llm.toxicity import (
    NUM_BUCKETS,
    HASH_MULTIPLIER,
    STEM_LENGTHS,
    fit_toxicity_model,
    score_toxicity,
)
from brandreel.llm.training import compute_example_weights, sample_labelled_docs
from brandreel.runtime import store_as_table
from tests.builders import make_df
from tests.comparison import collect_dicts, collect_sorted_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    generate_text,
    read_table_rows,
)

INSULTS = ["grotty", "snively", "clodish"]
GROUPS = ["elves", "dwarves", "hobbits"]
ROWS = SparseRows(
    np.array([0, 3, 3, 5]), np.array([0, 1, 3, 1, 2]), np.array([1, 2, 0.5, 1, 3])
)


@pytest.fixture
def machine():
    normal = np.random.default_rng(0).normal
    return FactorizationMachine(
        normal(0, 0.3, 1), normal(0, 0.3, 4), normal(0, 0.3, (2, 4))
    )


def test_probabilities_match_naive_pairwise_sum(machine):
    for row_index, probability in enumerate(machine.probabilities(ROWS)):
        _, features, values = ROWS.take(np.array([row_index]))
        vectors = (machine.factors[:, features] * values).T
        interactions = sum(a @ b for a, b in combinations(vectors, 2))
        margin = machine.bias[0] + machine.weights[features] @ values + interactions
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_gradients_match_finite_differences(machine):
    labels = np.array([1, 0, 0])

    def compute_log_loss():
        return -np.log(np.abs(1 - labels - machine.probabilities(ROWS))).mean()

    actual_loss, bias_grad, weight_grads, factor_grads = machine.slopes(
        ROWS, labels, np.full(3, 1 / 3)
    )
    assert actual_loss == pytest.approx(compute_log_loss())
    one_hot_features = np.eye(4)[ROWS.features]
    gradients = (
        np.array([bias_grad]),
        weight_grads @ one_hot_features,
        factor_grads.T @ one_hot_features,
    )
    for params, gradient in zip(
        (machine.bias, machine.weights, machine.factors), gradients
    ):
        for index in np.ndindex(params.shape):
            loss_before = compute_log_loss()
            params[index] += 1e-7
            assert (compute_log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_scores_match_python_reference_end_to_end(spark):
    def hash_to_bucket(term, kind):
        weighted_bytes = (
            byte * HASH_MULTIPLIER**i for i, byte in enumerate(term.encode(), 1)
        )
        hash_value = (sum(weighted_bytes) + kind) % 2**64
        return ((hash_value ^ hash_value >> 32) * HASH_MULTIPLIER >> 40) % NUM_BUCKETS

    def reference_score(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        bucket_counts = Counter(
            hash_to_bucket(word[:stem_length], kind)
            for word in words
            for kind, stem_length in enumerate([None, *STEM_LENGTHS])
        )
        feature_counts = {
            feature_index[bucket]: count
            for bucket, count in bucket_counts.items()
            if bucket in feature_index
        }
        kinds = {
            i: 2 * encoder.is_marker[i] + encoder.is_partner[i] for i in feature_counts
        }
        kind_counts = Counter(kinds.values())
        length_scale = 300 / min(max(len(words), 30), 300)
        values = {
            i: min(1, (3 if kind else 1) / kind_counts[kind] ** 0.5)
            for i, kind in kinds.items()
        }
        values |= {
            i: math.log2(1 + feature_counts[i] * length_scale)
            for i in feature_counts
            if encoder.is_marker[i]
        }
        vectors = [machine.factors[:, i] * value for i, value in values.items()]
        margin = machine.bias[0] + sum(
            machine.weights[i] * value for i, value in values.items()
        )
        return 1 / (
            1 + math.exp(-margin - sum(a @ b for a, b in combinations(vectors, 2)))
        )

    suffixes = [" Grotty—ÉLVES!", " élves", " grotty", " élves", "", " clodish", "", ""]
    texts = [generate_text(i, i % 40) + suffixes[i % 8] for i in range(400)] + [None]
    labels_df = make_df(
        spark, LABELS_SCHEMA, ((i, 1, int(i % 8 in (0, 5))) for i in range(401))
    )
    conflicting_cols = {
        name: F.lit("mine") for name in ("label", "share", "row", "bands", "first")
    }
    docs_df = make_documents_df(spark, texts).withColumns(conflicting_cols)
    model = fit_toxicity_model(
        docs_df, labels_df.withColumns(conflicting_cols | {"text": F.lit("mine")})
    )
    encoder, machine = model.encoder, model.machine
    feature_index = {bucket: i for i, bucket in enumerate(encoder.terms)}
    assert encoder.is_marker.any() and encoder.is_partner.any()
    for row in collect_dicts(score_toxicity(docs_df.where("doc_id > 350"), model)):
        assert row["score"] == pytest.approx(reference_score(row["text"]), abs=1e-4)


def test_near_duplicates_are_retained_and_downweighted(spark):
    texts = [f"{generate_text(0, 300)} {i}" for i in range(50)] + [
        generate_text(1, 300),
        generate_text(2, 300),
    ]
    sample_df = make_documents_df(spark, texts).withColumn("label", F.lit(1.0))
    weights = collect_sorted_rows(compute_example_weights(sample_df, store_as_table))
    assert weights == [(i, 1 / 50 if i < 50 else 1) for i in range(52)]


def test_learns_insult_group_interaction_that_linear_model_misses(spark):
    rng = random.Random(0)
    texts, labels = [], []
    for i in range(1200):
        benign_pair = rng.sample(rng.choice([INSULTS, GROUPS]), 2)
        pair = [rng.choice(INSULTS), rng.choice(GROUPS)] if i % 2 else benign_pair
        texts.append(f"{pair[0]} {generate_text(i, 10)} {pair[1]}")
        labels.append((i, 1, i % 2))
    docs_df = make_documents_df(spark, texts)
    train_labels_df = make_df(spark, LABELS_SCHEMA, labels[:900])

    def compute_accuracy(rank):
        scored_df = score_toxicity(
            docs_df, fit_toxicity_model(docs_df, train_labels_df, rank=rank)
        )
        return scored_df.where("doc_id >= 900 AND predicted = doc_id % 2").count() / 300

    assert compute_accuracy(rank=8) > 0.97
    assert compute_accuracy(rank=0) < 0.75


def test_detects_toxic_passage_at_end_of_long_text(spark):
    texts = [
        generate_text(i, 20 + i) + " Grotty, snively!" * (i % 4 == 0)
        for i in range(400)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, ((i, 1, int(i % 4 == 0)) for i in range(400))
    )
    model = fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    long_text = generate_text(-1, 50_000)
    scored_df = score_toxicity(
        make_documents_df(spark, [long_text, f"{long_text} “GROTTY” snively"]), model
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    article = " ".join(f"{i}th" for i in range(3000))
    texts = [
        generate_text(i, 40) + f" {INSULTS[i % 3]}" * (i % 4 == 0) for i in range(400)
    ]
    texts += [f"{article} {generate_text(i, 3)} grotty" for i in range(200)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, ((i, 1, int(i % 4 == 0 or i >= 400)) for i in range(600))
    )
    model = fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    scored_df = score_toxicity(
        make_documents_df(spark, [article, f"{generate_text(-1, 40)} clodish"]), model
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_learns_all_marker_terms_in_large_vocabulary(spark):
    insults = [f"{i:04}ish" for i in range(1000)]
    texts = [f"{generate_text(i, 6)} {insults[i % 1000]}" for i in range(6000)]
    texts += [generate_text(i, 7) for i in range(6000, 20_000)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, ((i, 1, int(i < 6000)) for i in range(20_000))
    )
    model = fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    unseen_df = make_documents_df(
        spark, (f"{insult} {generate_text(-1, 6)}" for insult in insults)
    )
    assert score_toxicity(unseen_df, model).where("predicted = 0").isEmpty()


def test_learns_interaction_between_rare_group_name_and_insult(spark):
    rng = random.Random(0)
    groups = [f"{i:04}folk" for i in range(20)]
    texts, labels = [], []
    for i in range(12_000):
        has_insult = rng.random() < 0.4
        has_group = rng.random() < 0.5
        words = [rng.choice(INSULTS)] * has_insult + [rng.choice(groups)] * has_group
        texts.append(" ".join([generate_text(i, 30), *words]))
        labels.append((i, 1, int(has_insult and has_group)))
    docs_df = make_documents_df(spark, texts)
    labels_df = make_df(spark, LABELS_SCHEMA, labels)
    model = fit_toxicity_model(docs_df, labels_df.where("doc_id < 11000"))
    holdout_df = score_toxicity(docs_df, model).join(
        labels_df.where("doc_id >= 11000"), "doc_id"
    )
    assert holdout_df.where("predicted = toxic").count() > 970


@pytest.mark.parametrize("other_cause", ["clodish", ""])
def test_learns_interaction_between_rare_low_lift_words(spark, other_cause):
    # Each word appears in 4% of the texts and has a lift of 1.4; 32 texts contain both.
    texts, labels = [], []
    for i in range(20_000):
        has_insult = i % 25 == 0
        has_group = i // 25 % 25 == 0
        has_other_cause = i % 31 < 3
        words = (
            ["grotty"] * has_insult
            + ["elves"] * has_group
            + [other_cause] * has_other_cause
        )
        texts.append(" ".join([generate_text(i, 20), *words]))
        labels.append((i, 1, int(has_other_cause or has_insult and has_group)))
    model = fit_toxicity_model(
        make_documents_df(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    suffixes = ["grotty elves", "grotty", "elves", ""]
    unseen_df = make_documents_df(
        spark,
        (f"{generate_text(20_000 + i, 20)} {suffixes[i % 4]}" for i in range(400)),
    )
    flagged_rows = collect_sorted_rows(
        score_toxicity(unseen_df, model).where("predicted = 1"), "doc_id"
    )
    is_true_positive = [doc_id % 4 == 0 for (doc_id,) in flagged_rows]
    assert is_true_positive.count(True) >= 90 and is_true_positive.count(False) <= 30


def test_singleton_terms_have_nonzero_weights_and_factors(spark):
    texts = [f"{generate_text(i, 10)} {i:04}ish" for i in range(100)]
    labels_df = make_df(spark, LABELS_SCHEMA, ((i, 1, i % 2) for i in range(100)))
    model = fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    features = model.encoder.encode(
        pa.array([f"{i:04}ish" for i in range(50)])
    ).features
    assert len(set(features)) == 50 * (1 + len(STEM_LENGTHS))
    assert (
        model.machine.weights[features].all()
        and model.machine.factors[:, features].all()
    )


def test_holdout_accuracy_on_sample_corpus(spark, sample_dir):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    holdout_rows = collect_dicts(
        queries.toxicity_scores(spark, sample_dir).where("held_out")
    )
    for label, min_recall in ((0, 0.98), (1, 0.6)):
        is_correct = [
            row["predicted"] == label
            for row in holdout_rows
            if labels_by_id.get(row["doc_id"]) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(spark, "abcdef")
    labels = [(0, 1), (0, 1), (1, 0), (2, 0), (2, 1), (3, None), (4, 5), (9, 1)]
    labels_df = make_df(spark, "doc_id bigint, toxic bigint", labels)
    assert collect_sorted_rows(
        sample_labelled_docs(docs_df.union(docs_df), labels_df, "toxic", 9),
        "text",
        "label",
    ) == [("a", 1), ("b", 0)]
    assert (
        sample_labelled_docs(docs_df, labels_df.where("doc_id < 9"), "toxic", 1).count()
        == 1
    )
