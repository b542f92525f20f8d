"""Tests for exchange clustering and the class bigram model. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from brandreel.llm import queries, word_chunks
from brandreel.llm.exchange import (
    FIRST_WORD_CLASS,
    count_class_bigrams,
    run_exchange_clustering,
)
from brandreel.llm.language_model import (
    ClassBigramModel,
    ClusteringConfig,
    fit_and_score,
    score_texts,
)
from brandreel.llm.training import in_fold
from tests.comparison import assert_same_rows, collect_dicts, collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    read_table_rows,
    split_words,
)

END, UNSEEN = ("end",), ("unseen",)
WORD_CLASS_SIZES = {"the": 3, "red": 40, "cat": 300, "eats": 150}
SMALL_CLUSTERING = ClusteringConfig(classes=8, frequent_words=60)


def tokens_of(text):
    return [*split_words(ascii_lower(text)), END]


def sentences(seed, count=8):
    """Generate words cycling through `WORD_CLASS_SIZES`, with low numeric suffixes most frequent."""
    rng = random.Random(seed)
    class_sizes = list(WORD_CLASS_SIZES.items()) * count
    return " ".join(
        f"{prefix}{int(size ** rng.random())}" for prefix, size in class_sizes
    )


def reference_scores(texts, training_texts, classes):
    """Yield (n_tokens, n_known, train_tokens, base_score, score) per text, given the word classes."""
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    classes, total = classes | {END: END}, counts.total() + 0.1 * (len(counts) + 1)
    class_sequences = (
        [END, *map(classes.get, tokens_of(text))] for text in training_texts
    )
    bigrams = Counter(
        pair for sequence in class_sequences for pair in pairwise(sequence)
    )
    class_masses = Counter()
    for token, count in counts.items():
        class_masses[classes[token]] += count + 0.1
    distinct_successors = Counter(a for a, _ in bigrams)
    context_counts = Counter(a for a, _ in bigrams.elements())

    def token_probability(previous, token):
        if token not in counts:
            return 0.1 / total
        previous_class = classes.get(previous, UNSEEN)
        token_class = classes[token]
        weight = max(distinct_successors[previous_class], 1)
        transition = bigrams[previous_class, token_class] + weight * class_masses[
            token_class
        ] / (total - 0.1)
        transition *= (1 - 0.1 / total) / (context_counts[previous_class] + weight)
        return transition * (counts[token] + 0.1) / class_masses[token_class]

    for tokens in map(tokens_of, texts):
        yield (
            *(len(tokens), sum(token in counts for token in tokens), counts.total()),
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens),
            sum(
                math.log10(token_probability(*pair))
                for pair in pairwise([END, *tokens])
            ),
        )


@pytest.fixture(scope="module")
def grammar(spark):
    docs_df = make_documents_df(spark, map(sentences, range(400)))
    return docs_df, *fit_and_score(docs_df, F.col("doc_id") < 40, SMALL_CLUSTERING)


def test_exchange_clustering_converges_to_local_optimum():
    def log_likelihood(classes):
        class_bigrams = count_class_bigrams(bigrams, classes, 6)
        pair_counts, class_counts = (
            counts[counts > 0] for counts in (class_bigrams, class_bigrams.sum(axis=0))
        )
        return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(
            class_counts
        )

    tokens = np.random.default_rng(0).zipf(1.3, 3000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)
    classes = run_exchange_clustering(bigrams, 6)
    assert (
        classes[:FIRST_WORD_CLASS].tolist() == [0, 1]
        and classes[FIRST_WORD_CLASS:].min() >= FIRST_WORD_CLASS
    )
    for word in range(FIRST_WORD_CLASS, 25):
        for target_class in range(FIRST_WORD_CLASS, 6):
            reassigned = np.where(np.arange(25) == word, target_class, classes)
            assert log_likelihood(reassigned) <= log_likelihood(classes) + 1e-4


def test_scores_match_reference(spark, corpus_dir):
    is_holdout = in_fold(*queries.LANGUAGE_MODEL_HOLDOUT)
    model, scored_df = fit_and_score(
        queries.read_documents(spark, corpus_dir), is_holdout
    )
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(corpus_dir)}
    training_texts = [
        texts[doc_id]
        for (doc_id,) in collect_sorted_rows(scored_df.where("NOT held_out"), "doc_id")
    ]
    counts = Counter(word for text in training_texts for word in tokens_of(text)[:-1])
    assert dict(collect_sorted_rows(model.lexicon, "word", "count")) == counts

    classes = dict(collect_sorted_rows(model.lexicon, "word", "word_class"))
    expected = zip(texts, reference_scores(texts.values(), training_texts, classes))
    actual = collect_sorted_rows(scored_df.drop("held_out", "perplexity"))
    assert_same_rows(actual, ((doc_id, *scores) for doc_id, scores in expected))


def test_frequent_and_rare_words_cluster_by_part_of_speech(grammar):
    _, model, _ = grammar
    class_prefix_counts = Counter()
    for word, count, word_class in collect_sorted_rows(model.lexicon):
        class_prefix_counts[word_class, word.rstrip("0123456789")] += count
    majority_counts = {
        word_class: count
        for (word_class, _), count in reversed(class_prefix_counts.most_common())
    }
    assert model.lexicon.count() > 5 * SMALL_CLUSTERING.frequent_words
    assert sum(majority_counts.values()) > 0.98 * class_prefix_counts.total()


def test_holdout_scores_depend_on_word_order(spark, grammar):
    _, model, scored_df = grammar
    for row in collect_dicts(scored_df.where("held_out")):
        assert row["score"] > row["base_score"] + 0.3 * row["n_tokens"]
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )
    texts = [sentences(0), " ".join(reversed(sentences(0).split()))]
    original_row, reversed_row = collect_dicts(
        score_texts(make_documents_df(spark, texts), model).orderBy("doc_id")
    )
    assert original_row["score"] == pytest.approx(
        scored_df.where("doc_id = 0").first().score
    )
    assert original_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert reversed_row["perplexity"] > 10 * original_row["perplexity"]


def test_next_token_probabilities_sum_to_one(grammar):
    _, model, _ = grammar
    tokens = collect_sorted_rows(model.lexicon, "word_class", "count") + [
        (0, 360),
        (SMALL_CLUSTERING.classes, 0),
    ]
    classes, counts = np.array(tokens).T
    emissions = (counts + SMALL_CLUSTERING.smoothing) / model.masses()[classes]
    assert model.transitions()[:, classes] @ emissions == pytest.approx(1)


def test_results_are_independent_of_chunking_batching_and_partitioning(
    spark, grammar, monkeypatch, as_if_huge
):
    docs_df, model, scored_df = grammar
    monkeypatch.setattr(word_chunks, "CHUNK_TOKENS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    repartitioned_df = session.createDataFrame(docs_df.toArrow()).repartition(3)
    refit_model, rescored_df = fit_and_score(
        repartitioned_df, F.col("doc_id") < 40, SMALL_CLUSTERING
    )
    assert collect_sorted_rows(refit_model.lexicon) == collect_sorted_rows(
        model.lexicon
    )
    assert_same_rows(collect_sorted_rows(rescored_df), collect_sorted_rows(scored_df))


@pytest.mark.parametrize("training", [[], [None, ""]])
def test_empty_vocabulary_treats_all_words_as_unseen(spark, training):
    texts = ["a b", None, *training]
    _, scored_df = fit_and_score(make_documents_df(spark, texts), F.col("doc_id") < 2)
    actual = collect_sorted_rows(scored_df.drop("doc_id", "held_out", "perplexity"))
    assert_same_rows(actual, reference_scores(texts, training, {}))


@pytest.mark.parametrize("training_texts", [0, 30])
def test_save_and_load_preserves_scores(spark, tmp_path, training_texts):
    docs_df = make_documents_df(spark, [*map(sentences, range(40)), None, "unheard of"])
    model, scored_df = fit_and_score(
        docs_df, F.col("doc_id") >= training_texts, SMALL_CLUSTERING
    )
    model.save(str(tmp_path / "model [1]"))
    loaded_model = ClassBigramModel.load(spark, str(tmp_path / "model [1]"))
    assert loaded_model.clustering == SMALL_CLUSTERING
    assert_same_rows(
        collect_sorted_rows(score_texts(docs_df, loaded_model)),
        collect_sorted_rows(scored_df.drop("held_out")),
    )
