"""Tests for the quality rule cascade and rule-ensemble classifier. The junk texts are synthetic."""

import math
import operator
import re
import zlib
from collections import Counter
from itertools import batched, pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brandreel.llm import quality_classifier, queries
from brandreel.llm.quality_classifier import (
    fit_rule_ensemble,
    keep_good_documents,
    score_quality,
)
from brandreel.llm.quality_rules import (
    STANDARD_RULES,
    CascadeStep,
    apply_quality_rules,
    plan_cascade,
    run_cascade,
    with_text_counts,
)
from brandreel.llm.text_statistics import text_statistics
from brandreel.llm.words import TokenizedTexts
from tests.builders import make_df
from tests.comparison import collect_dicts, collect_sorted_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    generate_text,
    read_table_rows,
    split_words,
    write_corpus,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def reference_statistics(text):
    words = split_words(text)
    chars = "".join(split_words(text))
    _, n_chars, n_symbols, n_duplicate_lines, n_repeated, _ = reference_counts(text)
    n_lines = max(sum(bool(split_words(line)) for line in (text or "").split("\n")), 1)
    stripped_words = [re.sub(r"[.,]\Z", "", word) for word in words]
    n_words = max(len(words), 1)
    return [
        *(
            len(words),
            n_chars / n_words,
            len(words) / n_lines,
            n_duplicate_lines / n_lines,
            n_repeated / n_words,
        ),
        sum(len(set(chunk)) for chunk in batched(words, 50)) / n_words,
        (max(Counter(words).values(), default=1) - 1) / max(n_words, 50),
        sum(left == right for left, right in pairwise(words)) / n_words,
        sum(word.isalpha() and len(word) <= 3 for word in stripped_words) / n_words,
        sum(any(map(str.isalpha, word)) for word in words) / n_words,
        sum(word.endswith((".", "?")) for word in words) / n_words,
        *(n_symbols / n_words, chars.count("!") / n_words),
        sum(map(str.isupper, chars)) / max(n_chars, 1),
        sum(char in "0123456789" for char in chars) / max(n_chars, 1),
    ]


def passes_quality_rules(text):
    n_words, n_chars, n_symbols, n_duplicate_lines, _, failed = reference_counts(text)
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_bullet_lines = sum(line.lstrip(" \t")[:2] in ("- ", "* ", "• ") for line in lines)
    n_ellipsis_lines = sum(line.rstrip("\r").endswith(("...", "…")) for line in lines)
    is_list = (
        max(2 * n_duplicate_lines, 2 * n_ellipsis_lines, n_bullet_lines / 0.9)
        > len(lines)
        >= 5
    )
    return not (
        failed
        or is_list
        or 5 * n_symbols > n_words
        or not 2 * n_words <= n_chars <= 14 * n_words
        or 2 * sum(map(str.isupper, text)) > n_chars
        or 100 * sum(not any(map(str.isalpha, word)) for word in words) > 35 * n_words
        or 100 * sum(left == right for left, right in pairwise(words)) > 30 * n_words
        or "lorem ipsum dolor" in text.lower()
    )


@given(st.lists(st.text("ab é\n\x00😀", max_size=12), min_size=2, max_size=6))
def test_vectorized_tokenization_matches_python_split(texts):
    tokenized = TokenizedTexts(pa.array(texts)[1:])
    actual = list(
        zip(tokenized.owners, tokenized.vocabulary.take(tokenized.ids).to_pylist())
    )
    assert actual == [
        (i, word) for i, text in enumerate(texts[1:]) for word in split_words(text)
    ]


def test_counts_match_python_reference(spark, corpus_dir):
    actual = collect_sorted_rows(queries.quality_rule_verdicts(spark, corpus_dir))
    expected = sorted(
        (doc["doc_id"], *reference_counts(doc["text"]))
        for doc in read_table_rows(corpus_dir)
    )
    assert [row[:-1] for row in actual] == expected
    assert not any(failed and kept for *_, failed, kept in actual)
    expected_verdicts = {
        doc["doc_id"]: passes_quality_rules(doc["text"])
        for doc in read_table_rows(corpus_dir)
    }
    assert {row[0]: row[-1] for row in actual} == expected_verdicts


def test_statistics_match_python_reference(spark, corpus_dir):
    stats_df = queries.read_documents(spark, corpus_dir).withColumn(
        "found", text_statistics()
    )
    for row in collect_dicts(stats_df):
        assert list(row["found"].values()) == pytest.approx(
            reference_statistics(row["text"])
        )


def test_rule_ensemble_recovers_labelling_rule(spark):
    texts = [
        generate_text(i, 20 + i % 2 * 20) + " 123" * (i % 4 > 1) for i in range(200)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, ((i, int(i % 4 == 1), 0) for i in range(160))
    )
    conflicting_cols = {
        name: F.lit("mine") for name in ("label", "statistics", "features", "words")
    }
    docs_df = make_documents_df(spark, texts).withColumns(conflicting_cols)
    model = fit_rule_ensemble(
        docs_df, labels_df.withColumns(conflicting_cols | {"text": F.lit("mine")})
    )
    top_rule = max(model.weights, key=model.weights.get)
    no_digit_conditions = {("digit_share", "<="), ("alphabetic_word_share", ">")}
    assert (
        no_digit_conditions & {condition[:2] for condition in top_rule}
        and len(top_rule) > 1
    )
    assert collect_sorted_rows(keep_good_documents(docs_df, model), "doc_id") == [
        *zip(range(1, 200, 4))
    ]


def test_candidate_rules_skip_compilation_and_match_sql(spark):
    docs_df = make_documents_df(
        spark, [generate_text(i, 20 + i % 7) + " 123" * (i % 3) for i in range(60)]
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, ((i, int(i % 7 > 3 and i % 3 == 0), 0) for i in range(60))
    )
    with patch.object(
        quality_classifier, "_compile", wraps=quality_classifier._compile
    ) as compile_spy:
        rules = list(fit_rule_ensemble(docs_df, labels_df).weights)
    assert rules and not compile_spy.called

    rules += [(quality_classifier.Condition("words", op, 23.0),) for op in ("<=", ">")]
    evaluated_df = docs_df.select(text_statistics().alias("found")).select(
        quality_classifier._evaluate_rules(rules, "found"),
        F.array(*(F.expr(compile_spy(rule, "found")) for rule in rules)),
    )
    assert [actual == expected for actual, expected in evaluated_df.collect()] == [
        True
    ] * 60


def test_standard_rules_reject_matching_junk_and_keep_prose(spark):
    words = generate_text(0, 60).split()
    lines = [generate_text(seed, 6) for seed in range(8)]
    junk_by_rule = {
        "too_short": generate_text(0, 19),
        "repeated_passages": " ".join(words * 2),
        "symbols": "## ".join(words),
        "duplicate_lines": "\n".join([" ".join(words), *["menu", "home"] * 4]),
        "word_length": " ".join(word * 4 for word in words),
        "shouting": " ".join(words).upper(),
        "few_real_words": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "teasers": "...\n".join(lines),
        "placeholder": " ".join(words) + " Lorem ipsum dolor",
    }
    result_df = apply_quality_rules(
        make_documents_df(spark, [*junk_by_rule.values(), "\n".join(lines)])
    )
    expected = [
        (i, name, name is None) for i, name in enumerate([*STANDARD_RULES, None])
    ]
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by", "kept") == expected


def test_cascade_orders_rules_by_marginal_rejections_per_cost(spark):
    slow_predicate = "length(regexp_replace(repeat(text, 20), '(.)', '$1$1')) > 0"
    rules = {
        "useless": "n_words < 0",
        "slow_half": f"{slow_predicate} AND doc_id % 2 = 0",
        "cheap_quarter": "doc_id % 4 = 0",
        "within_the_quarter": f"{slow_predicate} AND doc_id % 8 = 0",
    }
    sample_df = with_text_counts(
        make_documents_df(spark, (generate_text(seed, 100) for seed in range(400)))
    )
    cascade = plan_cascade(sample_df, rules)
    assert [(step.name, step.selectivity) for step in cascade] == [
        ("cheap_quarter", 0.25),
        ("slow_half", 0.5),
        ("useless", 0),
        ("within_the_quarter", 0.125),
    ]
    forward_df, reversed_df = (
        run_cascade(sample_df, steps) for steps in (cascade, cascade[::-1])
    )
    assert collect_sorted_rows(forward_df, "doc_id", "kept") == collect_sorted_rows(
        reversed_df, "doc_id", "kept"
    )


def test_cascade_short_circuits_on_rejected_rows(spark):
    cascade = [
        CascadeStep("unknown", "boolean(NULL)"),
        CascadeStep("zero", "doc_id = 0"),
    ]
    cascade.append(CascadeStep("divides", "1 / doc_id < 1"))
    result_df = run_cascade(make_documents_df(spark, "abc").repartition(2), cascade)
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by") == [
        (0, "zero"),
        (1, None),
        (2, "divides"),
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.train_quality_model(spark, sample_dir)


def test_classifier_is_sparse_and_accurate_on_holdout_set(spark, sample_dir, model):
    filtered_df = keep_good_documents(queries.read_documents(spark, sample_dir), model)
    kept_ids = {doc_id for doc_id, in collect_sorted_rows(filtered_df, "doc_id")}
    holdout_rows = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    ]
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        is_correct = [
            (row["doc_id"] in kept_ids) == label
            for row in holdout_rows
            if row["quality"] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
    assert 0 < len(model.weights) < 40
    assert len(str(model).splitlines()) == len(model.weights) + 1


def test_keeps_clean_text_much_longer_than_training_documents(spark, sample_dir, model):
    good_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    }
    long_text = "\n".join(
        {
            doc["text"]: 0
            for doc in read_table_rows(sample_dir)
            if doc["doc_id"] in good_ids
        }
    )
    assert len(split_words(long_text)) > 100_000
    assert (
        keep_good_documents(make_documents_df(spark, [long_text]), model).count() == 1
    )


def test_compiled_rules_match_python_reference(spark, odd_corpus, model):
    scored_df = score_quality(queries.read_documents(spark, odd_corpus), model)
    comparators = {"<=": operator.le, ">": operator.gt}
    for row in collect_dicts(scored_df.withColumn("statistics", text_statistics())):
        margin = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                comparators[op](row["statistics"][name], threshold)
                for name, op, threshold in rule
            )
        )
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-margin)))
        assert row["predicted"] == (row["score"] >= 0.5)


@pytest.mark.parametrize(
    "query, folds, fold",
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)],
)
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, query, folds, fold):
    texts = [generate_text(i, 30) + " $$$ grumbler" * (i % 2) for i in range(90)]
    is_holdout = [zlib.crc32(b"%d" % i) % folds == fold for i in range(90)]

    def compute_scores(dir_name, label_values):
        labels = [(i, label, label) for i, label in enumerate(label_values)]
        return collect_sorted_rows(
            query(spark, write_corpus(tmp_path / dir_name, texts, labels))
        )

    baseline = compute_scores("honest", (i % 2 for i in range(90)))
    assert [(row[1], row[3]) for row in baseline] == [
        (is_holdout[i], i % 2) for i in range(90)
    ]
    assert (
        compute_scores("flipped", ((i + is_holdout[i]) % 2 for i in range(90)))
        == baseline
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scoring_handles_edge_case_and_missing_labels(
    spark, odd_corpus, empty_corpus, tmp_path, query
):
    scores = collect_sorted_rows(query(spark, odd_corpus), "score")
    assert len(scores) == len(read_table_rows(odd_corpus)) and all(
        0 <= score <= 1 for score, in scores
    )
    assert collect_sorted_rows(query(spark, empty_corpus)) == []
    default_prediction = int(query is queries.quality_scores)
    assert collect_sorted_rows(
        query(spark, write_corpus(tmp_path, ["text", None])), "predicted"
    ) == [(default_prediction,), (default_prediction,)]
