"""Integration tests for the corpus pipeline stages. The credential is fake."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from brandreel.llm.queries import read_table
from brandreel.runtime import store_as_table
from tests.comparison import collect_dicts, collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_text, split_words, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_file):
    clean_texts = [generate_text(seed, 60 + seed) for seed in range(120)]
    clean_texts[1] += " password: hunter2hunter2"
    junk_texts = [
        "$$$ ".join(generate_text(seed, 80).split()) for seed in range(200, 240)
    ]
    duplicate_texts = [clean_texts[0], f"{clean_texts[90]} and more", clean_texts[90]]
    labels = [(i, int(i < 120), 0) for i in range(160)]
    data_dir = write_corpus(
        tmp_path, clean_texts + junk_texts + duplicate_texts, labels
    )

    docs_df = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = store_as_table(stage(spark, docs_df, data_dir))
        stage_outputs[name] = collect_dicts(docs_df)
        assert name == "packing" or docs_df.dtypes == input_df.dtypes

    def get_doc_ids(stage_name):
        return sorted(row["doc_id"] for row in stage_outputs[stage_name])

    assert get_doc_ids("quality_classifier") == [*range(120), 160, 161, 162]
    assert (
        get_doc_ids("near_duplicates") == get_doc_ids("secret_scan") == list(range(120))
    )
    for row in stage_outputs["secret_scan"] + stage_outputs["source_mixing"]:
        assert row["text"] == clean_texts[row["doc_id"]].replace(
            "hunter2hunter2", "[REDACTED]"
        )
        assert row["n_chars"] == len(row["text"])

    word_counts = Counter()
    token_counts = Counter()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in stage_outputs["source_mixing"]:
        word_counts[row["source"]] += len(split_words(row["text"]))
        token_counts[row["doc_id"]] += len(tokenizer.encode(row["text"]).ids) + 1
    assert abs(word_counts[None] / word_counts["web"] - 2) < 0.05
    packed_df = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    assert dict(collect_sorted_rows(packed_df)) == token_counts


def test_pipeline_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    assert not corpus_pipeline.run(spark, odd_corpus).isEmpty()
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_duplicate_rows_long_texts_and_column_conflicts(
    spark, tmp_path, name, stage
):
    texts = [generate_text(seed, 60) + " $$$" * 40 * (seed % 2) for seed in range(40)]
    data_dir = write_corpus(tmp_path, texts, [(i, 1 - i % 2, 0) for i in range(40)])
    conflicting_cols = {
        column: F.lit("mine")
        for column in ("score", "kept", "size", "copies", "start", "x.y")
    }
    long_text = f"{generate_text(1, 100_000)} token=atTheVeryEnd"
    docs_df = make_documents_df(spark, texts[:2])
    docs_df = docs_df.union(
        make_documents_df(spark, [*texts[:2], long_text])
    ).withColumns(conflicting_cols)
    rows = collect_dicts(
        stage(spark, docs_df.withColumn("source", F.lit("web")), data_dir)
    )

    if name == "packing":
        copy_counts = Counter()
        for segment in rows:
            copy_counts[segment["doc_id"]] += segment["length"] / segment["doc_tokens"]
        assert copy_counts == pytest.approx({0: 2, 1: 2, 2: 1})
        return
    expected_ids = {"quality_classifier": [0, 0, 2], "near_duplicates": [0, 1, 2]}
    assert sorted(row["doc_id"] for row in rows) == expected_ids.get(
        name, [0, 0, 1, 1, 2]
    )
    assert all(row[column] == "mine" for row in rows for column in conflicting_cols)
    expected_suffix = "[REDACTED]" if name == "secret_scan" else "atTheVeryEnd"
    assert long_text.replace("atTheVeryEnd", expected_suffix) in {
        row["text"] for row in rows
    }
