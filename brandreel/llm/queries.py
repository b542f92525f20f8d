"""Predefined corpus jobs, each taking a SparkSession and a folder of Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `pages`
(page_id, url) and `conversations` (conv_id, turn, role, text), each stored as `<name>.parquet`.
Every job processes its entire input table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandreel.llm.conversations import (
    repair_conversations,
    build_repair_reports,
    explode_repaired_turns,
)
from brandreel.llm.fingerprints import with_fingerprints
from brandreel.llm.language_model import fit_and_score
from brandreel.llm.license_scan import BASE_NOTICES, scan_licenses
from brandreel.llm.mixing import MixtureConfig, cycled_weights, plan_mixture
from brandreel.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from brandreel.llm.packing import pack_documents
from brandreel.llm.periodic_runs import find_periodic_runs
from brandreel.llm.quality_classifier import (
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from brandreel.llm.quality_rules import BASE_RULES, apply_quality_rules
from brandreel.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from brandreel.llm.toxicity import fit_toxicity_model, score_toxicity
from brandreel.llm.training import in_fold
from brandreel.llm.url_filter import judge_urls
from brandreel.llm.url_rules import UrlRule
from brandreel.operators.partitioning import repartition_narrow_scan
from brandreel.sources.filesystem import escape_glob

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
MIXTURE = MixtureConfig(cycled_weights(1, 2, 3), volume=1.0, max_epochs=3)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Each pair is (number of folds, index of the holdout fold).
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)
LANGUAGE_MODEL_HOLDOUT = (10, 0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder.rstrip('/')}/{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it has too few files to use all cores."""
    return repartition_narrow_scan(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as kind:start:end spans, without exposing their values.

    The counts and SHA-256 cover only known patterns; `spans` also includes random-looking strings.
    """

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def train_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents, excluding the one-third holdout."""
    train_labels_df = read_table(spark, folder, "labels").where(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return fit_rule_ensemble(read_table(spark, folder, "documents"), train_labels_df)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality and whether it was `held_out`."""
    scored_df = score_quality(
        read_documents(spark, folder), train_quality_model(spark, folder)
    )
    return _select_predictions(scored_df, in_fold(*QUALITY_HOLDOUT))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into sequences of up to 1024 tokens, returning segments with `ids` and a CRC-32.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT_ID).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "`offset`", "tier", "step_id", "ids"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed corpus index, mapping each document segment to its sequence and offset."""
    return pack_for_training(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates, transitively linking documents with 85% five-word shingle overlap."""
    return group_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(percent=85)
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license families each document mentions, with their restrictiveness as `score`.

    n_base, first_word, last_word and base_labels cover only the three `BASE_NOTICES`.
    """
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_NOTICES))
    findings_df = scan_licenses(read_documents(spark, folder)).withColumn(
        "base", base_notices
    )
    return findings_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "restriction AS score",
    )


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `fingerprint` for similarity estimates by `Fingerprinter.likeness`."""
    return with_fingerprints(read_documents(spark, folder)).select(
        "doc_id", "fingerprint"
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts, `base_failed` (too short or repetitive) and `kept`."""
    return apply_quality_rules(read_documents(spark, folder)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"{' OR '.join(BASE_RULES.values())} AS base_failed",
        "kept",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it was `held_out`."""
    is_holdout = in_fold(*TOXICITY_HOLDOUT)
    train_labels_df = read_table(spark, folder, "labels").where(~is_holdout)
    model = fit_toxicity_model(read_table(spark, folder, "documents"), train_labels_df)
    return _select_predictions(
        score_toxicity(read_documents(spark, folder), model), is_holdout
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on `URL_RULES` or the terms in its URL."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES).selectExpr(
        "page_id", "host", "path", "rule", "verdict", "array_join(terms, ',') AS terms"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count `MIXTURE` samples per document, with its source's size and target."""
    plan_df = plan_mixture(read_documents(spark, folder), MIXTURE)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's errors and its cheapest repair's cost, audit trail and SHA-256."""
    return build_repair_reports(
        repair_conversations(read_table(spark, folder, "conversations"))
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per repaired conversation turn, with the edit that produced it."""
    return explode_repaired_turns(
        repair_conversations(read_table(spark, folder, "conversations"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a class-based language model.

    The model is trained on 90% of the documents.
    """
    _, scores_df = fit_and_score(
        read_documents(spark, folder), in_fold(*LANGUAGE_MODEL_HOLDOUT)
    )
    return scores_df


def periodic_run_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic run count, most repetitive run and SHA-256 digests."""
    return report_periodic_runs(read_documents(spark, folder))


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return n_runs, the run with the most repeats, and SHA-256 of the runs and collapsed text.

    Ties go to the first run. The run columns are null for documents with no runs.
    """
    has_more_repeats = "run.length * best.period > best.length * run.period"
    formatted_runs = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    runs_df = find_periodic_runs(docs.select("doc_id", "text")).selectExpr(
        "*",
        f"reduce(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best)) AS strongest",
    )
    return runs_df.selectExpr(
        *("doc_id", "bigint(size(runs)) AS n_runs", "strongest.*"),
        "1000 * strongest.length div strongest.period AS exponent_milli",
        f"sha2(array_join({formatted_runs}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _select_predictions(scored_df: DataFrame, is_holdout: Column) -> DataFrame:
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )
