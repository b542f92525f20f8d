"""Lexicon-based brand mention extraction, for when a text model is too slow or too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import MENTIONS
from brandreel.functions.measures import named_exprs
from brandreel.functions.text import (
    lower_case,
    split_sentences,
    tokens,
    whole_term_pattern,
    words,
)
from brandreel.operators.answers import file_key_columns, normalize_name_columns
from brandreel.operators.skew import lookup_join
from brandreel.operators.summaries import summarize_transcripts
from brandreel.runtime import materialize

CUE_KINDS = ("positive", "negative", "sponsor")


def lexicon_mentions(transcripts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the mention count, first sentence, sentiment and mention type per file and brand.

    `transcripts` has one `transcript` per file. Each `term` in `lexicon` has a `kind` of 'brand' or
    one of `CUE_KINDS`. A cue applies only to brands mentioned in the same sentence.
    """
    key_cols = file_key_columns(transcripts)
    sentences = transcripts.select(
        *key_cols,
        F.posexplode(split_sentences("transcript")).alias("place", "sentence"),
    )
    sentence_window = f"OVER (PARTITION BY {', '.join(key_cols)}, place)"
    cue_exprs = (f"any(kind = '{cue}') {sentence_window} AS {cue}" for cue in CUE_KINDS)
    matches_with_cues = match_terms(sentences, "sentence", lexicon).selectExpr(
        "*", *cue_exprs
    )
    sentiment = """CASE WHEN any(positive) AND any(negative) THEN 'mixed'
                        WHEN any(positive) THEN 'positive'
                        WHEN any(negative) THEN 'negative'
                        ELSE 'neutral' END"""
    return (
        matches_with_cues.where("kind = 'brand'")
        .groupBy(*key_cols, F.expr("term AS brand"))
        .agg(
            *named_exprs(
                mention_count="sum(matches)",
                mention_context="min_by(sentence, place)",
                sentiment=sentiment,
                mention_type="if(any(sponsor), 'paid', 'organic')",
            )
        )
    )


def build_lexicon_answers(transcripts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build rows for the mentions table from `lexicon_mentions` and extractive summaries.

    This lets every mentions report run without a text model. `transcripts` has one row per file,
    with stage, file_path, file_name, transcript and transcribed_at.
    """
    key_cols = file_key_columns(transcripts)
    materialized_transcripts = materialize(transcripts)
    mention_struct = "struct(brand AS brand_name, sentiment, mention_type, mention_context, mention_count)"
    mentions = (
        lexicon_mentions(materialized_transcripts, lexicon)
        .groupBy(*key_cols)
        .agg(
            *named_exprs(
                found=f"sort_array(collect_list({mention_struct}))",
                paid="count_if(mention_type = 'paid')",
                organic="count_if(mention_type = 'organic')",
            )
        )
    )
    payload = """struct(
        coalesce(found, array()) AS brand_mentions,
        paid + organic AS total_brands_identified,
        summary AS transcript_summary,
        struct(content_category, key_themes, paid AS paid_mention_count,
               organic AS organic_mention_count) AS marketing_insights)"""
    return (
        summarize_transcripts(materialized_transcripts)
        .join(mentions.hint("merge"), key_cols, "left")
        .fillna(0, ["paid", "organic"])
        .withColumn(MENTIONS.document, F.expr(f"to_json({payload})"))
        .select(*MENTIONS.columns)
    )


def match_terms(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Return each row once per `term` and `kind` found in `text_col`, with its `matches` count.

    A term can only match if its first token occurs in the text. Using that token as the join key
    leaves few candidates to verify, regardless of lexicon size. Single-word terms need no
    verification.
    """
    terms = (
        normalize_name_columns(lexicon, "term")
        .distinct()
        .select(
            "term",
            "kind",
            F.get(tokens("term"), 0).alias("_token"),
            whole_term_pattern("term").alias("_pattern"),
            F.get(words("term"), 0).eqNullSafe(F.col("term")).alias("_is_word"),
        )
    )
    tokenized = df.withColumn("_lowered", lower_case(text_col)).withColumn(
        "_token", F.explode(F.array_distinct(tokens("_lowered")))
    )
    # Most terms occur only once, so skip the regex count for those.
    occurs_once = "locate(term, _lowered, instr(_lowered, term) + 1) = 0"
    match_count = f"if({occurs_once}, 1, regexp_count(_lowered, _pattern))"
    return (
        lookup_join(tokenized, terms, ["_token"], lookup_rows=lexicon.count())
        .where("_is_word OR contains(_lowered, term) AND _lowered RLIKE _pattern")
        .selectExpr(*df.columns, "term", "kind", f"{match_count} AS matches")
    )
