"""Queries over audio and video transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import MENTIONS, TRANSCRIPTION
from brandreel.operators import lexicon, summaries, transcripts
from brandreel.sources.library import open_library, read_results


def successful_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each stored transcription that completed without an error."""
    transcripts_df = transcripts.get_successful_transcripts(
        *read_results(spark, data_dir, TRANSCRIPTION)
    )
    return transcripts_df.selectExpr(
        "stage", "file_path", "file_name", "transcript", "transcribed_at"
    )


def transcript_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text model prompt for each successful transcript with no mentions result yet."""
    return transcripts.build_transcript_prompts(
        *read_results(spark, data_dir, TRANSCRIPTION, MENTIONS)
    )


def lexicon_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract brand mentions using lexicon matching instead of a model."""
    library = open_library(spark, data_dir)
    transcripts_df = transcripts.get_latest_transcripts(library.results(TRANSCRIPTION))
    return lexicon.lexicon_mentions(transcripts_df, library.read("lexicon_terms"))


def lexicon_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete mentions response for each transcribed file without a text model."""
    library = open_library(spark, data_dir)
    transcripts_df = transcripts.get_best_transcripts(library.results(TRANSCRIPTION))
    return lexicon.build_lexicon_answers(transcripts_df, library.read("lexicon_terms"))


def ungrounded_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions reported by the text model that the transcript does not support."""
    return transcripts.ungrounded_mentions(
        *read_results(spark, data_dir, MENTIONS, TRANSCRIPTION)
    )


def summarize_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short summary, content category and key themes for each successful transcript."""
    transcripts_df = successful_transcripts(spark, data_dir).drop("file_name")
    return summaries.summarize_transcripts(transcripts_df)
