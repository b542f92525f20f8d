"""Prepare transcripts as text model input, and audit the model's responses against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import MENTIONS, TRANSCRIPTION
from brandreel.functions.measures import named_exprs
from brandreel.functions.text import lower_case
from brandreel.operators.answers import (
    file_key_columns,
    deduplicate_by_file,
    select_answers,
    select_latest_answers,
)
from brandreel.operators.skew import lookup_join
from brandreel.runtime import materialize_counted

PROMPT_OPENING, PROMPT_CLOSING = MENTIONS.prompt.split("{transcript}")


def mention_prompt(transcript: Column | str) -> Column:
    """Insert the full transcript into the prompt template. A null transcript yields null."""
    return F.concat(F.lit(PROMPT_OPENING), transcript, F.lit(PROMPT_CLOSING))


def get_successful_transcripts(transcriptions: DataFrame) -> DataFrame:
    """Return rows with a null error, adding `transcript`. An empty error counts as a failure."""
    columns = (
        *transcriptions.columns,
        "payload.text AS transcript",
        "error IS NULL AS succeeded",
    )
    parsed = select_answers(transcriptions, TRANSCRIPTION, *columns)
    return parsed.where("succeeded").drop("succeeded")


def get_latest_transcripts(transcriptions: DataFrame) -> DataFrame:
    """Return the file key and `transcript` of each file's latest row, unless that row failed."""
    columns = (*file_key_columns(transcriptions), "payload.text AS transcript", "error")
    latest = select_latest_answers(transcriptions, TRANSCRIPTION, *columns)
    return latest.where("error IS NULL").drop("error")


def get_best_transcripts(transcriptions: DataFrame) -> DataFrame:
    """Return each file's latest successful row, without the raw document column."""
    successful = get_successful_transcripts(transcriptions).drop(TRANSCRIPTION.document)
    return deduplicate_by_file(successful, "max", "transcribed_at", "transcript")


def get_pending_transcripts(
    transcriptions: DataFrame,
    mentions: DataFrame,
    precomputed_keys: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Return successful transcripts whose file has no mentions row, not even a failed one.

    Pending files are identified by an anti join on the keys alone, so already analyzed transcripts
    are never parsed, and are only shuffled if the backlog is very large. Pass `precomputed_keys` as
    (keys, row count) to skip the anti join.
    """
    keys = file_key_columns(transcriptions)
    transcribed, analyzed = (
        df.select(*keys).distinct() for df in (transcriptions, mentions)
    )
    pending_keys, key_count = precomputed_keys or materialize_counted(
        transcribed.join(analyzed, keys, "left_anti")
    )
    return get_successful_transcripts(
        lookup_join(
            transcriptions, pending_keys, keys, "left_semi", lookup_rows=key_count
        )
    )


def build_transcript_prompts(
    transcriptions: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Build the text model prompt for each row of `get_pending_transcripts`."""
    pending = get_pending_transcripts(transcriptions, mentions)
    prompt_inputs = pending.selectExpr(
        "stage", "file_path", "transcribed_at", "transcript"
    )
    return prompt_inputs.withColumn("prompt", mention_prompt("transcript"))


def ungrounded_mentions(mentions: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Return mentions whose brand or quoted context appears in none of the file's transcripts."""
    keys = ["stage", "file_path"]
    reported_mentions = select_latest_answers(
        mentions,
        MENTIONS,
        *keys,
        "payload.brand_mentions.brand_name AS brands",
        "payload.brand_mentions.mention_context AS contexts",
    ).withColumns(
        {
            name: F.transform(name, lambda value: lower_case(F.trim(value)))
            for name in ("brands", "contexts")
        }
    )
    texts = (
        select_answers(transcriptions, TRANSCRIPTION, *keys, "payload.text")
        .where("text IS NOT NULL")
        .withColumn("text", lower_case("text"))
    )
    match_flags = named_exprs(
        brand_found="any(contains(text, nullif(brand, ''))) IS TRUE",
        context_found="any(contains(text, nullif(contexts[position], ''))) IS TRUE",
    )
    return (
        lookup_join(texts, reported_mentions, keys, counted_in=transcriptions)
        .selectExpr("*", "posexplode(brands) AS (position, brand)")
        .groupBy(*keys, "position", "brand")
        .agg(*match_flags)
        .where("NOT (brand_found AND context_found)")
    )
