"""Pre-upload planning for videos: re-encoding, chunk boundaries and model eligibility.

The input `media_info` has file_path, file_size_bytes (after any re-encoding), audio_codec and
duration_s. This module works on metadata only and never reads or writes media files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import VIDEO
from brandreel.functions.measures import named_exprs
from brandreel.functions.paths import (
    build_chunk_name,
    get_chunk_number,
    get_file_name,
    get_source_path,
    get_file_stem,
    get_file_suffix,
)
from brandreel.limits import (
    CHUNK_FILL_PERCENT,
    MAX_COMPLETION_BYTES,
    MAX_TRANSCRIPTION_BYTES,
    MAX_TRANSCRIPTION_SECONDS,
    MIB,
    TARGET_CODEC,
    TRANSCRIBABLE_CODECS,
    TRANSCRIBABLE_CONTAINERS,
)
from brandreel.operators.answers import filter_by_stage

_HAS_DURATION = "duration_s > 0 AND duration_s < double('inf')"


def chunk_seconds(max_bytes: int) -> Column:
    """Return `chunk_s`, the duration of a full chunk, or null if size or duration is invalid."""
    return F.expr(
        f"""CASE WHEN file_size_bytes > 0 AND {_HAS_DURATION}
                 THEN {_target_chunk_bytes(max_bytes)}D * duration_s / file_size_bytes END AS chunk_s"""
    )


def chunk_count(max_bytes: int) -> Column:
    """Return the number of chunks a file needs, using exact ceiling division on its size."""
    target_bytes_x100 = CHUNK_FILL_PERCENT * max_bytes
    return F.expr(
        f"(100BD * file_size_bytes + {target_bytes_x100 - 1}) div {target_bytes_x100}"
    )


def plan_reencode(media_info: DataFrame, codec: str = TARGET_CODEC) -> DataFrame:
    """Add needs_reencode (true unless the audio is exactly `codec`) and, if true, encoded_name."""
    encoded_name = F.concat(
        get_file_stem("file_path"), F.lit(f"_{codec}"), get_file_suffix("file_path")
    )
    needs_reencode = ~F.equal_null("audio_codec", F.lit(codec))
    return media_info.withColumns(
        {
            "needs_reencode": needs_reencode,
            "encoded_name": F.when(needs_reencode, encoded_name),
        }
    )


def route_media(
    media_info: DataFrame,
    max_bytes: int = MAX_COMPLETION_BYTES,
    codec: str = TARGET_CODEC,
) -> DataFrame:
    """Add the `plan_reencode` columns, action ('split', 'copy' or 'skip') and chunk_s for splits.

    Files larger than `max_bytes` are split. Other files are copied only if they were re-encoded.
    """
    is_oversized = f"file_size_bytes > {max_bytes}"
    action = f"CASE WHEN {is_oversized} THEN 'split' WHEN needs_reencode THEN 'copy' ELSE 'skip' END"
    return plan_reencode(media_info, codec).withColumns(
        {
            "action": F.expr(action),
            "chunk_s": F.when(F.expr(is_oversized), chunk_seconds(max_bytes)),
        }
    )


def plan_chunks(
    media_info: DataFrame, max_bytes: int = MAX_COMPLETION_BYTES, *passthrough_cols: str
) -> DataFrame:
    """Return the name, time range and `passthrough_cols` for each chunk of the oversized files.

    A file's chunks cover its full duration with no gaps or overlaps.
    """
    oversized_files = media_info.where(
        f"file_size_bytes > {max_bytes} AND {_HAS_DURATION}"
    )
    chunks = (
        oversized_files.withColumns(
            {"chunk_s": chunk_seconds(max_bytes), "chunks": chunk_count(max_bytes)}
        )
        .selectExpr("*", "explode(sequence(0, int(chunks) - 1)) AS chunk_index")
        .withColumn("chunk_name", build_chunk_name("file_path", "chunk_index"))
    )
    return chunks.selectExpr(
        "file_path",
        "chunk_index",
        "chunk_name",
        "chunk_index * chunk_s AS start_s",
        "if(chunk_index + 1 < chunks, (chunk_index + 1) * chunk_s, duration_s) AS end_s",
        *passthrough_cols,
    )


def chunk_manifest(
    media_info: DataFrame, max_bytes: int = MAX_COMPLETION_BYTES
) -> DataFrame:
    """Return the sorted output names, chunk count and maximum chunk size per file with output."""
    routed = route_media(media_info, max_bytes).where(
        "action = 'copy' OR chunk_s IS NOT NULL"
    )
    indexes = F.sequence(F.lit(0), chunk_count(max_bytes) - 1)
    chunk_names = F.sort_array(
        F.transform(indexes, lambda index: build_chunk_name("file_path", index))
    )
    output_names = F.when(
        F.expr("action = 'copy'"), F.array(get_file_name("file_path"))
    ).otherwise(chunk_names)
    return routed.withColumn("chunks", output_names).selectExpr(
        "file_path",
        "chunks",
        "bigint(size(chunks)) AS n_chunks",
        f"if(action = 'copy', file_size_bytes, {_target_chunk_bytes(max_bytes)}D) / {MIB} AS max_chunk_mb",
    )


def chunk_totals(manifest: DataFrame) -> DataFrame:
    """Return a single row with the total number of `files` and `chunks` in the manifest."""
    return manifest.agg(
        *named_exprs(files="count(*)", chunks="coalesce(sum(n_chunks), 0)")
    )


def find_missing_chunks(
    media_info: DataFrame, catalog: DataFrame, max_bytes: int = MAX_COMPLETION_BYTES
) -> DataFrame:
    """Return planned chunks missing from the catalog, for videos with any cataloged chunk."""
    cataloged_chunks = (
        filter_by_stage(catalog, VIDEO)
        .where("contains(file_path, '_chunk_')")
        .select(get_source_path("file_path"), get_chunk_number("file_path"))
        .toDF("source_path", "chunk_index")
        .where("chunk_index IS NOT NULL")
        .distinct()
    )
    planned_chunks = (
        media_info.where(f"file_size_bytes > {max_bytes}")
        .select("file_path", chunk_count(max_bytes))
        .toDF("source_path", "expected_chunks")
        .join(
            cataloged_chunks.select("source_path").distinct(),
            "source_path",
            "left_semi",
        )
        .selectExpr(
            "*", "explode(sequence(0, int(expected_chunks) - 1)) AS chunk_index"
        )
    )
    return planned_chunks.join(
        cataloged_chunks, ["source_path", "chunk_index"], "left_anti"
    )


def check_model_eligibility(media_info: DataFrame) -> DataFrame:
    """Check each video against the media and speech model limits and list any rejection reasons."""
    checks = {
        "too_large_to_complete": f"file_size_bytes <= {MAX_COMPLETION_BYTES}",
        "too_large_to_transcribe": f"file_size_bytes <= {MAX_TRANSCRIPTION_BYTES}",
        "container": rf"file_path RLIKE r'(?i)\.({'|'.join(TRANSCRIBABLE_CONTAINERS)})\z'",
        "codec": rf"audio_codec RLIKE r'(?i)^({'|'.join(TRANSCRIBABLE_CODECS)})\z'",
        "duration": f"duration_s > 0 AND duration_s <= {MAX_TRANSCRIPTION_SECONDS}",
    }
    completion_check, *transcription_checks = checks.values()
    reasons = ", ".join(
        f"if({condition}, array(), array('{reason}'))"
        for reason, condition in checks.items()
    )
    return media_info.selectExpr(
        "file_path",
        f"{completion_check} AS can_complete",
        f"({' AND '.join(transcription_checks)}) IS TRUE AS can_transcribe",
        f"concat({reasons}) AS reasons",
    )


def _target_chunk_bytes(max_bytes: int) -> float:
    if max_bytes < 1:
        raise ValueError("The size limit must be at least one byte.")
    return CHUNK_FILL_PERCENT * max_bytes / 100
