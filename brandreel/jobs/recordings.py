"""Transcribe raw recordings: convert, split, upload, catalog, transcribe and merge the chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import AUDIO, TRANSCRIPTION
from brandreel.functions.measures import named_exprs
from brandreel.jobs.enrichment import FileBatch, analyze_files
from brandreel.limits import MAX_TRANSCRIPTION_SECONDS
from brandreel.media.tool import MediaTool
from brandreel.media.wav import SpeechWavTool
from brandreel.models import Model
from brandreel.operators.answers import select_latest_answers
from brandreel.operators.catalog import build_catalog_rows
from brandreel.operators.media import apply_media_plan, measure_media
from brandreel.operators.partitioning import task_count
from brandreel.runtime import materialize, materialize_counted
from brandreel.sources.filesystem import Location
from brandreel.sources.folders import list_media
from brandreel.sources.warehouse import Warehouse

CHUNKS_PER_TASK = 500


def transcribe_recordings(
    warehouse: Warehouse,
    folder: str,
    model: Model,
    max_seconds: float = MAX_TRANSCRIPTION_SECONDS,
    tool: MediaTool = SpeechWavTool(),
    pattern: str = "*.wav",
) -> DataFrame:
    """Transcribe the recordings under `folder` in chunks of at most `max_seconds`.

    `tool` writes the chunks to the warehouse's audio stage, which must be outside `folder`. They
    are cataloged and transcribed like any other upload, so a rerun only processes what is missing.

    Returns file_path, failed, frames, pieces, transcript and error per recording. The transcript is
    the chunk texts concatenated in playback order. If a recording is unreadable or any of its
    chunks failed, error is set and frames, pieces and transcript are null.
    """
    root = Location(warehouse.spark, folder).qualified()
    if f"{warehouse.stage_roots[AUDIO]}/".startswith(f"{root}/"):
        raise ValueError(
            "The audio stage must lie outside the folder of the recordings."
        )
    listing = list_media(warehouse.spark, root, pattern).toDF(
        "file_path", "size", "last_modified"
    )
    recordings = materialize(measure_media(listing, tool, root))
    chunks = _plan_chunks(recordings, max_seconds, tool.chunk_suffix)

    failed_chunks = _upload_chunks(warehouse, chunks, tool, root)
    cataloged = (
        warehouse.catalog(AUDIO)
        .read()
        .join(_select_chunk_paths(chunks), "file_path", "left_semi")
    )
    batch = FileBatch.of(cataloged)
    analyze_files(warehouse, TRANSCRIPTION, model, AUDIO, batch)

    results = batch.narrow(warehouse.results(TRANSCRIPTION, AUDIO).read())
    columns = ("file_path AS output_path", "payload.text", "error")
    texts = select_latest_answers(results, TRANSCRIPTION, *columns).unionByName(
        failed_chunks, True
    )
    return _merge_chunk_transcripts(recordings, chunks.join(texts, "output_path"))


def _plan_chunks(recordings: DataFrame, max_seconds: float, suffix: str) -> DataFrame:
    """Return one row per chunk, uniquely named by recording version and frame range."""
    step = f"greatest(1, floor({max_seconds}BD * frames_per_second))"
    name = "concat_ws('-', size, unix_seconds(last_modified), first_frame, end_frame)"
    return (
        recordings.where("frames > 0")
        .selectExpr(
            "*", f"explode(sequence(0, frames - 1, bigint({step}))) AS first_frame"
        )
        .selectExpr("*", f"least(first_frame + bigint({step}), frames) AS end_frame")
        .selectExpr(
            *("file_path", "first_frame", "end_frame"),
            f"concat(file_path, '/', {name}, '{suffix}') AS output_path",
        )
    )


def _select_chunk_paths(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr("output_path AS file_path")


def _upload_chunks(
    warehouse: Warehouse, chunks: DataFrame, tool: MediaTool, root: str
) -> DataFrame:
    """Write and catalog the chunks missing from the catalog, and return those that failed."""
    catalog = warehouse.catalog(AUDIO)
    stage_root = warehouse.stage_roots[AUDIO]
    cataloged = catalog.read().selectExpr("file_path AS output_path")
    missing, count = materialize_counted(
        chunks.join(cataloged, "output_path", "left_anti")
    )
    partitioned = missing.repartition(
        task_count(warehouse.spark, count, CHUNKS_PER_TASK), "output_path"
    )
    plan = partitioned.selectExpr("*", "'split' AS action", "string(NULL) AS error")
    outputs = materialize(
        apply_media_plan(plan.withColumn("source_root", F.lit(root)), tool, stage_root)
    )
    if count:
        uploads = outputs.where("error IS NULL").selectExpr(
            "output_path AS relative_path", "size", "modified AS last_modified"
        )
        catalog.append(build_catalog_rows(uploads, AUDIO, stage_root))
    return outputs.where("error IS NOT NULL").select("output_path", "error")


def _merge_chunk_transcripts(recordings: DataFrame, chunks: DataFrame) -> DataFrame:
    sorted_texts = "sort_array(collect_list(struct(first_frame, text))).text"
    merged = chunks.groupBy("file_path").agg(
        *named_exprs(
            pieces="count(*)",
            text=f"array_join({sorted_texts}, ' ')",
            piece_error="min(error)",
        )
    )
    return recordings.join(merged, "file_path", "left").selectExpr(
        "file_path",
        "coalesce(error, piece_error) IS NOT NULL AS failed",
        "if(failed, NULL, frames) AS frames",
        "if(failed, NULL, coalesce(pieces, 0)) AS pieces",
        "if(failed, NULL, coalesce(text, '')) AS transcript",
        "coalesce(error, piece_error) AS error",
    )
