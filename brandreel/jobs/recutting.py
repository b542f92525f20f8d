"""Split staged files that exceed the model's size limit into chunks that can be analyzed."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.functions.paths import CHUNK_FOLDER, get_parent_folder, get_file_stem
from brandreel.jobs.catalog import catalog_missing_files
from brandreel.jobs.cutting import (
    MEDIA_BYTES_PER_TASK,
    split_by_size,
    write_within_size_limit,
)
from brandreel.jobs.ledger import OutputLedger
from brandreel.limits import MAX_COMPLETION_BYTES
from brandreel.media.ffmpeg import FfmpegTool
from brandreel.media.tool import MediaTool
from brandreel.operators.media import measure_media
from brandreel.operators.partitioning import task_count
from brandreel.runtime import materialize, materialize_with_metrics
from brandreel.sources.folders import list_media
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse

BATCH_BYTES = 4096 * MEDIA_BYTES_PER_TASK

_CHUNKS_SCHEMA = (
    "file_path string, version string, chunk_index int, start_frame bigint, frames bigint, "
    "size bigint, output_path string"
)
# Keeps the full chunk file name within 255 bytes, even with multibyte characters.
_MAX_STEM_LENGTH = 50


def split_oversized_files(
    warehouse: Warehouse,
    stage: str,
    tool: MediaTool = FfmpegTool(),
    max_bytes: int = MAX_COMPLETION_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Split each file in `stage` larger than `max_bytes` into chunks that fit, and catalog them.

    Chunks are written to `chunks/` next to the source file, which is left unchanged. Their names
    include a `version` hashed from the source's path, size and modification time and the size
    limit, so they never overwrite another file, and a replaced file gets new chunks that are
    analyzed again. Files are processed in batches of about `batch_bytes` and checkpointed in a
    table, so a rerun only splits unfinished files.

    Returns file_path, chunk_index, start_frame, frames, size, output_path and error for the chunks
    of all oversized files, including those from earlier runs. A file that cannot be split has a
    single error row and is retried on the next run. A file with no frames has no row.
    """
    spark = warehouse.spark
    root = warehouse.stage_roots[stage]
    chunks_table = Table(spark, f"{warehouse.root}/{stage}_pieces", _CHUNKS_SCHEMA)
    join_keys = ["file_path", "version"]
    hash_input = (
        f"concat_ws('/', relative_path, size, unix_seconds(last_modified), {max_bytes})"
    )
    oversized = (
        list_media(spark, root)
        .where(f"size > {max_bytes}")
        .selectExpr(
            "relative_path AS file_path",
            "size",
            f"left(sha2({hash_input}, 256), 12) AS version",
        )
    )
    pending, metrics = materialize_with_metrics(
        oversized.join(chunks_table.read(), join_keys, "left_anti"),
        size="coalesce(sum(size), 0)",
    )
    num_batches = math.ceil(metrics["size"] / batch_bytes)
    failures = []
    for batch_id in range(num_batches):
        files = pending.where(f"pmod(xxhash64(file_path), {num_batches}) = {batch_id}")
        outputs = _split_files(
            files, metrics["size"] // num_batches, root, tool, max_bytes
        )
        failed = (
            outputs.where("error IS NOT NULL").groupBy("file_path").agg(F.min("error"))
        )
        failures.append(failed.toDF("file_path", "error"))
        chunks = outputs.where("output_path IS NOT NULL").join(
            failed, "file_path", "left_anti"
        )
        listing_columns = (
            "output_path AS relative_path",
            "size",
            "modified AS last_modified",
        )
        catalog_missing_files(warehouse, stage, chunks.selectExpr(*listing_columns))
        # Repartition so one task writes all of a file's chunk rows, checkpointing it atomically.
        completed = chunks.withColumnRenamed("first_frame", "start_frame")
        chunks_table.append(completed.repartition("file_path"))
    chunks = chunks_table.read().join(oversized, join_keys, "left_semi").drop("version")
    return reduce(
        lambda acc, failed: acc.unionByName(failed, allowMissingColumns=True),
        failures,
        chunks.selectExpr("*", "string(NULL) AS error"),
    )


def _split_files(
    files: DataFrame, total_bytes: int, root: str, tool: MediaTool, max_bytes: int
) -> DataFrame:
    spark = files.sparkSession
    partitioned = files.repartition(
        task_count(spark, total_bytes, MEDIA_BYTES_PER_TASK), "file_path"
    )
    probed = materialize(measure_media(partitioned, tool, root)).withColumns(
        {"source_root": F.lit(root), "action": F.lit("split"), "first_frame": F.lit(0)}
    )
    plan = split_by_size(probed, max_bytes, "version")
    ledger = OutputLedger(spark, root)
    return write_within_size_limit(
        plan, total_bytes, tool, ledger, max_bytes, _build_chunk_path(tool.chunk_suffix)
    )


def _build_chunk_path(suffix: str) -> Column:
    stem = F.left(get_file_stem("file_path"), F.lit(_MAX_STEM_LENGTH))
    parts = (
        get_parent_folder("file_path"),
        stem,
        "version",
        "chunk_index",
        F.lit(suffix),
    )
    return F.format_string(f"%s{CHUNK_FOLDER}/%s-%s_chunk_%03d%s", *parts)
