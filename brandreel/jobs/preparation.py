"""Prepare media for upload by transcoding and chunking it to the models' codec and size limit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.functions.paths import (
    CHUNK_FOLDER,
    build_chunk_name,
    get_parent_folder,
    get_file_name,
)
from brandreel.jobs.cutting import (
    MEDIA_BYTES_PER_TASK,
    TASK_SPEC_COLUMNS,
    split_by_size,
    write_within_size_limit,
)
from brandreel.jobs.ledger import OutputLedger
from brandreel.limits import MAX_COMPLETION_BYTES, MIB
from brandreel.media.ffmpeg import FRAMES_PER_SECOND, FfmpegTool
from brandreel.media.tool import MediaTool
from brandreel.operators.chunking import chunk_totals, plan_chunks, route_media
from brandreel.operators.media import reencode_media
from brandreel.operators.partitioning import task_count
from brandreel.runtime import materialize, materialize_with_metrics
from brandreel.sources.filesystem import ManagedDirectory
from brandreel.sources.folders import list_source


@dataclass(frozen=True)
class PreparationResult:
    """The result of a run. `outputs` has file_path, action, output_path, frames, size and error.

    A file with no output has a single row with a null output_path.
    """

    outputs: DataFrame

    def manifest(self) -> DataFrame:
        """Summarize each input with outputs: sorted paths and sizes, chunk count and max size."""
        written_df = self.outputs.where("size IS NOT NULL AND error IS NULL")
        return written_df.groupBy("file_path").agg(
            *named_exprs(
                chunks="sort_array(collect_list(struct(output_path, size)))",
                n_chunks="count(*)",
                max_chunk_mb=f"max(size) / {MIB}",
            )
        )

    def totals(self) -> DataFrame:
        """Return one row with the number of files that have outputs and the total output count."""
        return chunk_totals(self.manifest())


def chunk_media(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pattern: str = "*.mp4",
    limit: int = MAX_COMPLETION_BYTES,
    tool: MediaTool = FfmpegTool(),
    recursive: bool = False,
) -> PreparationResult:
    """Probe, re-encode and chunk the file `source`, or the files in that folder matching `pattern`.

    A file larger than `limit` bytes after re-encoding is split. A smaller one is copied if it was
    re-encoded and skipped otherwise, and an unreadable one gets the 'error' action. Outputs go to
    `chunks/` inside each file's folder, or to the same relative folder under `output`. Each chunk
    is a separate row, so one very large file is spread across many tasks. A chunk that exceeds the
    limit, for example at a bit rate spike, is split again.

    Inputs are never modified. If an output would overwrite a file this job did not write, or
    another input's output, its input gets 'error' and nothing is written for it. A rerun overwrites
    the job's own outputs and excludes only those from its inputs. Stale outputs are not deleted, so
    use a new `output` when the limit changes.
    """
    root, listing = list_source(spark, source, pattern, recursive)
    ledger = OutputLedger(spark, root if output is None else output)
    inputs_df = ledger.without_outputs(
        listing.selectExpr("relative_path AS file_path", "size"), root
    )
    files_df, metrics = materialize_with_metrics(
        inputs_df, size="coalesce(sum(size), 0)"
    )
    num_tasks = task_count(spark, metrics["size"], MEDIA_BYTES_PER_TASK)

    with ManagedDirectory(spark, ledger.root) as encoded_root:
        repartitioned_df = files_df.repartition(num_tasks, "file_path")
        probed_df = materialize(
            reencode_media(repartitioned_df, tool, root, encoded_root)
        )
        task_specs = _plan_outputs(probed_df, limit, tool)
        in_place = ledger.root == root
        return _write_outputs(
            task_specs, metrics["size"], tool, ledger, limit, in_place
        )


def plan_transcode_tasks(
    probed_df: DataFrame, limit: int = MAX_COMPLETION_BYTES
) -> DataFrame:
    """Return one row per output file to produce from already probed videos.

    The columns are file_path, action, needs_reencode, output_path, a chunk's start_s and end_s, and
    error. An oversized video without a valid duration cannot be split and gets one 'error' row.
    """
    routed_df = route_media(probed_df, limit)
    copies_df = routed_df.where("action = 'copy'").withColumn(
        "chunk_name", get_file_name("file_path")
    )
    unsplittable_df = routed_df.where(
        "action = 'split' AND chunk_s IS NULL"
    ).withColumns({"action": F.lit("error"), "error": F.lit("The duration is unknown")})
    chunks_df = plan_chunks(routed_df, limit, "action", "needs_reencode")
    return (
        chunks_df.unionByName(copies_df, allowMissingColumns=True)
        .unionByName(unsplittable_df, allowMissingColumns=True)
        .withColumn("output_path", _build_output_path("chunk_name", in_place=True))
        .select(
            "file_path",
            "action",
            "needs_reencode",
            "output_path",
            "start_s",
            "end_s",
            "error",
        )
    )


def transcode_videos(
    probed_df: DataFrame,
    root: str,
    limit: int = MAX_COMPLETION_BYTES,
    tool: FfmpegTool = FfmpegTool(),
) -> PreparationResult:
    """Execute the tasks from `plan_transcode_tasks` for the videos under `root`.

    Sizes are already known, so each chunk is cut and transcoded in one step, with no intermediate
    file.
    """
    task_specs, metrics = materialize_with_metrics(
        plan_transcode_tasks(probed_df, limit), total="count(*)"
    )
    plan_df = task_specs.withColumn("source_root", F.lit(root)).selectExpr(
        "*",
        f"bigint(rint(start_s * {FRAMES_PER_SECOND})) AS first_frame",
        f"bigint(rint(end_s * {FRAMES_PER_SECOND})) AS end_frame",
    )
    ledger = OutputLedger(probed_df.sparkSession, root)
    estimated_bytes = metrics["total"] * limit
    return _write_outputs(
        plan_df.select(*TASK_SPEC_COLUMNS),
        estimated_bytes,
        tool,
        ledger,
        limit,
        in_place=True,
    )


def _write_outputs(
    task_specs: DataFrame,
    total_bytes: int,
    tool: MediaTool,
    ledger: OutputLedger,
    limit: int,
    in_place: bool,
) -> PreparationResult:
    chunk_name = build_chunk_name("file_path", "chunk_index", tool.chunk_suffix)
    name = F.when(F.expr("action = 'copy'"), get_file_name("file_path")).otherwise(
        chunk_name
    )
    outputs_df = write_within_size_limit(
        task_specs, total_bytes, tool, ledger, limit, _build_output_path(name, in_place)
    )
    return PreparationResult(
        outputs_df.select(
            "file_path", "action", "output_path", "frames", "size", "error"
        )
    )


def _plan_outputs(probed_df: DataFrame, limit: int, tool: MediaTool) -> DataFrame:
    """Return one task spec per output, or a single one for a file with no output."""
    routed_df = route_media(probed_df, limit, tool.codec).selectExpr(
        *("file_path", "source_root", "frames", "file_size_bytes AS size", "error"),
        *("if(error IS NULL, action, 'error') AS action", "0L AS first_frame"),
    )
    return split_by_size(routed_df, limit)


def _build_output_path(name: Column | str, in_place: bool) -> Column:
    return F.concat(
        get_parent_folder("file_path"),
        F.lit(f"{CHUNK_FOLDER}/" if in_place else ""),
        name,
    )
