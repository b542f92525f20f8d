"""Split media into chunks that are guaranteed to fit a size limit, even with a variable bit rate.

Chunks are written as drafts to a hidden staging folder and measured there. An oversized chunk is
split again from the original file, based on its measured size. A file's chunks are numbered and
published only once they all fit, so a listing never includes an oversized or partial chunk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.functions.paths import get_file_suffix
from brandreel.jobs.ledger import OutputLedger
from brandreel.limits import CHUNK_FILL_PERCENT, MIB
from brandreel.media.tool import MediaTool
from brandreel.operators.media import apply_media_plan, publish_drafts
from brandreel.operators.partitioning import task_count
from brandreel.runtime import materialize, materialize_with_metrics
from brandreel.sources.filesystem import ManagedDirectory

MEDIA_BYTES_PER_TASK = 1024 * MIB

TASK_SPEC_COLUMNS = (
    "file_path",
    "source_root",
    "action",
    "first_frame",
    "end_frame",
    "error",
)


def split_by_size(rows: DataFrame, limit: int, *extra_columns: str) -> DataFrame:
    """Explode each 'split' row into one task spec per chunk; other rows yield a single task spec.

    A row covers `frames` frames starting at first_frame and totaling `size` bytes. Each chunk gets
    enough frames to nearly fill `limit` at that rate, and at least one. `extra_columns` are kept.
    """
    step_expr = (
        f"greatest(1, ({CHUNK_FILL_PERCENT * limit}BD * frames) div (100BD * size))"
    )
    with_step_df = rows.selectExpr(
        "*", f"if(action = 'split' AND frames > 0, {step_expr}, NULL) AS step"
    )
    exploded_df = with_step_df.selectExpr(
        "*", "explode_outer(sequence(0, frames - 1, step)) AS skipped"
    )
    start_expr = "coalesce(first_frame, 0) + skipped"
    bounds = {
        "first_frame": start_expr,
        "end_frame": f"{start_expr} + least(step, frames - skipped)",
    }
    chunks_df = exploded_df.withColumns(
        {name: F.expr(expr) for name, expr in bounds.items()}
    )
    return chunks_df.select(*TASK_SPEC_COLUMNS, *extra_columns)


def write_within_size_limit(
    task_specs: DataFrame,
    size: int,
    tool: MediaTool,
    ledger: OutputLedger,
    limit: int,
    name: Column,
) -> DataFrame:
    """Execute `task_specs` on about `size` bytes of media, keeping every output within `limit`.

    Specs with the 'copy' action or a frame range are written; the rest are passed through. `name`
    builds an output's path relative to the ledger root from file_path, action, chunk_index and any
    columns of `task_specs` that are not in `TASK_SPEC_COLUMNS`.

    Returns file_path, action, output_path, chunk_index, first_frame, frames, size, modified and
    error. A file that cannot be written completely produces no output and a single 'error' row.
    """
    spark = task_specs.sparkSession
    num_tasks = task_count(spark, size, MEDIA_BYTES_PER_TASK)
    with ManagedDirectory(spark, ledger.root) as folder:
        drafts_df = _write_drafts_within_limit(
            task_specs, num_tasks, tool, folder, limit
        )
        indexed_df = _assign_chunk_indexes(
            drafts_df.repartition(num_tasks, "file_path"),
            _get_extra_columns(task_specs),
        )
        with_paths_df = indexed_df.withColumn(
            "output_path", F.when(F.isnotnull("draft"), name)
        )
        claimed_df = ledger.claim(with_paths_df).repartition(
            num_tasks, "file_path", "chunk_index"
        )
        return materialize(
            publish_drafts(claimed_df, folder, ledger.root).drop("draft", "digest")
        )


def _write_drafts_within_limit(
    task_specs: DataFrame, num_tasks: int, tool: MediaTool, folder: str, limit: int
) -> DataFrame:
    """Write draft chunks, re-splitting oversized ones until they fit or hold a single frame.

    Every iteration shortens the oversized chunks, so the loop always terminates.
    """
    is_copy = F.col("action") == "copy"
    suffix = F.when(is_copy, get_file_suffix("file_path")).otherwise(tool.chunk_suffix)
    draft_name = F.concat(F.sha2(F.to_json(F.struct(*TASK_SPEC_COLUMNS)), 256), suffix)
    frame_count_expr = "coalesce(end_frame - first_frame, frames)"
    completed_dfs = []
    needs_resplit = f"(size > {limit} AND {frame_count_expr} > 1) IS TRUE"
    while True:
        plan_df = task_specs.withColumn(
            "output_path", F.when(is_copy | F.isnotnull("first_frame"), draft_name)
        )
        repartitioned_df = plan_df.repartition(num_tasks, "file_path", "first_frame")
        written_df, metrics = materialize_with_metrics(
            apply_media_plan(repartitioned_df, tool, folder),
            left=f"sum(if({needs_resplit}, size, 0))",
        )
        completed_dfs.append(written_df.where(f"NOT ({needs_resplit})"))
        if not metrics["left"]:
            return reduce(DataFrame.union, completed_dfs).withColumn(
                "error", _build_output_error(limit)
            )
        resplit_columns = {"action": F.lit("split"), "frames": F.expr(frame_count_expr)}
        oversized_df = written_df.where(needs_resplit).withColumns(resplit_columns)
        task_specs = split_by_size(oversized_df, limit, *_get_extra_columns(task_specs))
        num_tasks = task_count(
            task_specs.sparkSession, metrics["left"], MEDIA_BYTES_PER_TASK
        )


def _get_extra_columns(task_specs: DataFrame) -> list[str]:
    return [name for name in task_specs.columns if name not in TASK_SPEC_COLUMNS]


def _build_output_error(limit: int) -> Column:
    message_expr = (
        f"'A single frame takes ' || size || ' bytes, over the limit of {limit}'"
    )
    return F.expr(f"if(size > {limit}, {message_expr}, error)")


def _assign_chunk_indexes(drafts: DataFrame, extra_columns: list[str]) -> DataFrame:
    """Add a chunk_index to each draft, collapsing a failed file to one row with its first error."""
    window_prefix = "OVER (PARTITION BY file_path ORDER BY first_frame"
    numbered_df = drafts.selectExpr(
        "*",
        f"row_number() {window_prefix}) - 1 AS place",
        f"first(error, true) {window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        " AS problem",
    )
    output_exprs = {
        "draft": "output_path",
        "chunk_index": "if(output_path IS NULL, NULL, place)",
    }
    output_exprs |= {name: name for name in ("first_frame", "frames", "size", "digest")}
    return numbered_df.where("problem IS NULL OR place = 0").selectExpr(
        *(
            "file_path",
            "if(problem IS NULL, action, 'error') AS action",
            "problem AS error",
        ),
        *(
            f"if(problem IS NULL, {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
        *extra_columns,
    )
