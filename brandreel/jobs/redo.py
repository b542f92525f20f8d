"""Rerun inference for files whose stored results are failed or stale.

New results are appended to a staging table and then atomically swapped in for the old rows. If a
job is interrupted between the two steps, the old rows stay active and the rerun reuses the staged
results instead of paying for the model calls again. The same applies when some calls keep failing
with transient errors, which raises `ModelUnavailable`.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from brandreel.analyses import (
    FILE_ANALYSES,
    MENTIONS,
    STAGES,
    TRANSCRIPTION,
    VIDEO,
    Analysis,
)
from brandreel.functions.measures import named_exprs
from brandreel.jobs.calling import ModelUnavailable, RunReport
from brandreel.jobs.enrichment import run_file_inference, run_transcript_inference
from brandreel.jobs.rewriting import replace_file_rows
from brandreel.models import Model, Models
from brandreel.operators.answers import (
    union_results,
    filter_by_stage,
    parse_answers,
    select_answers,
)
from brandreel.operators.catalog import (
    build_catalog_rows,
    first_uploads,
    with_file_handles,
)
from brandreel.operators.skew import lookup_join
from brandreel.operators.transcripts import get_successful_transcripts
from brandreel.runtime import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    run_concurrently,
)
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse

# A staged result is only valid for the file version it was computed from.
_FILE_VERSION_FIELDS = {
    "file_path": "string",
    "file_size_bytes": "bigint",
    "ingested_at": "timestamp",
}


def retry_failed(
    warehouse: Warehouse,
    analysis: Analysis,
    model: Model,
    listing: DataFrame,
    stage: str = VIDEO,
) -> DataFrame:
    """Retry inference for the files in the stage's `listing` that have only failed results.

    The new row replaces a file's old rows even if the retry fails. Returns file_path and
    replaced_rows for each retried file, and whether the newly stored row has `failed`.
    """
    table = warehouse.results(analysis, stage)
    failed_files = (
        select_answers(table.read(), analysis, "file_path", "error")
        .groupBy("file_path")
        .agg(*named_exprs(replaced_rows="count(*)", errors="count(error)"))
        .where("errors = replaced_rows")
    )
    catalog_rows = _listing_to_catalog_rows(warehouse, stage, listing)
    files, count = materialize_counted(catalog_rows.join(failed_files, "file_path"))
    new_results = (
        _stage_results(table, analysis, stage, model, files, count) if count else None
    )
    outcomes = _summarize_outcomes(
        replace_file_rows(table, files, count, new_results), analysis, files, count
    )
    return outcomes.selectExpr(
        "file_path", "replaced_rows", "outcome = 'failed' AS failed"
    )


def reanalyze_replaced(
    warehouse: Warehouse, listing: DataFrame, models: Models
) -> DataFrame:
    """Rerun each analysis whose results for a file all predate the file's current version.

    `listing` covers the files of both stages. When a file is transcribed again, its mentions are
    recomputed, or deleted if the transcription failed. Returns stage, file_path, analysis,
    replaced_rows and `outcome`, the status now stored: 'answered', 'failed' or 'absent'.
    """
    listing = materialize(
        listing.select("stage", "relative_path", "size", "last_modified")
    )

    def rerun_analysis(
        analysis: Analysis, stage: str, files: DataFrame, count: int
    ) -> DataFrame:
        table = warehouse.results(analysis, stage)
        model = models.for_analysis(analysis)
        new_results, reports = None, []
        if count:
            new_results = _stage_results(table, analysis, stage, model, files, count)
            # Replace the stale transcripts last, because a rerun uses them to find these files.
            if analysis is TRANSCRIPTION:
                reports.append(
                    _reprocess_mentions(warehouse, stage, models.text, new_results)
                )
        rewritten = replace_file_rows(table, files, count, new_results)
        reports.append(_summarize_outcomes(rewritten, analysis, files, count))
        return reduce(DataFrame.union, reports).selectExpr(f"'{stage}' AS stage", "*")

    def reprocess_stage(stage: str) -> DataFrame:
        stale_files = _find_stale_files(
            warehouse, stage, filter_by_stage(listing, stage)
        )
        jobs = (
            partial(rerun_analysis, analysis, stage, *args)
            for analysis, args in stale_files.items()
        )
        return reduce(DataFrame.union, run_concurrently(warehouse.spark, jobs))

    jobs = (partial(reprocess_stage, stage) for stage in STAGES)
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, jobs))


def _listing_to_catalog_rows(
    warehouse: Warehouse, stage: str, listing: DataFrame
) -> DataFrame:
    """Build one catalog row per path, deriving the file handle last to avoid shuffling it."""
    root = warehouse.stage_roots[stage]
    rows = build_catalog_rows(listing, stage, root).drop(f"{stage}_file")
    return with_file_handles(first_uploads(rows), stage, root)


def _find_stale_files(
    warehouse: Warehouse, stage: str, listing: DataFrame
) -> dict[Analysis, tuple[DataFrame, int]]:
    """Return, per analysis, the listed files that are newer than all their results, with a count.

    Each file includes its `replaced_rows` count. A single join with `listing` covers all analyses.
    """
    analyses = (analysis for analysis in FILE_ANALYSES if stage in analysis.stages)
    results = {
        analysis: warehouse.results(analysis, stage).read() for analysis in analyses
    }
    timestamps = union_results(
        results, lambda df, _: df.select("file_path", "analysis", "stamped_at")
    )
    agg_exprs, stale_conditions = {}, {}
    for name in (analysis.name for analysis in results):
        agg_exprs[f"{name}_rows"] = f"count_if(analysis = '{name}')"
        agg_exprs[f"{name}_newest"] = f"max(if(analysis = '{name}', stamped_at, NULL))"
        stale_conditions[name] = f"{name}_newest < ingested_at"
    catalog_rows = _listing_to_catalog_rows(warehouse, stage, listing)
    file_stats = catalog_rows.join(
        timestamps.groupBy("file_path").agg(*named_exprs(**agg_exprs)), "file_path"
    )
    files, counts = materialize_with_metrics(
        file_stats.where(" OR ".join(stale_conditions.values())),
        **{
            name: f"count_if({condition})"
            for name, condition in stale_conditions.items()
        },
    )

    def select_stale_files(name: str) -> tuple[DataFrame, int]:
        stale = files.where(stale_conditions[name])
        return (
            stale.selectExpr(*catalog_rows.columns, f"{name}_rows AS replaced_rows"),
            counts[name],
        )

    return {analysis: select_stale_files(analysis.name) for analysis in results}


def _stage_results(
    table: Table,
    analysis: Analysis,
    stage: str,
    model: Model,
    files: DataFrame,
    count: int,
) -> DataFrame:
    """Return a new result for each of the `count` `files`, calling the model if none is staged."""
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (analysis.columns | _FILE_VERSION_FIELDS).items()
    )
    staging = table.staging(analysis.name, schema)
    pending = files
    join_keys = list(_FILE_VERSION_FIELDS)
    if staging.exists():
        pending, count = materialize_counted(
            files.join(staging.read(), join_keys, "left_anti")
        )
    _raise_if_deferred(
        run_file_inference(staging, analysis, stage, model, pending, count)
    )
    return materialize(
        staging.read().join(files, join_keys, "left_semi").select(*analysis.columns)
    )


def _reprocess_mentions(
    warehouse: Warehouse, stage: str, model: Model, transcripts: DataFrame
) -> DataFrame:
    """Replace the mentions of the files with new `transcripts` and return the outcome summary."""
    table = warehouse.results(MENTIONS, stage)
    join_keys = ["file_path", "transcribed_at"]
    staging = warehouse.results(TRANSCRIPTION, stage).staging(
        MENTIONS.name, MENTIONS.schema
    )
    pending = get_successful_transcripts(
        transcripts.join(staging.read(), join_keys, "left_anti")
    )
    _raise_if_deferred(
        run_transcript_inference(staging, stage, model, *materialize_counted(pending))
    )

    row_counts = (
        table.read().groupBy("file_path").agg(*named_exprs(replaced_rows="count(*)"))
    )
    files_with_counts = transcripts.select("file_path").join(
        row_counts, "file_path", "left"
    )
    files, count = materialize_counted(files_with_counts.fillna(0, "replaced_rows"))
    new_results = staging.read().join(transcripts, join_keys, "left_semi")
    return _summarize_outcomes(
        replace_file_rows(table, files, count, new_results), MENTIONS, files, count
    )


def _raise_if_deferred(report: RunReport) -> None:
    if report.deferred:
        raise ModelUnavailable([report])


def _summarize_outcomes(
    rewritten: DataFrame, analysis: Analysis, files: DataFrame, count: int
) -> DataFrame:
    """Return file_path, analysis, replaced_rows and outcome per file, based on `rewritten`."""
    paths = files.select("file_path")
    rows = lookup_join(rewritten, paths, ["file_path"], "left_semi", lookup_rows=count)
    outcomes = parse_answers(rows, analysis.document, "struct<>").selectExpr(
        "file_path", "if(error IS NULL, 'answered', 'failed') AS outcome"
    )
    return files.join(outcomes, "file_path", "left").selectExpr(
        *("file_path", f"'{analysis.name}' AS analysis", "replaced_rows"),
        "coalesce(outcome, 'absent') AS outcome",
    )
