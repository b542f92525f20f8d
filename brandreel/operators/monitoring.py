"""Progress metrics for the analyses: backlog, coverage, latency, failures and stale results.

`results` maps each monitored analysis to its result table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from brandreel.analyses import STAGES, Analysis
from brandreel.functions.measures import named_exprs
from brandreel.functions.times import utc_day
from brandreel.operators.answers import (
    union_results,
    join_by_file,
    with_common_columns,
    filter_by_stage,
    select_answers,
)
from brandreel.operators.catalog import filter_inserts
from brandreel.operators.skew import lookup_join

ResultTables = Mapping[Analysis, DataFrame]

_RESULT_KEYS = ("analysis", "stage", "file_path", "stamped_at")


def pending_files(catalog: DataFrame, results: ResultTables) -> DataFrame:
    """Return each cataloged file and analysis with no result row. Failed rows count as done."""
    progress = _aggregate_file_progress(
        catalog, results, _union_result_keys(results), result_rows="count(*)"
    )
    return progress.where("result_rows = 0").selectExpr(
        "analysis", "stage", "file_path", "catalog_rows", "arrived_at AS waiting_since"
    )


def pending_in_shards(catalog: DataFrame, results: ResultTables) -> DataFrame:
    """Compute `pending_files` for identically sharded tables, using shuffle-free joins."""
    pending_dfs = []
    for stage in STAGES:
        uploads = filter_by_stage(catalog, stage).groupBy("file_path")
        files = uploads.agg(
            *named_exprs(catalog_rows="count(*)", waiting_since="min(ingested_at)")
        )
        stage_analyses = [analysis for analysis in results if stage in analysis.stages]
        stage_results = {
            analysis.name: filter_by_stage(
                with_common_columns(results[analysis], analysis), stage
            )
            for analysis in stage_analyses
        }
        result_counts = (
            stage_results[name].groupBy("file_path").count().toDF("file_path", name)
            for name in stage_results
        )
        missing_sql = ", ".join(
            f"if({name} IS NULL, '{name}', NULL)" for name in stage_results
        )
        pending_dfs.append(
            join_by_file(files, *result_counts, how="left").selectExpr(
                *(
                    f"explode(array_compact(array({missing_sql}))) AS analysis",
                    f"'{stage}' AS stage",
                ),
                *files.columns,
            )
        )
    return reduce(DataFrame.union, pending_dfs)


def analysis_coverage(catalog: DataFrame, results: ResultTables) -> DataFrame:
    """Count succeeded, failed and pending files and extra rows per analysis, stage and ingest day.

    The day is null for results whose file is not cataloged.
    """
    all_results = union_results(
        results,
        lambda df, analysis: select_answers(df, analysis, *_RESULT_KEYS, "error"),
    )
    progress = _aggregate_file_progress(
        catalog, results, all_results, result_rows="count(*)", errors="count(error)"
    )
    return progress.groupBy(
        "analysis", "stage", utc_day("arrived_at").alias("ingest_day")
    ).agg(
        *named_exprs(
            succeeded="count_if(errors < result_rows)",
            failed="count_if(errors = result_rows AND errors > 0)",
            pending="count_if(result_rows = 0)",
            extra_rows="sum(greatest(result_rows - 1, 0))",
        )
    )


def latency_quantiles(
    catalog: DataFrame, results: ResultTables, accuracy: int = 2000
) -> DataFrame:
    """Return p50, p90, p99 and max seconds from ingestion to first result per analysis and stage.

    The quantiles are approximate, with a relative rank error of at most 1 / `accuracy`.
    """
    progress = _aggregate_file_progress(
        catalog,
        results,
        _union_result_keys(results),
        result_rows="count(*)",
        answered_at="min(stamped_at)",
    )
    latencies = progress.where("result_rows > 0 AND catalog_rows > 0").selectExpr(
        "analysis",
        "stage",
        "(unix_micros(answered_at) - unix_micros(arrived_at)) / 1e6 AS seconds",
    )
    quantiles_sql = f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {accuracy})"
    return (
        latencies.groupBy("analysis", "stage")
        .agg(
            *named_exprs(
                files="count(*)", quantiles=quantiles_sql, max_s="max(seconds)"
            )
        )
        .selectExpr(
            "analysis",
            "stage",
            "files",
            "quantiles[0] AS p50_s",
            "quantiles[1] AS p90_s",
            "quantiles[2] AS p99_s",
            "max_s",
        )
    )


def response_errors(catalog: DataFrame, results: ResultTables) -> DataFrame:
    """Return every result row with an error, flagged by whether its file is cataloged."""
    failures = union_results(
        results,
        lambda df, analysis: select_answers(df, analysis, *_RESULT_KEYS, "error"),
    ).where("error IS NOT NULL")
    cataloged_files = catalog.selectExpr(
        "stage", "file_path", "true AS cataloged"
    ).distinct()
    join_keys = ["stage", "file_path"]
    return lookup_join(
        failures,
        cataloged_files,
        join_keys,
        "left",
        counted_in=_union_result_keys(results),
    ).selectExpr(
        "analysis",
        "stage",
        "file_path",
        "error",
        "stamped_at",
        "cataloged IS TRUE AS cataloged",
    )


def stale_results(
    catalog: DataFrame, changes: DataFrame, results: ResultTables
) -> DataFrame:
    """Find files replaced after an analysis last ran on them. Such files are never reprocessed."""
    versions = catalog.selectExpr(
        "stage", "file_path", "file_size_bytes AS size", "ingested_at AS modified_at"
    ).union(
        filter_inserts(changes).selectExpr(
            "stage", "relative_path", "size", "last_modified"
        )
    )
    last_runs = (
        _union_result_keys(results)
        .groupBy("stage", "file_path")
        .pivot("analysis", [analysis.name for analysis in results])
        .agg(*named_exprs(last_run_at="max(stamped_at)"))
    )
    id_cols = ["stage", "file_path", "size", "modified_at"]
    return (
        lookup_join(versions, last_runs, ["stage", "file_path"])
        .unpivot(
            id_cols, [analysis.name for analysis in results], "analysis", "last_run_at"
        )
        .where("modified_at > last_run_at")
        .groupBy("analysis", "stage", "file_path", "last_run_at")
        .agg(
            *named_exprs(
                newer_versions="count(DISTINCT size, modified_at)",
                stale_since="min(modified_at)",
            )
        )
    )


def _union_result_keys(results: ResultTables) -> DataFrame:
    return union_results(results, lambda df, _: df.selectExpr(*_RESULT_KEYS))


def _aggregate_file_progress(
    catalog: DataFrame, results: ResultTables, all_results: DataFrame, **aggregates: str
) -> DataFrame:
    """Compute `aggregates` of `all_results` per file and analysis that applies to it or has run.

    A single aggregation over all tables replaces one join per analysis, so a heavily duplicated
    path is combined map-side before the only shuffle. `aggregates` must include `result_rows`.
    """
    uploads = catalog.selectExpr("stage", "file_path", "ingested_at")
    analysis_aggregates = {
        f"{analysis.name}_{name}": f"{sql} FILTER (WHERE analysis = '{analysis.name}')"
        for analysis in results
        for name, sql in aggregates.items()
    }
    files = (
        uploads.unionByName(all_results, allowMissingColumns=True)
        .groupBy("stage", "file_path")
        .agg(
            *named_exprs(
                catalog_rows="count(ingested_at)",
                arrived_at="min(ingested_at)",
                **analysis_aggregates,
            )
        )
    )
    stack_args = ", ".join(
        f"'{analysis.name}', stage IN ({', '.join(map(repr, analysis.stages))}), "
        + ", ".join(f"{analysis.name}_{name}" for name in aggregates)
        for analysis in results
    )
    stack_sql = f"stack({len(results)}, {stack_args}) AS (analysis, applies, {', '.join(aggregates)})"
    return files.selectExpr(
        "stage", "file_path", "catalog_rows", "arrived_at", stack_sql
    ).where("result_rows > 0 OR (applies AND catalog_rows > 0)")
