"""Table maintenance jobs that optimize reads and purge the rows of deleted files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from brandreel.analyses import ANALYSES, STAGES, Analysis
from brandreel.functions.measures import named_exprs
from brandreel.jobs.rewriting import replace_file_rows
from brandreel.operators.answers import (
    get_best_rows,
    file_key_columns,
    filter_by_stage,
    parse_typed_answers,
)
from brandreel.runtime import materialize, materialize_counted, run_concurrently
from brandreel.sources.table import Table, write_table
from brandreel.sources.warehouse import Warehouse


def compact_table(results: DataFrame, analysis: Analysis, target: Table) -> DataFrame:
    """Overwrite `target` with the best row per file in `results`, which may be read from `target`.

    Returns the stored rows with a `dropped_rows` count for each file.
    """
    keys = file_key_columns(results)
    target.replace(get_best_rows(results, analysis))
    dropped_counts_df = results.groupBy(*keys).agg(
        *named_exprs(dropped_rows="count(*) - 1")
    )
    return target.read().join(dropped_counts_df, keys)


def compact_warehouse(warehouse: Warehouse) -> None:
    """Deduplicate each result table to one row per file, so duplicates do not inflate reports.

    Catalogs keep all their rows but are compacted into a few files sorted by change_id, so that a
    sync can skip most of them. A table that receives a concurrent append is left unchanged, and
    `RewriteConflictError` is raised after the other tables finish.
    """

    def deduplicate_results(analysis: Analysis, stage: str) -> None:
        table = warehouse.results(analysis, stage)
        current_df = table.read()
        table.replace(get_best_rows(current_df, analysis), source=current_df)

    def sort_catalog(catalog: Table) -> None:
        current_df = catalog.read()
        catalog.replace(
            current_df.orderBy("change_id", "file_path", "ingested_at"),
            source=current_df,
        )

    jobs = [
        partial(deduplicate_results, analysis, stage)
        for analysis in ANALYSES
        for stage in analysis.stages
    ]
    jobs += [partial(sort_catalog, warehouse.catalog(stage)) for stage in STAGES]
    run_concurrently(warehouse.spark, jobs)


def purge_deleted(
    warehouse: Warehouse, existing_files: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Move the rows of deleted files from the catalogs and result tables into their archives.

    `existing_files` has the stage and relative_path of every file still present in `stages`. A
    table and its archive are updated atomically, so rerunning after an interruption neither loses
    nor duplicates rows. Returns table_name, stage, file_path and removed_rows for all archived
    files.
    """
    existing_files = materialize(
        existing_files.selectExpr("stage", "relative_path AS file_path")
    )

    def purge_table(name: str, stage: str, table: Table) -> DataFrame:
        keys = ["file_path"]
        paths_df = table.read().select(*keys).distinct()
        deleted_df, count = materialize_counted(
            paths_df.join(filter_by_stage(existing_files, stage), keys, "left_anti")
        )
        replace_file_rows(table, deleted_df, count, archive=True)
        removed_counts_df = (
            table.read_archive()
            .groupBy(*keys)
            .agg(*named_exprs(removed_rows="count(*)"))
        )
        return removed_counts_df.selectExpr(
            f"'{name}' AS table_name", f"'{stage}' AS stage", "*"
        )

    jobs = [
        partial(purge_table, name, stage, table)
        for stage in stages
        for name, table in warehouse.tables_of(stage).items()
    ]
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, jobs))


def write_typed_results(
    results: Mapping[Analysis, DataFrame], folder: str
) -> dict[Analysis, Table]:
    """Write each result table under `folder`, adding a typed payload and error to the raw document.

    Every report accepts these rows in place of the raw ones and then skips JSON parsing. The views
    and the dashboard also benefit from Parquet column pruning, reading only the fields they use.
    """

    def write_result(analysis: Analysis) -> Table:
        return write_table(
            parse_typed_answers(results[analysis], analysis),
            f"{folder}/{analysis.table}",
        )

    spark = next(iter(results.values())).sparkSession
    return dict(
        zip(
            results,
            run_concurrently(
                spark, (partial(write_result, analysis) for analysis in results)
            ),
        )
    )
