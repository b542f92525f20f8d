"""Migrate a library into a warehouse whose tables are identically sharded by file path."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from brandreel.analyses import ANALYSES, STAGES, Analysis
from brandreel.functions.measures import named_exprs
from brandreel.jobs.catalog import map_library_to_tables
from brandreel.runtime import run_concurrently
from brandreel.sources.library import SCHEMAS, Library, WarehouseLibrary
from brandreel.sources.sharded import SHARD_ID_EXPR, ShardedTable
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse

# Joins on file path run one task per shard, so use a shard per few hundred MB for large libraries.
DEFAULT_NUM_SHARDS = 16

_STAGED_TABLES = (
    "media_catalog",
    *(analysis.table for analysis in ANALYSES if "stage" in analysis.columns),
)


def shard_by_path(
    library: Library,
    root: str,
    shards: int = DEFAULT_NUM_SHARDS,
    stage_roots: dict[str, str] | None = None,
    analyses: Sequence[Analysis] = ANALYSES,
) -> Warehouse:
    """Copy all catalog and result rows of `library` into a sharded warehouse at `root`.

    All jobs and queries work on it unchanged. The combined view and the backlog then join files
    within each shard, and a retry or purge rewrites only the affected shards. Each table is created
    atomically, and a rerun after an interruption copies only the missing tables.
    """
    inherited_roots = (
        library.warehouse.stage_roots if isinstance(library, WarehouseLibrary) else {}
    )
    warehouse = Warehouse(
        library.spark, root, inherited_roots | (stage_roots or {}), shards
    )
    table_sources = _map_library_to_all_tables(warehouse, library, analyses)
    copy_jobs = [
        partial(table.replace, df) for table, df in table_sources if not table.exists()
    ]
    run_concurrently(library.spark, copy_jobs)
    return warehouse


def append_library(warehouse: Warehouse, library: Library) -> None:
    """Append all rows of a later export to a sharded warehouse, routing each by its file path."""
    table_sources = _map_library_to_all_tables(warehouse, library, ANALYSES)
    run_concurrently(
        library.spark, (partial(table.append, df) for table, df in table_sources)
    )


def get_shard_assignments(warehouse: Warehouse) -> DataFrame:
    """Return table_name, stage, file_path, shard and stored_rows for a sharded warehouse."""
    tables = [
        (name, "stage", get_unknown_stage_table(warehouse, name))
        for name in _STAGED_TABLES
    ]
    for stage in STAGES:
        tables += [
            (name, f"'{stage}'", table)
            for name, table in warehouse.tables_of(stage).items()
        ]
    assignment_dfs = (
        table.read()
        .groupBy(
            *named_exprs(stage=stage_expr, file_path="file_path", shard=SHARD_ID_EXPR)
        )
        .agg(*named_exprs(stored_rows="count(*)"))
        .selectExpr(f"'{name}' AS table_name", "*")
        for name, stage_expr, table in tables
        if table.exists()
    )
    return reduce(DataFrame.union, assignment_dfs)


def get_unknown_stage_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table for rows of library table `name` with an unknown stage. No job reads it."""
    path = f"{warehouse.root}/other_stages/{name}"
    return ShardedTable(warehouse.spark, path, SCHEMAS[name], warehouse.shards)


def _map_library_to_all_tables(
    warehouse: Warehouse, library: Library, analyses: Sequence[Analysis]
) -> list[tuple[Table, DataFrame]]:
    source_dfs = {analysis.table: library.results(analysis) for analysis in analyses}
    source_dfs["media_catalog"] = library.catalog()
    unknown_stage_sources = [
        (get_unknown_stage_table(warehouse, name), df.where(~df["stage"].isin(*STAGES)))
        for name, df in source_dfs.items()
        if name in _STAGED_TABLES
    ]
    return (
        map_library_to_tables(warehouse, library, analyses, STAGES)
        + unknown_stage_sources
    )
