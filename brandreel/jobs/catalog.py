"""Jobs that populate the catalogs and maintain a persisted file listing of the stages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import ANALYSES, STAGES, Analysis
from brandreel.operators.answers import filter_by_stage
from brandreel.operators.catalog import (
    LISTING_STATE_SCHEMA,
    apply_changes,
    build_catalog_rows,
    build_listing_state,
    with_file_handles,
)
from brandreel.operators.skew import fits_broadcast, lookup_join
from brandreel.runtime import (
    materialize_counted,
    materialize_with_metrics,
    run_concurrently,
)
from brandreel.sources.library import Library
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse


def rebuild_catalog(warehouse: Warehouse, stage: str, listing: DataFrame) -> Table:
    """Overwrite the catalog of `stage` with one row per file in `listing`."""
    catalog = warehouse.catalog(stage)
    catalog.replace(build_catalog_rows(listing, stage, warehouse.stage_roots[stage]))
    return catalog


def append_inserts(
    warehouse: Warehouse, stage: str, inserts: DataFrame
) -> DataFrame | None:
    """Append a stage's `inserts` to its catalog, skipping rows written by an earlier attempt.

    Returns the catalog rows for all inserts, new or existing, or None if there are no inserts.
    Catalog rows store their change_id, so streams need no deduplication state and only the batch's
    change_id range is read. The catalog is not shuffled unless the batch is too large to broadcast.
    """
    batch_df, metrics = materialize_with_metrics(
        build_catalog_rows(inserts, stage, warehouse.stage_roots[stage]).distinct(),
        total="count(*)",
        low="min(change_id)",
        high="max(change_id)",
    )
    if metrics["low"] is None:
        return None
    catalog = warehouse.catalog(stage)
    join_keys = ["change_id", "file_path"]
    existing_df = catalog.read().where(
        f"change_id BETWEEN {metrics['low']} AND {metrics['high']}"
    )
    if fits_broadcast(metrics["total"]):
        existing_df = existing_df.join(
            F.broadcast(batch_df.select("change_id")), "change_id", "left_semi"
        )
    catalog.append(batch_df.join(existing_df, join_keys, "left_anti"))
    return batch_df


def catalog_missing_files(warehouse: Warehouse, stage: str, listing: DataFrame) -> None:
    """Append a catalog row for each uncataloged path in a partial `listing` of `stage`."""
    listed_df, listed_count = materialize_counted(
        build_catalog_rows(listing, stage, warehouse.stage_roots[stage])
    )
    if not listed_count:
        return
    catalog = warehouse.catalog(stage)
    keys = ["file_path"]
    existing_df = lookup_join(
        catalog.read()[keys],
        listed_df[keys],
        keys,
        "left_semi",
        lookup_rows=listed_count,
    )
    missing_df, missing_count = materialize_counted(
        listed_df.join(existing_df.distinct(), keys, "left_anti")
    )
    if missing_count:
        catalog.append(missing_df)


def merge_changes(path: str, listing: DataFrame, changes: DataFrame) -> Table:
    """Merge `changes` into the listing table at `path`, which covers both stages.

    The table is initialized from `listing` if it does not exist. The merge is idempotent.
    """
    table = Table(changes.sparkSession, path, LISTING_STATE_SCHEMA)
    if not table.exists():
        table.replace(build_listing_state(listing))
    table.replace(apply_changes(table.read(), changes))
    return table


def import_library(
    warehouse: Warehouse,
    library: Library,
    analyses: Iterable[Analysis] = ANALYSES,
    stages: Iterable[str] = STAGES,
) -> None:
    """Import exported catalogs and results to avoid repeating paid model calls.

    Tables that already exist in the warehouse are left unchanged.
    """
    table_sources = map_library_to_tables(warehouse, library, analyses, stages)
    copy_jobs = [
        partial(table.replace, df) for table, df in table_sources if not table.exists()
    ]
    run_concurrently(warehouse.spark, copy_jobs)


def map_library_to_tables(
    warehouse: Warehouse,
    library: Library,
    analyses: Iterable[Analysis],
    stages: Iterable[str],
) -> list[tuple[Table, DataFrame]]:
    """Pair each catalog and result table in `warehouse` with its source rows from `library`."""
    table_sources = []
    for stage in stages:
        df = filter_by_stage(library.catalog(), stage).selectExpr(
            "*", "NULL AS change_id"
        )
        catalog_df = with_file_handles(df, stage, warehouse.stage_roots[stage])
        table_sources.append((warehouse.catalog(stage), catalog_df))
        for analysis in (a for a in analyses if stage in a.stages):
            df = library.results(analysis)
            stage_df = df.where(f"stage = '{stage}'") if "stage" in df.columns else df
            table_sources.append((warehouse.results(analysis, stage), stage_df))
    return table_sources
