"""Reporting jobs that publish SQL views, dashboard tables and reach sketches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from brandreel.analyses import FILE_ANALYSES, VIDEO, Analysis
from brandreel.functions.documents import allow_duplicate_json_keys
from brandreel.operators import dashboard
from brandreel.operators.answers import parse_typed_answers
from brandreel.operators.histogram import histogram
from brandreel.operators.reach import (
    SKETCH_SCHEMA,
    merge_sketches,
    build_reach_sketches,
)
from brandreel.operators.views import (
    BRAND_SENTIMENT_FLAT,
    COMPLIANCE_SUMMARY,
    CONTENT_SAFETY_SUMMARY,
    FlatView,
    video_combined_view_sql,
)
from brandreel.runtime import materialize, run_concurrently
from brandreel.sources.filesystem import escape_glob
from brandreel.sources.library import Library, WarehouseLibrary
from brandreel.sources.table import Table, write_table
from brandreel.sources.warehouse import Warehouse
from brandreel.streaming.running import await_all_queries, start

_FLAT_VIEWS = {
    "brand_sentiment_flat": BRAND_SENTIMENT_FLAT,
    "content_safety_summary": CONTENT_SAFETY_SUMMARY,
    "compliance_summary": COMPLIANCE_SUMMARY,
}


def publish_views(warehouse: Warehouse, database: str | None = None) -> list[str]:
    """Create the four SQL reporting views and return their names.

    The views are not materialized and list their tables' files on every query, so they reflect
    later appends and rewrites without a refresh. They are temporary unless `database` is given.
    """
    warehouse.create_tables()
    allow_duplicate_json_keys(warehouse.spark)
    results_sql = {
        analysis: warehouse.results(analysis, VIDEO).sql() for analysis in FILE_ANALYSES
    }
    queries = {
        name: view.sql(results_sql[view.analysis]) for name, view in _FLAT_VIEWS.items()
    }
    videos_sql = warehouse.catalog(VIDEO).sql()
    queries["video_combined_view"] = video_combined_view_sql(videos_sql, results_sql)

    def create_view(name: str) -> str:
        view_type, full_name = (
            ("VIEW", f"{database}.{name}") if database else ("TEMPORARY VIEW", name)
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE {view_type} {full_name} AS {queries[name]}"
        )
        return full_name

    return run_concurrently(
        warehouse.spark, (partial(create_view, name) for name in queries)
    )


def update_typed_copy(table: Table, analysis: Analysis, folder: str) -> DataFrame:
    """Incrementally update a typed copy of a result table under `folder` and return its rows.

    Only rows appended since the last call are parsed. A rewritten table gets a new copy.
    """
    stream = table.stream_generations()
    generation = table.generation()
    copy_path = f"{folder}/{analysis.table}/{generation}"
    active_rows = stream.where(table.in_force(generation)).drop("generation")
    typed = parse_typed_answers(active_rows, analysis).drop(analysis.document)
    writer = typed.writeStream.format("parquet").option("path", f"{copy_path}/rows")
    await_all_queries(start(writer, f"{copy_path}/checkpoint", interval=None))
    return table.spark.read.schema(typed.schema).parquet(
        escape_glob(f"{copy_path}/rows")
    )


def refresh_dashboard(library: Library, folder: str) -> dict[str, Table]:
    """Overwrite the five dashboard tables under `folder`, parsing each stored result once.

    For a warehouse, parsed results are cached as typed copies in `folder` and reused by later
    refreshes.
    """

    def load_results(analysis: Analysis) -> DataFrame:
        if not isinstance(library, WarehouseLibrary):
            return library.results(analysis)
        return update_typed_copy(
            library.warehouse.results(analysis), analysis, f"{folder}/typed"
        )

    def flatten(view: FlatView, *columns: str) -> DataFrame:
        return materialize(view.of(load_results(view.analysis), *columns))

    safety_columns = (
        *dashboard.MODERATION_QUEUE_COLUMNS,
        *dashboard.PLATFORMS.values(),
    )
    appearances, safety, compliance = run_concurrently(
        library.spark,
        [
            partial(flatten, BRAND_SENTIMENT_FLAT, *dashboard.BRAND_DETAIL_COLUMNS),
            partial(flatten, CONTENT_SAFETY_SUMMARY, *safety_columns),
            partial(flatten, COMPLIANCE_SUMMARY, *dashboard.COMPLIANCE_QUEUE_COLUMNS),
        ],
    )
    panels = {
        "panel_values": partial(
            dashboard.panel_values, appearances, safety, compliance
        ),
        "brand_details": partial(dashboard.brand_details, appearances),
        "moderation_queue": partial(dashboard.moderation_queue, safety),
        "compliance_queue": partial(dashboard.compliance_queue, compliance),
        "safety_score_histogram": partial(histogram, compliance, "brand_safety_score"),
    }

    def write_panel(name: str) -> Table:
        return write_table(panels[name](), f"{folder}/{name}")

    return dict(
        zip(
            panels,
            run_concurrently(
                library.spark, (partial(write_panel, name) for name in panels)
            ),
        )
    )


def update_reach_sketches(
    path: str, sentiment: DataFrame, mentions: DataFrame
) -> Table:
    """Merge result rows into the sketches stored at `path`. The merge is idempotent."""
    table = Table(sentiment.sparkSession, path, SKETCH_SCHEMA)
    sketches = build_reach_sketches(sentiment, mentions)
    table.replace(
        merge_sketches(table.read(), sketches) if table.exists() else sketches
    )
    return table
