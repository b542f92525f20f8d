"""Tests for table storage and the jobs that rewrite or publish tables. Data is synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from brandreel.analyses import ANALYSES, COMPLIANCE, SENTIMENT, VIDEO
from brandreel.jobs.catalog import import_library, merge_changes, rebuild_catalog
from brandreel.jobs.maintenance import compact_warehouse
from brandreel.jobs.reporting import publish_views, refresh_dashboard
from brandreel.operators.catalog import filter_existing_files
from brandreel.plans import dashboard, monitoring, views
from brandreel.sources.library import Library
from brandreel.sources.table import KeyedTable, Table
from tests.builders import timestamp_at, make_change_row, make_df, listing, results
from tests.comparison import collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_append_creates_table_and_matches_columns_by_name(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA)
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    table.append(make_df(spark, "value bigint, key string", [(2, "b")]))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA)
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            table.read().selectExpr(
                "key", "if(value = 2, raise_error('stop'), 0) AS value"
            )
        )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.sql()))
        == [("a", 1), ("b", 2)]
    )

    table.replace(table.read().where("value = 2"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.sql()))
        == [("b", 2)]
    )
    assert f"{table.path}/rows/generation=0" in table.superseded()


def test_upsert_is_idempotent_across_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA, ["key"], fold_every=2
    )
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", 2)], [(None, 3)]]
    for revision in (0, 0, 1, 1, 2):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, batches[revision]), revision)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 2), (None, 3)]
    assert table.revisions.read().count() == 4


def test_rebuild_catalog_replaces_all_rows(spark, warehouse):
    rebuild_catalog(warehouse, VIDEO, listing(spark, "old.mp4"))
    catalog = rebuild_catalog(warehouse, VIDEO, listing(spark, "x y/new.mp4"))
    file_handle = {"root": warehouse.stage_roots[VIDEO], "path": "x y/new.mp4"}
    catalog_df = catalog.read().drop("change_id")
    assert collect_sorted_rows(catalog_df) == [
        (file_handle, "x y/new.mp4", "new.mp4", 100, timestamp_at(0))
    ]


def test_late_insert_does_not_undo_merged_delete(spark, tmp_path):
    files_df = make_df(
        spark,
        "stage_files",
        [("a", VIDEO, 1, timestamp_at()), ("b", VIDEO, 1, timestamp_at())],
    )
    for batch in (
        [make_change_row(9, "a", "DELETE")],
        [make_change_row(5, "a"), make_change_row(6, "c")],
        [make_change_row(6, "c")],
    ):
        table = merge_changes(
            str(tmp_path), files_df, make_df(spark, "stage_changes", batch)
        )
    merged_df = filter_existing_files(table.read())
    assert collect_sorted_rows(merged_df, "relative_path", "last_change_id") == [
        ("b", None),
        ("c", 6),
    ]


def test_compaction_prefers_valid_rows_and_keeps_one_per_file(spark, warehouse):
    table = warehouse.results(COMPLIANCE)
    table.append(
        results(
            spark, COMPLIANCE, ("a", {}, 1), ("a", {}, 1), ("a", "{", 2), ("b", "{", 1)
        )
    )
    for _ in range(2):
        compact_warehouse(warehouse)
        assert collect_sorted_rows(table.read()) == [
            ("a", "a", "{}", timestamp_at(1)),
            ("b", "b", "{", timestamp_at(1)),
        ]


def test_imported_warehouse_query_results_match_exported_tables(
    spark, sample_dir, warehouse
):
    for _ in range(2):
        import_library(warehouse, Library(spark, sample_dir), ANALYSES)
    for query in (monitoring.analysis_coverage, monitoring.response_errors):
        assert collect_sorted_rows(query(spark, warehouse.root)) == collect_sorted_rows(
            query(spark, sample_dir)
        )
    for name in publish_views(warehouse):
        assert collect_sorted_rows(spark.table(name)) == collect_sorted_rows(
            getattr(views, name)(spark, sample_dir)
        )


@pytest.mark.parametrize("database", [None, "default"])
def test_views_reflect_appends_and_rewrites(spark, warehouse, database):
    view_names = publish_views(warehouse, database)
    reader_session = spark.newSession() if database else spark

    def count_view_rows() -> list[int]:
        return [reader_session.table(name).count() for name in view_names]

    assert count_view_rows() == [0, 0, 0, 0]
    rebuild_catalog(warehouse, VIDEO, listing(spark, "a", "b"))
    response = {"brands_detected": [{"brand_name": "Acme"}, {"brand_name": "Zembla"}]}
    warehouse.results(SENTIMENT).append(
        results(spark, SENTIMENT, ("a", response), ("a", response))
    )
    assert count_view_rows() == [4, 0, 0, 3]
    compact_warehouse(warehouse)
    assert count_view_rows() == [2, 0, 0, 2]


def test_refresh_dashboard_overwrites_every_panel(spark, odd_dir, empty_dir, tmp_path):
    tables = refresh_dashboard(Library(spark, odd_dir), str(tmp_path))
    for name in tables.keys() - {"panel_values"}:
        assert collect_sorted_rows(tables[name].read()) == collect_sorted_rows(
            getattr(dashboard, name)(spark, odd_dir)
        )

    refresh_dashboard(Library(spark, empty_dir), str(tmp_path))
    assert (
        collect_sorted_rows(tables.pop("panel_values").read(), "panel", "value")
        == [("kpi", 0)] * 4
    )
    assert all(table.read().isEmpty() for table in tables.values())
