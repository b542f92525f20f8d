"""Tests for sharded warehouses and rewrites under concurrent appends or crashes (synthetic data)."""

import glob
import re
from pathlib import Path
from unittest.mock import patch

import pytest

from brandreel.analyses import ANALYSES, SENTIMENT, TREND, VIDEO
from brandreel.jobs import enrichment
from brandreel.jobs.catalog import rebuild_catalog
from brandreel.jobs.enrichment import analyze_files
from brandreel.jobs.organizing import (
    append_library,
    get_shard_assignments,
    shard_by_path,
    get_unknown_stage_table,
)
from brandreel.jobs.redo import retry_failed
from brandreel.jobs.reporting import update_typed_copy
from brandreel.jobs.rewriting import replace_file_rows
from brandreel.plans import monitoring, views
from brandreel.sources.library import Library, open_library
from brandreel.sources.sharded import SHARD_ID_EXPR, ShardedTable
from brandreel.sources.table import RewriteConflictError, AppendConflictError, Table
from brandreel.sources.warehouse import Warehouse
from tests.builders import make_df, listing, results
from tests.comparison import collect_sorted_rows
from tests.fakes import SimulatedCrash

ROW_SCHEMA = "file_path string, value bigint"
FILES = [(f"file {i}", i) for i in range(40)]


@pytest.fixture(scope="module")
def organized(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("organized") / "ware's house [1] 5%"
    return shard_by_path(Library(spark, odd_dir), str(root), shards=3)


@pytest.fixture(params=[None, 4])
def table(spark, tmp_path, request):
    path = str(tmp_path / "t")
    table = (
        ShardedTable(spark, path, ROW_SCHEMA, 4)
        if request.param
        else Table(spark, path, ROW_SCHEMA)
    )
    table.append(make_df(spark, ROW_SCHEMA, FILES))
    return table


def make_paths_with_count(spark, *paths):
    return make_df(spark, "file_path string", zip(paths)), len(paths)


def find_shuffles(df, capsys):
    df.explain()
    return re.findall(r"\bExchange .*", capsys.readouterr().out)


@pytest.mark.parametrize("query", [views.video_combined_view, monitoring.pending_files])
def test_sharded_joins_avoid_shuffle(spark, odd_dir, organized, capsys, query):
    assert find_shuffles(query(spark, odd_dir), capsys)
    assert find_shuffles(query(spark, organized.root), capsys) == []
    assert collect_sorted_rows(query(spark, organized.root)) == collect_sorted_rows(
        query(spark, odd_dir)
    )


def test_sharded_analysis_finds_pending_files_without_shuffle(organized, calls, capsys):
    with patch.object(
        enrichment, "materialize_counted", side_effect=SimulatedCrash
    ) as mock_materialize:
        with pytest.raises(SimulatedCrash):
            analyze_files(organized, SENTIMENT, calls.model())
    assert find_shuffles(*mock_materialize.call_args.args, capsys) == []


def test_sharded_join_shuffles_only_hot_keys(
    spark, odd_dir, organized, as_if_huge, capsys
):
    combined_df = views.video_combined_view(spark, organized.root)
    shuffles = find_shuffles(combined_df, capsys)
    assert shuffles and all("_slice" in exchange for exchange in shuffles)
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        views.video_combined_view(spark, odd_dir)
    )


def test_sharding_preserves_rows_and_colocates_paths_across_tables(
    spark, odd_dir, tmp_path
):
    source = Library(spark, odd_dir)
    append_library(shard_by_path(source, str(tmp_path), shards=3), source)
    sharded = open_library(spark, str(tmp_path))
    tables = {"media_catalog": sharded.catalog()} | {
        analysis.table: sharded.results(analysis) for analysis in ANALYSES
    }
    for name, df in tables.items():
        stored_df = df.union(get_unknown_stage_table(sharded.warehouse, name).read())
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            source.read(name).union(source.read(name))
        )
    assignments = set(
        collect_sorted_rows(
            get_shard_assignments(sharded.warehouse), "file_path", "shard"
        )
    )
    assert len(assignments) == len(dict(assignments)) and set(
        dict(assignments).values()
    ) == {0, 1, 2}


def test_warehouse_persists_shard_layout_and_rejects_changes(
    spark, organized, warehouse
):
    assert Warehouse(spark, organized.root).shards == 3
    warehouse.catalog(VIDEO).create_if_absent()
    for root in (organized.root, warehouse.root):
        with pytest.raises(ValueError, match="another layout"):
            Warehouse(spark, root, shards=4)


def test_retry_rewrites_only_affected_shard(spark, tmp_path, calls):
    warehouse = Warehouse(spark, str(tmp_path / "tables"), shards=8)
    files_df = listing(spark, "broken", *map(str, range(60)))
    table = warehouse.results(SENTIMENT)
    rebuild_catalog(warehouse, VIDEO, files_df)
    analyze_files(warehouse, SENTIMENT, calls.model())
    location_cols = ("file_path", SHARD_ID_EXPR, "_metadata.file_name")
    rows_before = collect_sorted_rows(table.read(), *location_cols)

    retried_df = retry_failed(
        warehouse, SENTIMENT, calls.model(failing="never"), files_df
    )

    assert collect_sorted_rows(retried_df) == [("broken", 1, False)]
    [affected_shard] = (shard for path, shard, _ in rows_before if path == "broken")
    for old, new in zip(
        rows_before, collect_sorted_rows(table.read(), *location_cols), strict=True
    ):
        assert old[:2] == new[:2] and (old != new) == (old[1] == affected_shard)
    table.create_if_absent()
    assert collect_sorted_rows(spark.sql(table.sql())) == collect_sorted_rows(
        table.read()
    )
    assert update_typed_copy(table, SENTIMENT, str(tmp_path / "typed")).count() == 61
    superseded_files = {
        Path(path).name for pattern in table.superseded() for path in glob.glob(pattern)
    }
    active_files = {
        name for *_, name in collect_sorted_rows(table.read(), *location_cols)
    }
    assert {
        name for *_, name in rows_before
    } - active_files <= superseded_files and not superseded_files & active_files
    assert not any(
        pattern.endswith(("rows/generation=0", "=-1")) for pattern in table.superseded()
    )


def test_empty_sharded_table_is_readable_from_sql(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), shards=2).results(TREND)
    table.create_if_absent()
    assert (
        spark.sql(table.sql()).columns == table.read().columns
        and table.read().isEmpty()
    )


def test_rewrite_from_stale_snapshot_raises_conflict(spark, table):
    stale_df = table.read().where("value < 10")
    table.append(make_df(spark, ROW_SCHEMA, [("paid for", 1)]))
    with pytest.raises(RewriteConflictError):
        table.replace(stale_df)
    assert collect_sorted_rows(table.read()) == sorted([*FILES, ("paid for", 1)])


def test_deleting_file_rows_retries_after_concurrent_append(spark, table):
    late_rows = [(path, -1) for path, _ in FILES[1:]]
    original_replace = Table.replace

    def replace_with_concurrent_append(*args):
        if mock_replace.call_count == 1:
            table.append(make_df(spark, ROW_SCHEMA, late_rows))
        original_replace(*args)

    with patch.object(
        Table, "replace", autospec=True, side_effect=replace_with_concurrent_append
    ) as mock_replace:
        replace_file_rows(table, *make_paths_with_count(spark, "file 0"))
    assert mock_replace.call_count == 2 and collect_sorted_rows(table.read()) == sorted(
        [*FILES[1:], *late_rows]
    )


def test_append_raises_conflict_after_concurrent_rewrite(spark, table):
    start_generation = table.generation()
    table.replace(table.read())
    with patch.object(Table, "_start", return_value=start_generation), pytest.raises(
        AppendConflictError
    ):
        table.append(make_df(spark, ROW_SCHEMA, [("slow", 1)]))


def test_uncommitted_rewrite_does_not_affect_later_rewrites(spark, table):
    with patch.object(Table, "_commit", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        replace_file_rows(
            table, *make_paths_with_count(spark, *(path for path, _ in FILES[:20]))
        )
    assert collect_sorted_rows(table.read()) == sorted(FILES)

    start_generation = table.generation()
    replace_file_rows(
        table,
        *make_paths_with_count(spark, "file 0"),
        make_df(spark, ROW_SCHEMA, [("file 0", -1)]),
    )
    table.append(make_df(spark, ROW_SCHEMA, FILES[1:]))
    replace_file_rows(table, *make_paths_with_count(spark, "file 1"))
    assert collect_sorted_rows(table.read()) == sorted(
        [("file 0", -1), *FILES[2:], *FILES[2:]]
    )
    assert collect_sorted_rows(
        table.read_changes(start_generation, table.generation())
    ) == [("file 0", -1, 1), ("file 0", 0, -1), ("file 1", 1, -1), ("file 1", 1, -1)]


@pytest.mark.parametrize("shards", [None, 3])
def test_rewrite_result_excludes_unchanged_rows(spark, tmp_path, shards):
    table = Warehouse(spark, str(tmp_path / "tables [1]"), shards=shards).results(
        SENTIMENT
    )
    old_rows = [(f"file {i}", "old") for i in range(20)] + [
        ("file 0", None),
        ("", "old"),
    ]
    table.append(results(spark, SENTIMENT, *old_rows))
    new_df = results(spark, SENTIMENT, ("file 0", "new"))

    rewritten_df = replace_file_rows(
        table, *make_paths_with_count(spark, "file 0", "file 1"), new_df
    )

    assert collect_sorted_rows(rewritten_df) == collect_sorted_rows(new_df)
    unchanged_rows = (row for row in old_rows if row[0] not in ("file 0", "file 1"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        results(spark, SENTIMENT, *unchanged_rows).union(new_df)
    )
    generation = table.generation()
    assert collect_sorted_rows(
        table.read_as_committed(generation)
    ) == collect_sorted_rows(table.read())
    table.replace(table.read())
    assert collect_sorted_rows(
        table.read_without_kept(generation)
    ) == collect_sorted_rows(table.read())
