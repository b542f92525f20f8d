"""Tests for distributed file listing and change detection by folder digest. Files are synthetic."""

from pathlib import Path
from unittest.mock import patch

import pytest

from brandreel.analyses import VIDEO
from brandreel.jobs import watching
from brandreel.jobs.catalog import append_inserts, rebuild_catalog
from brandreel.jobs.maintenance import compact_warehouse, purge_deleted
from brandreel.jobs.watching import changed_folders, record_changes
from brandreel.media.files import MediaFile
from brandreel.operators.catalog import filter_inserts
from brandreel.sources import walk
from brandreel.sources.folders import (
    compute_listing_digests,
    compute_folder_digests,
    glob_media,
    list_media,
)
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse
from tests.builders import timestamp_at, make_df, write_tree
from tests.comparison import collect_sorted_rows
from tests.fakes import SimulatedCrash

TREE = {
    f"{a}/{b}/{c} é.mp4": b"1" for a in "abc" for b in ("x", "y/z") for c in range(3)
}
TREE |= {"top.mp4": b"22", "top.mkv": b"22"}
IGNORED_FILES = {
    "a/_tmp/f": b"1",
    ".git/g": b"1",
    "b/empty": b"",
    "c/h.mp4._COPYING_": b"1",
}


@pytest.fixture
def tree(tmp_path):
    """Return a function that writes each snapshot of the watched folder to a new directory."""
    snapshot_dirs = (tmp_path / f"state [{index}]" for index in range(100))
    return lambda files: write_tree(next(snapshot_dirs), files, timestamp_at(0))


@pytest.fixture
def look(spark, tree, tmp_path):
    """Return a function that polls the given files, catalogs inserts and returns new changes."""

    def poll(files):
        warehouse = Warehouse(spark, str(tmp_path / "tables"), {VIDEO: tree(files)})
        change_feed = warehouse.changes(VIDEO)
        previous_count = change_feed.read().count()
        record_changes(warehouse, VIDEO)
        append_inserts(warehouse, VIDEO, filter_inserts(change_feed.read()))
        changes = collect_sorted_rows(
            change_feed.read(), "change_id", "action", "relative_path"
        )
        return [change[1:] for change in changes[previous_count:]]

    return poll


def test_large_tree_listing_is_split_across_tasks_in_multiple_rounds(
    spark, tree, monkeypatch
):
    monkeypatch.setattr(walk, "FILES_PER_TASK", 2 * walk.FILES_PER_FOLDER + 10)
    root = tree(TREE | IGNORED_FILES)
    listing_df = list_media(spark, root)
    assert collect_sorted_rows(listing_df) == sorted(
        (path, len(content), timestamp_at(0)) for path, content in TREE.items()
    )
    input_files = listing_df.inputFiles()
    assert len({Path(path).parent for path in input_files}) > 2 and all(
        "parquet" in path for path in input_files
    )
    assert collect_sorted_rows(
        compute_folder_digests(spark, root)
    ) == collect_sorted_rows(compute_listing_digests(listing_df))


def test_listing_falls_back_to_spark_when_arrow_cannot_open_root(spark, tree):
    def collect_listings():
        listing_dfs = [list_media(spark, root, "*.{mp4,ogv}"), glob_media(spark, root)]
        return [
            collect_sorted_rows(df)
            for df in (*listing_dfs, compute_folder_digests(spark, root))
        ]

    root = tree(TREE | IGNORED_FILES)
    with patch.object(MediaFile, "is_reachable", return_value=False):
        fallback_listings = collect_listings()
    assert (
        fallback_listings == collect_listings()
        and len(fallback_listings[0]) == len(TREE) - 1
    )


def test_remote_folder_listing_matches_mounted_listing(tree):
    root = tree(TREE | IGNORED_FILES)
    mounted_listings = [
        sorted(MediaFile(root, folder).children()) for folder in ("", "c/", "gone/")
    ]
    with patch.object(MediaFile, "_mounted_root", return_value=None):
        uri = Path(root).as_uri()
        assert [
            sorted(MediaFile(uri, folder).children()) for folder in ("", "c/", "gone/")
        ] == mounted_listings


def test_missing_root_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_media(spark, str(tmp_path / "unmounted"))


@pytest.mark.parametrize("huge", [False, True])
def test_only_changed_folders_are_listed_and_matched(
    spark, tree, tmp_path, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    state_dir = str(tmp_path / "digests")
    with changed_folders(spark, tree(TREE), state_dir) as changed:
        assert changed.is_first_look and changed.listing.count() == len(TREE)
    updated_files = {
        path: content for path, content in TREE.items() if not path.startswith("b/x/")
    }
    updated_files |= {"a/y/z/0 é.mp4": b"grown", "new/n.mp4": b"1"}
    with changed_folders(spark, tree(updated_files), state_dir) as changed:
        assert collect_sorted_rows(changed.folders, "folder") == [
            ("a/y/z/",),
            ("b/x/",),
            ("new/",),
        ]
        assert changed.listing.count() == 4
        assert (
            changed.narrow(make_df(spark, "path string", zip(TREE)), "path").count()
            == 6
        )
    with changed_folders(spark, tree(updated_files), state_dir) as changed:
        assert changed is None


def test_large_folder_compares_only_changed_buckets(look, monkeypatch):
    def changed_versions_spy(*dfs):
        row_counts.append([df.count() for df in dfs])
        return original_changed_versions(*dfs)

    flat_files = {f"{index}.mp4": b"1" for index in range(500)}
    row_counts = []
    original_changed_versions = watching.changed_versions
    monkeypatch.setattr(watching, "LARGE_FOLDER_FILES", 100)
    look({"first.mp4": b"1"})
    look(flat_files | {"first.mp4": b"1"})
    monkeypatch.setattr(watching, "changed_versions", changed_versions_spy)
    assert look(flat_files | {"7.mp4": b"22", "new.mp4": b"1"}) == [
        ("DELETE", "7.mp4"),
        ("INSERT", "7.mp4"),
        ("DELETE", "first.mp4"),
        ("INSERT", "new.mp4"),
    ]
    assert max(*row_counts) < 10


def test_in_progress_folder_is_rescanned_after_crash(spark, tree, tmp_path):
    state_dir = str(tmp_path / "digests")
    with changed_folders(spark, tree(TREE), state_dir):
        pass
    with pytest.raises(SimulatedCrash), changed_folders(
        spark, tree(TREE | {"c/x/n": b"1"}), state_dir
    ):
        raise SimulatedCrash
    with changed_folders(spark, tree(TREE), state_dir) as changed:
        assert collect_sorted_rows(changed.folders, "folder") == [("c/x/",)]


def test_poll_without_changes_skips_catalog_read_and_writes_nothing(
    spark, look, tree, tmp_path
):
    look(TREE)
    warehouse = Warehouse(spark, str(tmp_path / "tables"), {VIDEO: tree(TREE)})
    existing_paths = set(Path(warehouse.root).rglob("*"))
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        assert record_changes(warehouse, VIDEO) == 0
        existing_paths |= set(Path(warehouse.root).rglob("*"))
        read_spy.reset_mock()
        assert record_changes(warehouse, VIDEO) == 0
    assert [Path(call.args[0].path).name for call in read_spy.call_args_list] == [
        "folders-0"
    ]
    assert set(Path(warehouse.root).rglob("*")) == existing_paths


def test_file_restored_after_compaction_emits_insert(spark, look, tree, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    original_files = {"a.wav": b"1", "d/b.wav": b"1"}
    rebuild_catalog(warehouse, VIDEO, list_media(spark, tree(original_files)))
    overwrite_changes = [("DELETE", "a.wav"), ("INSERT", "a.wav")]
    assert look({"a.wav": b"22"}) == [*overwrite_changes, ("DELETE", "d/b.wav")]
    compact_warehouse(warehouse)
    assert look(original_files) == [*overwrite_changes, ("INSERT", "d/b.wav")]

    rebuild_catalog(warehouse, VIDEO, list_media(spark, tree({"a.wav": b"333"})))
    assert look({"a.wav": b"333"}) == []


def test_file_purged_between_polls_is_cataloged_again(spark, look, tmp_path):
    assert look({"a.wav": b"1"}) == [("INSERT", "a.wav")]
    purge_deleted(
        Warehouse(spark, str(tmp_path / "tables")), make_df(spark, "stage_files", [])
    )
    assert look({"a.wav": b"1"}) == [("INSERT", "a.wav")]
