"""Incremental change detection for a folder tree, without a full comparison of every file.

A digest of each folder is persisted between scans. Files are listed and stored rows are read only
for folders whose digest changed, so scanning an unchanged tree reads no other table. Large folders
also keep a digest per hash bucket of files (the `slices` column), so a single upload to a stage
without subfolders does not trigger a comparison of the whole catalog.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.functions.paths import get_parent_folder
from brandreel.operators.catalog import changed_versions
from brandreel.operators.ranking import with_row_number
from brandreel.operators.skew import lookup_join
from brandreel.runtime import (
    materialize_counted,
    materialize_with_metrics,
    store_as_table,
    create_scratch_dir,
)
from brandreel.sources.filesystem import Location, escape_glob
from brandreel.sources.folders import (
    compute_listing_digests,
    compute_folder_digests,
    list_folders,
)
from brandreel.sources.table import TASK_COMMIT_OPTIONS, KeyedTable
from brandreel.sources.warehouse import Warehouse

ARRIVALS_SCHEMA = (
    "relative_path string, size bigint, last_modified timestamp, action string"
)

NUM_BUCKETS = 1024
LARGE_FOLDER_FILES = 10_000

_DIGESTS_SCHEMA = "folder string, digest string, slices map<int,string>"
# Sentinel that matches no real digest, so a folder interrupted mid-processing is always rescanned.
_IN_PROGRESS = "in progress"


@dataclass(frozen=True)
class ChangedFolders:
    """The `folders` that changed since the last scan, their `count`, and their current `files`.

    Each folder row has its file count, total bytes and changed buckets (`touched`, null for all).
    On the first scan anything may have changed, including folders that no longer exist.
    """

    folders: DataFrame
    count: int
    files: DataFrame
    is_first_look: bool

    @property
    def listing(self) -> DataFrame:
        """The files that may have changed."""
        return self.narrow(self.files, "relative_path")

    def narrow(self, rows: DataFrame, path: str) -> DataFrame:
        """Keep the `rows` whose `path` is in a changed folder and bucket; others aren't shuffled."""
        if self.is_first_look:
            return rows
        with_folder = rows.withColumn("folder", get_parent_folder(path))
        changed_buckets = F.col("touched")
        changed = self.folders.select("folder", changed_buckets)
        matched = lookup_join(with_folder, changed, ["folder"], lookup_rows=self.count)
        in_changed_bucket = changed_buckets.isNull() | F.array_contains(
            changed_buckets, _get_path_bucket(path)
        )
        return matched.where(in_changed_bucket).select(*rows.columns)


@contextmanager
def changed_folders(
    spark: SparkSession, root: str, state: str
) -> Iterator[ChangedFolders | None]:
    """Yield the folders under `root` that differ from the digests in `state`, or None if none do.

    The new digests are committed only after the `with` block succeeds. They are computed from the
    yielded listing, so a file that changes in the meantime is detected by the next scan.
    """
    digest_table = KeyedTable(spark, state, _DIGESTS_SCHEMA, ["folder"])
    scan_marker = Location(spark, f"{state}/looked")
    with create_scratch_dir(spark) as scratch_dir:
        store = partial(store_as_table, folder=scratch_dir)
        current_digests = compute_folder_digests(spark, root, scratch_dir).selectExpr(
            "folder", "digest AS found"
        )
        mismatched = current_digests.join(digest_table.read(), "folder", "full").where(
            "NOT found <=> digest"
        )
        folders, metrics = materialize_with_metrics(
            mismatched.selectExpr("folder", "slices AS old_slices"),
            store,
            count="count(*)",
        )
        count = metrics["count"]
        is_first_scan = not scan_marker.exists()
        if not (count or is_first_scan):
            yield None
            return
        revision = digest_table.next_revision()
        if not is_first_scan:
            in_progress_columns = {"digest": F.lit(_IN_PROGRESS), "slices": F.lit(None)}
            digest_table.upsert(folders.withColumns(in_progress_columns), revision)
        files = list_folders(folders, count, root, store_in=scratch_dir)
        new_digests = store(
            folders.join(_compute_folder_digests(files), "folder", "left")
        )
        bucket_matches = (
            "map_zip_with(old_slices, slices, (slice, old, new) -> old <=> new)"
        )
        changed_buckets = f"map_keys(map_filter({bucket_matches}, (slice, is_same) -> NOT is_same)) AS touched"
        changed = new_digests.selectExpr("folder", "files", "bytes", changed_buckets)
        yield ChangedFolders(changed, count, files, is_first_scan)
        digest_table.upsert(new_digests, revision + 1)
        scan_marker.make_folder()


def _get_path_bucket(path: str) -> Column:
    return F.pmod(F.hash(path), F.lit(NUM_BUCKETS))


def _compute_folder_digests(files: DataFrame) -> DataFrame:
    """Compute a digest per folder of `files`, plus per-bucket digests (`slices`) for large ones."""
    bucket_digests = compute_listing_digests(
        files.withColumn("slice", _get_path_bucket("relative_path")), "slice"
    )
    digest_map = "map_from_entries(collect_list(struct(slice, digest)))"
    slices_expr = f"if(sum(files) > {LARGE_FOLDER_FILES}, {digest_map}, NULL)"
    return compute_listing_digests(files).join(
        bucket_digests.groupBy("folder").agg(*named_exprs(slices=slices_expr)), "folder"
    )


def record_changes(warehouse: Warehouse, stage: str) -> int:
    """Diff the stage's folder against its recorded state and append the changes to its change feed.

    A new or restored file produces an insert, a removed file a delete, and a file with a different
    size or modification time both. The feed itself is the state, so after an interruption the next
    call records only the missing changes. Rebuilding the catalog resets that state; compacting or
    purging it does not. Returns the number of changed files.
    """
    catalog = warehouse.catalog(stage)
    feed = warehouse.changes(stage)
    generation = catalog.generation()
    root = warehouse.stage_roots[stage]
    state = catalog.staging_path(f"folders-{generation}")
    with changed_folders(warehouse.spark, root, state) as folders:
        if folders is None:
            return 0
        recorded = feed.read()
        purged = catalog.read_archive().select("change_id")
        history = folders.narrow(recorded, "relative_path").join(
            purged, "change_id", "left_anti"
        )
        history = history.selectExpr(
            "*", f"catalog_generation >= {catalog.origin()} AS is_recent"
        )
        cataloged = folders.narrow(catalog.read(), "file_path")
        changed, count = materialize_counted(
            changed_versions(folders.listing, cataloged, history)
        )
        if count:
            [last_id] = recorded.selectExpr("coalesce(max(change_id), 0)").first()
            unpivot_expr = "stack(2, 1, 'DELETE', old, 0, 'INSERT', new) AS (before, action, version)"
            changes = with_row_number(changed, ["relative_path"], "place").selectExpr(
                "*", unpivot_expr
            )
            feed.append(
                changes.where("version IS NOT NULL").selectExpr(
                    f"{last_id} + 2 * place - before AS change_id",
                    *(f"'{stage}' AS stage", "relative_path", "version.*", "action"),
                    "current_timestamp() AS captured_at",
                    f"{generation or 0} AS catalog_generation",
                )
            )
        return count


def record_arrivals(
    spark: SparkSession, root: str, path: str, max_files_per_batch: int | None = None
) -> int:
    """Append an insert to the Parquet table at `path` for each unrecorded file under `root`.

    Each file is recorded exactly once, regardless of its age. Inserts are written in batches,
    oldest first, and an interruption between batches loses no data. Returns the new file count.
    """
    with changed_folders(spark, root, f"{path}/_folders") as folders:
        if folders is None:
            return 0
        emitted = spark.read.schema(ARRIVALS_SCHEMA).parquet(escape_glob(path))
        seen_paths = folders.narrow(emitted, "relative_path").select("relative_path")
        new_files, count = materialize_counted(
            folders.listing.join(seen_paths, "relative_path", "left_anti")
        )
        batch_size, batches = max_files_per_batch or count, [new_files] if count else []
        if count > batch_size:
            queue = store_as_table(
                with_row_number(new_files, ["last_modified", "relative_path"], "place")
            )
            offsets = range(0, count, batch_size)
            batches = (
                queue.where(f"place > {offset} AND place <= {offset + batch_size}")
                for offset in offsets
            )
        for batch in batches:
            inserts = batch.selectExpr(*new_files.columns, "'INSERT' AS action")
            inserts.write.options(**TASK_COMMIT_OPTIONS).mode("append").parquet(path)
        return count
