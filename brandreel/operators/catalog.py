"""Build catalog rows from listings and change feeds, and reconcile the catalog against them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.functions.paths import build_file_handle, get_file_name
from brandreel.functions.times import utc_hour
from brandreel.limits import MAX_COMPLETION_BYTES
from brandreel.operators.answers import deduplicate_by_file

CATALOG_COLUMNS = ("file_path", "file_name", "file_size_bytes", "ingested_at")

LISTING_STATE_SCHEMA = (
    "stage string, relative_path string, size bigint, last_modified timestamp, "
    "last_change_id bigint, deleted boolean"
)


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Keep the changes that add a file or a new version of one."""
    return changes.where("action = 'INSERT'")


def filter_supported_changes(changes: DataFrame) -> DataFrame:
    """Keep inserts and deletes, ignoring any other action."""
    return changes.where("action IN ('INSERT', 'DELETE')")


def deduplicate_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Select change_id and `columns`, deduplicating redelivered changes by change_id."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["change_id"]), batch["change_id"])
            )

    df = changes.select("change_id", *columns)
    if df.isStreaming:
        # Streams do not deduplicate before the shuffle, so one task would get every copy of a change.
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates(["change_id"])


def build_catalog_rows(files: DataFrame, stage: str, root: str) -> DataFrame:
    """Build a catalog row for each row of one stage's listing or inserts.

    ingested_at is the file's modification time, so rebuilding the catalog produces the same rows.
    """
    change_id_expr = (
        "change_id" if "change_id" in files.columns else "bigint(NULL) AS change_id"
    )
    catalog = files.withColumn("file_name", get_file_name("relative_path")).selectExpr(
        "relative_path AS file_path",
        "file_name",
        "size AS file_size_bytes",
        "last_modified AS ingested_at",
        change_id_expr,
    )
    return with_file_handles(catalog, stage, root)


def with_file_handles(catalog: DataFrame, stage: str, root: str) -> DataFrame:
    """Prepend a `<stage>_file` column with the handle of each file under the stage's `root`."""
    return catalog.select(
        build_file_handle(root, "file_path").alias(f"{stage}_file"), "*"
    )


def first_uploads(catalog: DataFrame) -> DataFrame:
    """Return the earliest row per path in one stage's catalog, breaking ties by smallest size."""
    return deduplicate_by_file(
        catalog, "min", "ingested_at", "file_size_bytes", "file_name"
    )


def build_listing_state(listing: DataFrame) -> DataFrame:
    """Convert a listing of both stages into the initial state for `apply_changes`."""
    return listing.selectExpr(
        "stage",
        "relative_path",
        "size",
        "last_modified",
        "bigint(NULL) AS last_change_id",
        "false AS deleted",
    )


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge `changes` into the listing state, keeping the highest change_id for each file.

    A deleted file keeps a tombstone row marked `deleted`, so that an older insert arriving in a
    later batch cannot restore it.
    """
    updates = filter_supported_changes(changes).selectExpr(
        "stage",
        "relative_path",
        "size",
        "last_modified",
        "change_id AS last_change_id",
        "action = 'DELETE' AS deleted",
    )
    min_change_id = -(2**63)
    latest_exprs = {
        name: f"max_by({name}, coalesce(last_change_id, {min_change_id}))"
        for name in ("size", "last_modified", "last_change_id", "deleted")
    }
    return (
        state.unionByName(updates)
        .groupBy("stage", "relative_path")
        .agg(*named_exprs(**latest_exprs))
    )


def filter_existing_files(state: DataFrame) -> DataFrame:
    """Return the files in a listing state that are not deleted."""
    return state.where("NOT deleted").drop("deleted")


def changed_versions(
    listing: DataFrame, catalog: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return relative_path and the `old` and `new` versions of each changed file in one stage.

    A version is a struct of last_modified and size, or null if the file does not exist. A file's
    last known version comes from its latest change if that is flagged `is_recent` (made since the
    last catalog rebuild). Otherwise, any version in the catalog counts as known.
    """
    version_expr = "struct(last_modified, size)"
    cataloged_expr = (
        "struct(ingested_at AS last_modified, file_size_bytes AS size) AS cataloged"
    )
    post_change_expr = f"if(action = 'INSERT', {version_expr}, NULL) AS version"
    dfs = [
        listing.selectExpr("relative_path", f"{version_expr} AS new"),
        catalog.selectExpr("file_path AS relative_path", cataloged_expr),
        changes.selectExpr(
            "relative_path",
            f"struct(change_id, is_recent, {post_change_expr}) AS change",
        ),
    ]
    latest_exprs = {name: f"max({name})" for name in ("new", "cataloged", "change")}
    files = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("relative_path", F.coalesce("new", "cataloged"))
        .agg(*named_exprs(**latest_exprs))
        .groupBy("relative_path")
        .agg(*named_exprs(**latest_exprs, is_cataloged="any(new = cataloged)"))
    )
    old_expr = """CASE WHEN change.is_recent THEN change.version
                  WHEN is_cataloged THEN new
                  WHEN new IS NULL AND change IS NOT NULL AND change.version IS NULL THEN NULL
                  ELSE cataloged END AS old"""
    return files.selectExpr("relative_path", old_expr, "new").where("NOT old <=> new")


def first_arrivals(changes: DataFrame) -> DataFrame:
    """Return one catalog row per file, built from its first insert, with an `uploads` count.

    `changes` may be a streaming DataFrame. Rows are deduplicated by change_id.
    """
    columns = ("stage", "relative_path", "size", "last_modified")
    inserts = deduplicate_changes(filter_inserts(changes), *columns)
    return inserts.groupBy("stage", F.expr("relative_path AS file_path")).agg(
        get_file_name("relative_path").alias("file_name"),
        *named_exprs(
            file_size_bytes="min_by(size, change_id)",
            ingested_at="min_by(last_modified, change_id)",
            uploads="count(*)",
        ),
    )


def hourly_arrivals(changes: DataFrame, limit: int = MAX_COMPLETION_BYTES) -> DataFrame:
    """Count inserts, deletes, inserted bytes and files over `limit` bytes per stage and UTC hour.

    `changes` may be a streaming DataFrame. Rows are deduplicated by change_id.
    """
    deduped_df = deduplicate_changes(
        filter_supported_changes(changes), "stage", "captured_at", "action", "size"
    )
    return deduped_df.groupBy("stage", utc_hour("captured_at").alias("hour_start")).agg(
        *named_exprs(
            inserts="count_if(action = 'INSERT')",
            deletes="count_if(action = 'DELETE')",
            inserted_bytes="sum(if(action = 'INSERT', size, 0))",
            oversized=f"count_if(action = 'INSERT' AND size > {limit})",
        )
    )


def reconcile_catalog(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each listed or cataloged file as 'current', 'changed', 'missed' or 'deleted'."""
    listed = listing.selectExpr(
        "stage", "relative_path AS file_path", "size", "last_modified", "true AS listed"
    )
    cataloged = catalog.selectExpr(
        "stage", "file_path", "file_size_bytes", "ingested_at", "false"
    )
    versions = (
        listed.union(cataloged)
        .groupBy("stage", "file_path", "size", "last_modified")
        .agg(*named_exprs(is_listed="any(listed)", uploads="count_if(NOT listed)"))
    )
    status_expr = """CASE WHEN sum(uploads) = 0 THEN 'missed'
                     WHEN NOT any(is_listed) THEN 'deleted'
                     WHEN any(is_listed AND uploads > 0) THEN 'current'
                     ELSE 'changed' END"""
    return versions.groupBy("stage", "file_path").agg(
        *named_exprs(
            status=status_expr,
            catalog_rows="sum(uploads)",
            listed_size="max(if(is_listed, size, NULL))",
        )
    )
