"""Distributed listing of media folders on the executors. File contents are never read.

Empty files are skipped, as are paths with a segment starting with '_' or '.', which hold
in-progress uploads and tool artifacts. Each listing is materialized, so it is a stable snapshot.
Roots accessible only through Hadoop connectors fall back to Spark's file index, which holds the
file names on the driver.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.functions.paths import get_parent_folder, is_hidden, get_file_name
from brandreel.media.files import MediaFile
from brandreel.operators.skew import lookup_join
from brandreel.runtime import store_as_table
from brandreel.sources.filesystem import Location, escape_glob, glob_to_regex
from brandreel.sources.walk import (
    list_files_in_folders,
    create_root_folder_df,
    walk_tree,
)


def list_media(
    spark: SparkSession, root: str, pattern: str = "*", store_in: str | None = None
) -> DataFrame:
    """Recursively list relative_path, size and last_modified of files whose name matches `pattern`.

    Raises if `root` does not exist, since an empty listing would look like all files were deleted.
    """
    predicate = F.col("unvisited") | _matches_glob(spark, pattern)
    return _to_listing(
        _summarize_tree(spark, root, lambda entries: entries.where(predicate), store_in)
    )


def glob_media(spark: SparkSession, folder: str, pattern: str = "*.mp4") -> DataFrame:
    """Like `list_media`, but non-recursive. Returns an empty DataFrame if nothing matches."""
    return list_folders(create_root_folder_df(spark), 1, folder, pattern)


def list_source(
    spark: SparkSession, source: str, pattern: str, recursive: bool
) -> tuple[str, DataFrame]:
    """Return the root and listing for a single file, or for a folder's files matching `pattern`."""
    location = Location(spark, source)
    root = _resolve_existing_root(spark, source)
    if location.is_file():
        root, name = posixpath.split(root)
        return root, glob_media(spark, root, escape_glob(name))
    return root, (list_media if recursive else glob_media)(spark, root, pattern)


def list_folders(
    folders: DataFrame,
    folder_count: int,
    root: str,
    pattern: str = "*",
    store_in: str | None = None,
) -> DataFrame:
    """Like `list_media`, but list only the files directly in each of `folders` under `root`.

    `folder_count` is the number of rows in `folders`. Each `folder` value is '' for the root and
    otherwise ends in '/'. A folder that does not exist produces no rows.
    """
    spark = folders.sparkSession
    root = _resolve_existing_root(spark, root)
    if MediaFile(root, "").is_reachable():
        files = list_files_in_folders(folders, folder_count, root)
    else:
        indexed_files = _read_file_index(spark, root)
        files = lookup_join(
            indexed_files, folders, ["folder"], "left_semi", lookup_rows=folder_count
        )
    return _to_listing(
        store_as_table(files.where(_matches_glob(spark, pattern)), store_in)
    )


def compute_folder_digests(
    spark: SparkSession, root: str, store_in: str | None = None
) -> DataFrame:
    """Return folder, files, bytes and `digest` for each folder in which `list_media` finds files.

    The digest covers the names, sizes and modification times of the files directly in the folder.
    It is computed in the listing task, so only one row per folder is shuffled or stored.
    """
    return _summarize_tree(
        spark, root, lambda entries: _aggregate_digests(entries, "unvisited"), store_in
    )


def compute_listing_digests(listing: DataFrame, *keys: str) -> DataFrame:
    """Like `compute_folder_digests`, but for an existing `listing`, grouped by folder and `keys`."""
    files = listing.select(
        *keys,
        *(
            get_parent_folder("relative_path").alias("folder"),
            get_file_name("relative_path").alias("name"),
        ),
        *named_exprs(size="size", modified_s="unix_seconds(last_modified)"),
    )
    return _aggregate_digests(files, *keys)


def _aggregate_digests(files: DataFrame, *keys: str) -> DataFrame:
    digest_expr = "count(name) || ':' || hex(bit_xor(xxhash64(name, size, modified_s)))"
    aggregates = named_exprs(files="count(name)", bytes="sum(size)", digest=digest_expr)
    return files.groupBy("folder", *keys).agg(*aggregates)


def _summarize_tree(
    spark: SparkSession, root: str, summarize: Callable, store_in: str | None
) -> DataFrame:
    root = _resolve_existing_root(spark, root)
    if MediaFile(root, "").is_reachable():
        return walk_tree(spark, root, summarize, store_in)
    entries = _read_file_index(spark, root).withColumn("unvisited", F.lit(False))
    return store_as_table(summarize(entries).drop("unvisited"), store_in)


def _resolve_existing_root(spark: SparkSession, root: str) -> str:
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"The folder {root} does not exist.")
    return location.qualified()


def _read_file_index(spark: SparkSession, root: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    relative_path = F.substr("path", F.lit(len(root.rstrip("/")) + 2))
    files = reader.load(escape_glob(root)).where(
        (F.col("length") > 0) & ~is_hidden(relative_path)
    )
    entries = files.select(
        *(
            get_parent_folder(relative_path).alias("folder"),
            get_file_name(relative_path).alias("name"),
        ),
        *named_exprs(size="length", modified_s="unix_seconds(modificationTime)"),
    )
    # Coalesce because Spark plans one task per 128 MB of media even though no content is read.
    return entries.coalesce(spark.sparkContext.defaultParallelism)


def _matches_glob(spark: SparkSession, pattern: str) -> Column:
    return F.rlike("name", F.lit(glob_to_regex(spark, pattern)))


def _to_listing(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "folder || name AS relative_path",
        "size",
        "timestamp_seconds(modified_s) AS last_modified",
    )
