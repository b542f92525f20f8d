"""Upload prepared media to a stage, rate-limited to avoid overloading the analyses."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from brandreel.functions.measures import named_exprs
from brandreel.functions.paths import get_parent_folder
from brandreel.jobs.catalog import catalog_missing_files
from brandreel.operators.media import upload_files
from brandreel.operators.partitioning import task_count
from brandreel.operators.ranking import with_row_number
from brandreel.pacing import Clock
from brandreel.runtime import materialize, materialize_counted, store_as_table
from brandreel.sources.filesystem import Location
from brandreel.sources.folders import list_folders, list_source
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse

UPLOAD_INTERVAL_S = 30.0
FILES_PER_BATCH = 20

_RELEASES_SCHEMA = "relative_path string, batch bigint, released_at timestamp"


def upload_media(
    warehouse: Warehouse,
    stage: str,
    source: str,
    pattern: str = "*.mp4",
    interval_s: float = UPLOAD_INTERVAL_S,
    *,
    until: float = math.inf,
    batch_files: int = FILES_PER_BATCH,
    clock: Clock = Clock(),
) -> DataFrame:
    """Copy `source` (a file, or a folder's files matching `pattern`) to `stage` and catalog it.

    Files are released in path order, `interval_s` seconds apart. Each batch of `batch_files` files
    is distributed across the executors, which use `clock` to wait for each file's release time, so
    the rate is independent of the executor count and a slow copy does not block the others. A file
    becomes visible in the stage only once fully written, and is cataloged with its batch. No file
    is released after `until`.

    Each batch's release schedule is persisted before the batch starts. After an interruption, a
    rerun resumes one interval after the last uploaded file and never copies or catalogs a file
    twice. A file whose path already exists in the stage is skipped, with an error if sizes differ.

    Returns file_path, size, is_staged, released_at and error for each source file.
    """
    spark = warehouse.spark
    stage_root = warehouse.stage_roots[stage]
    root, files = list_source(spark, source, pattern, recursive=True)
    if f"{stage_root}/".startswith(f"{Location(spark, source).qualified()}/"):
        raise ValueError("The stage must lie outside the folder that is uploaded.")
    Location(spark, stage_root).make_folder()
    releases = Table(spark, f"{warehouse.root}/{stage}_releases", _RELEASES_SCHEMA)

    staged = _refresh_catalog(warehouse, stage, files)
    pending, count = materialize_counted(
        files.join(staged, "relative_path", "left_anti")
    )
    queue = store_as_table(with_row_number(pending, ["relative_path"], "place"))
    [batch_id] = releases.read().selectExpr("coalesce(max(batch), 0)").first()
    uploaded = _get_latest_releases(releases).join(staged, "relative_path")
    [last_release] = uploaded.selectExpr("max(double(released_at))").first()

    offset, failures = 0, queue.selectExpr(
        "relative_path", "string(NULL) AS error"
    ).limit(0)
    while offset < count:
        first_release = (
            clock.now()
            if last_release is None
            else max(clock.now(), last_release + interval_s)
        )
        batch_size = sum(
            first_release + i * interval_s <= until
            for i in range(min(batch_files, count - offset))
        )
        if not batch_size:
            break
        batch_id = batch_id + 1
        last_release = first_release + (batch_size - 1) * interval_s
        release_micros = f"{round(1e6 * first_release)} + (place - {offset + 1}) * {round(1e6 * interval_s)}"
        scheduled = queue.where(
            f"place > {offset} AND place <= {offset + batch_size}"
        ).selectExpr(
            "*",
            f"{batch_id} AS batch",
            f"timestamp_micros({release_micros}) AS released_at",
        )
        releases.append(scheduled)
        uploads = upload_files(
            _partition_round_robin(scheduled, batch_size), root, stage_root, clock
        )
        failures = materialize(failures.union(uploads.where("error IS NOT NULL")))
        clock.wait_until(last_release)
        _refresh_catalog(warehouse, stage, scheduled)
        offset += batch_size
    return _build_upload_report(
        files,
        _list_staged_files(files, stage_root),
        _get_latest_releases(releases),
        failures,
    )


def _partition_round_robin(scheduled: DataFrame, count: int) -> DataFrame:
    """Distribute files round-robin over the available task slots, sorted within each partition."""
    num_partitions = task_count(scheduled.sparkSession, count, count)
    partition_id = (scheduled["place"] % num_partitions).cast("int")
    return scheduled.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "place"
    )


def _refresh_catalog(warehouse: Warehouse, stage: str, files: DataFrame) -> DataFrame:
    """Return the `files` currently in the stage, cataloging any that are new."""
    staged = _list_staged_files(files, warehouse.stage_roots[stage])
    catalog_missing_files(warehouse, stage, staged)
    return staged


def _list_staged_files(files: DataFrame, stage_root: str) -> DataFrame:
    folders = files.select(
        get_parent_folder("relative_path").alias("folder")
    ).distinct()
    listing = list_folders(*materialize_counted(folders), stage_root)
    return listing.join(files, "relative_path", "left_semi")


def _get_latest_releases(releases: Table) -> DataFrame:
    by_file = releases.read().groupBy("relative_path")
    return by_file.agg(*named_exprs(released_at="max_by(released_at, batch)"))


def _build_upload_report(
    files: DataFrame, staged: DataFrame, releases: DataFrame, failures: DataFrame
) -> DataFrame:
    join_key = "relative_path"
    uploaded = staged.selectExpr(join_key, "size AS staged_size").join(
        releases, join_key, "left"
    )
    return (
        files.join(uploaded, join_key, "left")
        .join(failures, join_key, "left")
        .selectExpr(
            *(
                "relative_path AS file_path",
                "size",
                "staged_size <=> size AS is_staged",
                "released_at",
            ),
            "if(staged_size != size, 'The stage has another file at this path', error) AS error",
        )
    )
