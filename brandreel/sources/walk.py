"""Distributed directory listing that runs on the executors and collects no file names to the driver.

The traversal runs in rounds. Each task lists its directories and descends into subdirectories until
its budget is used up; the rest are redistributed in the next round. A small tree therefore needs a
single task, while a large one uses the whole cluster. Each round is materialized, so losing an
executor reruns only that executor's tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from brandreel.media.files import MediaFile
from brandreel.operators.partitioning import task_count
from brandreel.runtime import materialize_with_metrics, store_as_table

# Per-task budget, in files. Listing a directory takes a separate request, so it counts as many files.
FILES_PER_TASK = 50_000
FILES_PER_FOLDER = 50

# `folder` is '' for the root and otherwise ends in '/'. A null `name` marks an unvisited directory.
_ENTRY_SCHEMA = "folder string, name string, size bigint, modified_s bigint"


def walk_tree(
    spark: SparkSession,
    root: str,
    summarize: Callable[[DataFrame], DataFrame],
    store_in: str | None = None,
) -> DataFrame:
    """List `root` recursively, apply `summarize` and materialize the result in `store_in`.

    `summarize` receives folder, name, size, modified_s and `unvisited`, with all files of a
    directory together. It must preserve the `folder` and `unvisited` columns, and one row for each
    unvisited directory.
    """
    folders_df = create_root_folder_df(spark)
    count = 1
    result_dfs = []
    while count:
        entries_df = _scan_folders(folders_df, count, root, FILES_PER_TASK)
        summary_df, metrics = materialize_with_metrics(
            summarize(entries_df.selectExpr("*", "name IS NULL AS unvisited")),
            partial(store_as_table, folder=store_in),
            unvisited="count_if(unvisited)",
        )
        result_dfs.append(summary_df.where("NOT unvisited").drop("unvisited"))
        folders_df = summary_df.where("unvisited").select("folder")
        count = metrics["unvisited"]
    return reduce(DataFrame.union, result_dfs)


def list_files_in_folders(folders_df: DataFrame, count: int, root: str) -> DataFrame:
    """List files (folder, name, size, modified_s) in the `count` given folders, non-recursively."""
    return _scan_folders(folders_df.select("folder"), count, root, share=0).where(
        "name IS NOT NULL"
    )


def create_root_folder_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).selectExpr("'' AS folder")


def _scan_folders(
    folders_df: DataFrame, count: int, root: str, share: int
) -> DataFrame:
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    folder_cost = FILES_PER_FOLDER
    arrow_type = to_arrow_type(schema)

    def list_entries(start_folders: Iterable[str]) -> Iterator[tuple]:
        queue = deque(start_folders)
        total_cost = folder_cost * len(queue)
        while queue:
            folder = queue.popleft()
            for name, size, modified_s in MediaFile(root, folder).children():
                total_cost += 1
                if size is None and total_cost + folder_cost <= share:
                    queue.append(f"{folder}{name}/")
                    total_cost += folder_cost
                elif size is None:
                    yield f"{folder}{name}/", None, None, None
                elif size:
                    yield folder, name, size, modified_s

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_folders = (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        )
        for rows in batched(list_entries(start_folders), 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    if count > 1:
        folders_per_task = max(FILES_PER_TASK // (4 * FILES_PER_FOLDER), 1)
        num_partitions = task_count(folders_df.sparkSession, count, folders_per_task)
        folders_df = folders_df.repartition(num_partitions, "folder")
    return folders_df.mapInArrow(scan_partition, schema)
