"""Partition sizing for workloads where input size underestimates the processing cost."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from brandreel.limits import MIB
from brandreel.sources.filesystem import get_input_bytes, count_input_files

_ROW_GROUP_BYTES = 128 * MIB
_MIN_BYTES_PER_TASK = MIB // 4


def repartition_narrow_scan(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` if its scan has too few row groups to use all cores.

    Compressed JSON is small on disk but slow to parse, and each row group is read by one task. A
    table with at least one file or full row group per core is never shuffled here. A stream does
    not expose its input files, so pass the data stored so far as `source_df` to estimate its size.
    """
    source_df = df if source_df is None else source_df
    if source_df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files = count_input_files(source_df)
    if num_files >= num_cores:
        return df
    input_bytes = get_input_bytes(source_df)
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions <= 2 * num_files or input_bytes >= num_cores * _ROW_GROUP_BYTES:
        return df
    return df.repartition(num_partitions)


def task_count(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return a task count for `num_rows` costly rows that uses all cores and keeps tasks short."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(1, min(num_rows, num_cores), math.ceil(num_rows / rows_per_task))
