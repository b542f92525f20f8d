"""Row numbering, top-N and medians that never sort an unbounded number of rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.operators.partitioning import task_count
from brandreel.runtime import materialize, materialize_counted

# Inputs up to this size are sorted in one partition. Larger ones are range-partitioned across all
# cores, with a bounded number of rows per partition.
FEW_ROWS = 20_000
ROWS_PER_RANGE = 1_000_000
MAX_RANGE_PARTITIONS = 20_000


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a gapless, 1-based row number in the given order. Ties get consecutive numbers.

    The rows are range-partitioned, with a partition count based on the row count. Each partition is
    numbered independently and offset by the sizes of the preceding ones. A row ID is appended to
    the partitioning key, so even duplicate rows can be spread across several partitions.
    """
    materialized, num_rows = materialize_counted(
        rows.withColumn("_id", F.monotonically_increasing_id())
    )
    if num_rows <= FEW_ROWS:
        single_partition = materialized.coalesce(1).sortWithinPartitions(*order_by)
        return single_partition.selectExpr(
            *rows.columns, f"monotonically_increasing_id() + 1 AS {name}"
        )

    num_partitions = min(
        task_count(rows.sparkSession, num_rows, ROWS_PER_RANGE), MAX_RANGE_PARTITIONS
    )
    # Range bounds are sampled, so partition sizes and rows must come from one materialized sort.
    ordered = materialize(
        materialized.repartitionByRange(num_partitions, *order_by, "_id")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_id": F.monotonically_increasing_id(), "_range": F.spark_partition_id()}
        )
    )
    offsets = (
        ordered.groupBy("_range")
        .agg(*named_exprs(size="count(*)", last_id="max(_id)"))
        .selectExpr("_range", "sum(size) OVER (ORDER BY _range) - last_id AS _shift")
    )
    with_offsets = ordered.join(F.broadcast(offsets), "_range")
    return with_offsets.select(*rows.columns, F.expr(f"_id + _shift AS {name}"))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based `position`.

    Spark applies the window group limit in every task before the shuffle, so large groups are cheap.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).where(f"position <= {limit}")


def ranked_counts(rows: DataFrame, column: str) -> DataFrame:
    """Count the non-null values of `column` and rank them by descending frequency."""
    counts = rows.where(f"{column} IS NOT NULL").groupBy(column).count()
    ranked = with_row_number(counts, [F.desc("count"), column], "position")
    return ranked.selectExpr(column, "count", "int(position) AS position")


def median_per_group(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Compute each group's exact `median` of non-null values without collecting it in one task."""
    values = rows.where(f"{value} IS NOT NULL").select(key, value)
    ordered = with_row_number(values, [key, value], "place")
    middle_positions = (
        ordered.groupBy(key)
        .agg(*named_exprs(ends="min(place) + max(place)"))
        .selectExpr("explode(array(ends div 2, (ends + 1) div 2)) AS place")
    )
    middle_values = ordered.join(middle_positions, "place", "left_semi")
    return middle_values.groupBy(key).agg(*named_exprs(median=f"avg({value})"))
