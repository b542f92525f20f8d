"""Change data capture: stream a table's appends, replacements and deletes as signed rows."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brandreel.functions.measures import named_exprs
from brandreel.operators.skew import fits_broadcast
from brandreel.runtime import materialize_counted
from brandreel.sources.filesystem import Location
from brandreel.sources.table import KeyedTable, Table
from brandreel.streaming.running import start


class ChangeBatch(NamedTuple):
    """A micro-batch of changed `rows`, with a `sign` of 1 for inserts and -1 for deletes.

    If `starts_over` is set, the batch is a full snapshot of the table and supersedes all earlier
    batches. This applies to the first batch, and to the batch after a rewrite that recorded no
    changes, such as a compaction.
    """

    rows: DataFrame
    number: int
    starts_over: bool


def stream_table_changes(
    table: Table,
    checkpoint: str,
    handler: Callable[[ChangeBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Pass every change to `table` to `handler`. A replayed batch has the same ID and rows.

    Only new files and commits trigger a batch, and rows left unchanged by a rewrite are not read.
    """
    markers_dir = f"{checkpoint}/followed"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        [latest_gen] = batch_df.selectExpr("max(generation)").first()
        if latest_gen is None:
            return
        # Each marker holds a batch ID, the generation it reached and the last snapshot's generation.
        markers = (
            tuple(map(int, name.split("-")))
            for name in Location(table.spark, markers_dir).entries()
        )
        _, processed_gen, snapshot_gen = max(
            (m for m in markers if m[0] < batch_id), default=(None,) * 3
        )
        changes, is_snapshot = None, False
        if processed_gen is None or latest_gen > processed_gen:
            changes = table.read_changes(processed_gen, latest_gen)
            if is_snapshot := changes is None:
                changes = table.read_as_committed(latest_gen).withColumn(
                    "sign", F.lit(1)
                )
                snapshot_gen = latest_gen
            Location(
                table.spark, f"{markers_dir}/{batch_id}-{latest_gen}-{snapshot_gen}"
            ).make_folder()
        appended = batch_df.where(f"sign = 1 AND generation >= {snapshot_gen}").drop(
            "generation"
        )
        signed_df = appended if changes is None else appended.unionByName(changes)
        handler(ChangeBatch(signed_df, batch_id, is_snapshot))

    appends = table.stream_generations(only_appended=True).withColumn("sign", F.lit(1))
    events = appends.unionByName(table.stream_commits(), allowMissingColumns=True)
    return start(events.writeStream.foreachBatch(process_batch), checkpoint, interval)


def maintain_sums(
    table: Table,
    amounts: Callable[[DataFrame], DataFrame],
    sums: KeyedTable,
    interval: str | None,
) -> StreamingQuery:
    """Incrementally maintain in `sums` the per-key totals of `amounts` over the rows of `table`.

    `amounts` maps signed rows to the columns of `sums`, with each measure multiplied by `sign`.
    """

    def process_batch(batch: ChangeBatch) -> None:
        add_to_sums(sums, amounts(batch.rows), batch)

    return stream_table_changes(table, sums.checkpoint, process_batch, interval)


def add_to_sums(sums: KeyedTable, amounts: DataFrame, batch: ChangeBatch) -> None:
    """Add the signed `amounts` of `batch` to `sums`. Null keys are supported.

    Only keys whose totals change are upserted, with the batch ID as their revision so that replays
    are idempotent. If the changed keys fit in a broadcast, stored rows for other keys are not
    shuffled either.
    """
    stored, keys = sums.read_with_revisions(), sums.keys
    measures = [name for name in stored.columns if name not in (*keys, "revision")]
    sum_exprs = named_exprs(**{name: f"sum({name})" for name in measures})
    retracted = stored.where(F.lit(batch.starts_over))
    deltas = retracted.selectExpr(*keys, *(f"-{name} AS {name}" for name in measures))
    deltas = (
        deltas.union(amounts.select(*keys, *measures)).groupBy(*keys).agg(*sum_exprs)
    )
    net_deltas, num_changed = materialize_counted(
        deltas.where(" OR ".join(f"{name} != 0" for name in measures))
    )
    if not num_changed:
        return
    if fits_broadcast(num_changed):
        changed_keys = F.broadcast(net_deltas.select(F.struct(*keys).alias("touched")))
        join_condition = F.struct(*keys) == F.col("touched")
        stored = sums.newest(
            sums.revisions.read().join(changed_keys, join_condition, "left_semi")
        )
    needs_update = (
        f"any(revision IS NULL) AND coalesce(max(revision), -1) < {batch.number}"
    )
    grouped = stored.unionByName(net_deltas, allowMissingColumns=True).groupBy(*keys)
    sums.upsert(
        grouped.agg(*sum_exprs, *named_exprs(is_due=needs_update)).where("is_due"),
        batch.number,
    )
