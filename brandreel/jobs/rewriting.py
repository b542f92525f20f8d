"""Replace or delete the rows of selected files, to correct or purge their results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.operators.skew import lookup_join
from brandreel.sources.table import RewriteConflictError, Table

MAX_ATTEMPTS = 3


def replace_file_rows(
    table: Table,
    files: DataFrame,
    file_count: int,
    replacements: DataFrame | None = None,
    archive: bool = False,
) -> DataFrame:
    """Atomically delete all rows for `files` from `table` and insert `replacements`.

    The replacements must belong to the same files. With `archive`, deleted rows are moved to the
    table's archive. For a sharded table, only the affected shards are read and written. Deletes and
    inserts are recorded for downstream streams. A concurrent append triggers a retry that includes
    the new rows, and `RewriteConflictError` is raised only after `MAX_ATTEMPTS` attempts.

    Returns a read of the table that includes all rows for `files` and skips the retained rows.
    """
    if not file_count:
        return table.read().limit(0)
    paths = files.select("file_path")
    affected_shards = table.holding(paths)
    for attempts_left in reversed(range(MAX_ATTEMPTS)):
        snapshot = affected_shards.read()
        retained, deleted = (
            lookup_join(snapshot, paths, ["file_path"], how, lookup_rows=file_count)
            for how in ("left_anti", "left_semi")
        )
        changes = deleted.withColumn("sign", F.lit(-1))
        if replacements is not None:
            inserted = replacements.select(*snapshot.columns)
            changes = changes.unionByName(inserted.withColumn("sign", F.lit(1)))
        try:
            generation = affected_shards.replace(
                retained, deleted if archive else None, snapshot, changes, replacements
            )
            return affected_shards.read_without_kept(generation)
        except RewriteConflictError:
            if not attempts_left:
                raise
