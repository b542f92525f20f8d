"""Parquet tables that support appends, atomic overwrites and upserts."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandreel.sources.filesystem import (
    Location,
    escape_glob,
    count_input_files,
    count_unread_files,
)

# By default, Spark's file source skips files much older than the newest one it has seen.
UNLIMITED_FILE_AGE = "365000d"
STREAM_OPTIONS = {
    "maxFileAge": UNLIMITED_FILE_AGE,
    # Cap the micro-batch size so that an interruption during a backlog loses a bounded amount of work.
    "maxBytesPerTrigger": str(8 << 30),
    # Without this, Spark reads a batch's files multiple times if their path contains a bracket.
    "recursiveFileLookup": "true",
}

TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Parquet file name prefixes that record how the rows were written to their generation.
_APPENDED = "part"
_REWRITTEN = "base"
_SWAPPED_IN = "swap"


class RewriteConflictError(RuntimeError):
    """The table changed after a rewrite read it. The old rows and the change remain visible."""


class AppendConflictError(RuntimeError):
    """A rewrite was committed during an append, so some appended rows may not be visible."""


class Table:
    """A Parquet table whose contents can be replaced atomically.

    Rows are stored in `rows/generation=N`. An overwrite writes the next generation before recording
    it in `commits`, so a job can read the table it is overwriting, and an interrupted overwrite
    leaves the old rows visible. Files are never deleted here; `superseded` lists the removable ones.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        return self.generation() is not None

    def generation(self) -> int | None:
        """Return the latest committed generation, or None before the first write."""
        return max(self._committed_generations(), default=None)

    def create_if_absent(self) -> None:
        """Ensure at least one Parquet file exists so that SQL readers can infer the schema."""
        df = self.read()
        if not count_input_files(df):
            self.append(df)

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if the table does not exist."""
        generation = self.generation()
        return (
            self._read([]) if generation is None else self._read_generation(generation)
        )

    def read_as_committed(self, generation: int) -> DataFrame:
        """Return the snapshot as of the commit of `generation`, excluding later appends."""
        is_appended = (
            f"contains(_metadata.file_path, '/generation={generation}/{_APPENDED}-')"
        )
        return self._read_generation(generation).where(f"NOT {is_appended}")

    def read_without_kept(self, generation: int) -> DataFrame:
        """Read the table, skipping the base files `replace` wrote from `rows` for `generation`."""
        is_base_file = (
            f"contains(_metadata.file_path, '/generation={generation}/{_REWRITTEN}-')"
        )
        return self.read().where(f"NOT {is_base_file}")

    def read_changes(
        self, start_generation: int | None, generation: int
    ) -> DataFrame | None:
        """Return signed changes in (`start_generation`, `generation`], or None if incomplete."""
        folders = []
        while start_generation is not None and generation > start_generation:
            folder = self._folder(generation, "changes")
            if not (names := list(Location(self.spark, folder).entries())):
                return None
            folders.append(escape_glob(f"{folder}/{names[0]}"))
            generation = int(names[0].removeprefix("after-"))
        reader = self.spark.read.schema(f"{self.schema.toDDL()}, sign int")
        return reader.parquet(*folders) if generation == start_generation else None

    def origin(self) -> int:
        """Return the latest generation built from scratch rather than from its predecessor."""
        current = self.generation() or 0
        return max(
            (gen for gen in self._generations("origins") if gen <= current), default=0
        )

    def holding(self, paths_df: DataFrame) -> Table:
        """Return the smallest independently replaceable subset covering the given file paths."""
        return self

    def in_force(self, generation: int) -> str:
        """Return a SQL predicate for the `stream_generations` rows visible as of `generation`."""
        return f"generation = {generation}"

    def read_archive(self) -> DataFrame:
        """Return all rows archived by `replace`."""
        return self._read(
            [self._folder(gen, "archive") for gen in self._archiving_generations()]
        )

    def stream_commits(self) -> DataFrame:
        """Stream each `generation` number as it is committed."""
        reader = self.spark.readStream.options(**STREAM_OPTIONS)
        commits_df = reader.text(escape_glob(f"{self.path}/commits"))
        return commits_df.selectExpr("int(_metadata.file_name) AS generation")

    def stream_generations(self, only_appended: bool = False) -> DataFrame:
        """Stream all written or appended rows, visible or not, with a `generation` column."""
        self._start()
        reader = self.spark.readStream.schema(self.schema).options(**STREAM_OPTIONS)
        if only_appended:
            reader = reader.option("pathGlobFilter", f"{_APPENDED}-*")
        generation_expr = "regexp_extract(_metadata.file_path, '([0-9]+)/[^/]+$')"
        df = reader.parquet(escape_glob(f"{self.path}/rows"))
        return df.selectExpr("*", f"int({generation_expr}) AS generation")

    def stream(self, state_dir: str) -> DataFrame:
        """Stream the current snapshot and all subsequent appends.

        A stream cannot retract rows it has processed, so it fails once the table is overwritten.
        The generation is pinned in `state_dir`, so a restarted stream fails as well.
        """
        df = self.stream_generations()
        pin_dir = f"{state_dir}/_sources/{posixpath.basename(self.path)}"
        if not Location(self.spark, pin_dir).entries():
            Location(self.spark, f"{pin_dir}/{self.generation()}").create("")
        [pinned] = Location(self.spark, pin_dir).entries()
        rewrite_error = F.raise_error(
            f"{self.path} was rewritten; start again with a new output."
        )
        is_visible = F.when(
            F.expr(f"generation <= {pinned}"), F.expr(self.in_force(int(pinned)))
        )
        return df.where(is_visible.otherwise(rewrite_error)).drop("generation")

    def staging(self, name: str, schema: str) -> Table:
        """Return a staging table for the next `replace`, after which it starts empty again."""
        return Table(self.spark, self.staging_path(name), schema)

    def staging_path(self, name: str) -> str:
        return f"{self._folder(self.generation() or 0, 'staged')}/{name}"

    def sql(self) -> str:
        """Return a SQL query that resolves the current snapshot each time it runs."""
        path = self._sql_path()
        return f"""SELECT * EXCEPT (generation) FROM parquet.`{path}/rows`
                   WHERE generation = (SELECT max(int(value)) FROM text.`{path}/commits`)"""

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, matching columns by name, and create the table if it does not exist.

        Each task's output is committed as soon as the task finishes. A failed job therefore keeps
        its completed work and leaves no pending output that a later job could commit by mistake.
        """
        generation = self._start()
        self._add_rows(rows, generation, TASK_COMMIT_OPTIONS)
        if self.generation() != generation:
            raise AppendConflictError(
                f"{self.path} was rewritten during an append; run the job again."
            )

    def replace(
        self,
        rows: DataFrame,
        archived_df: DataFrame | None = None,
        source: DataFrame | None = None,
        changes_df: DataFrame | None = None,
        added_df: DataFrame | None = None,
    ) -> int:
        """Overwrite the table with `rows` and archive `archived_df` in a single atomic commit.

        If `rows` derives from a `read` of this table (detected automatically or passed as
        `source`), the write is rejected if the table has changed since that read. `changes_df`
        holds the deleted and inserted rows, with a `sign` of -1 or 1; without it, downstream
        streams recompute from scratch. `added_df` is written alongside `rows` in separate Parquet
        files. Returns the new generation.
        """
        previous = self.generation()
        generation = self._next_generation()
        if source is None and previous is not None and self._is_read_by(rows):
            source = rows
        Location(self.spark, f"{self._folder(generation)}/_claimed").create("")
        for df, prefix in ((rows, _REWRITTEN), (added_df, _SWAPPED_IN)):
            if df is not None:
                self._add_rows(
                    self._arrange(df), generation, {"mapreduce.output.basename": prefix}
                )
        if archived_df is not None:
            self._conform(archived_df).write.parquet(
                self._folder(generation, "archive")
            )
        if changes_df is not None and previous is not None:
            folder = f"{self._folder(generation, 'changes')}/after-{previous}"
            self._conform(changes_df, "sign").write.parquet(folder)

        def has_new_files(gen: int | None) -> bool:
            should_check = source is not None and gen is not None
            return (
                should_check
                and count_unread_files(self._read_generation(gen), source) > 0
            )

        if self.generation() != previous or has_new_files(previous):
            raise RewriteConflictError(
                f"{self.path} changed while it was being rewritten."
            )
        if source is None:
            Location(self.spark, self._folder(generation, "origins")).make_folder()
        self._commit(generation)
        # An append checks for a new commit after writing, so at least one side detects the race.
        if has_new_files(previous):
            raise AppendConflictError(
                f"Rows were appended to {self._folder(previous)} too late."
            )
        return generation

    def superseded(self) -> list[str]:
        """Return the directories and commit files of old generations that no new reader needs."""
        current = self.generation() or 0
        subdirs = ("rows", "staged", "changes")
        folders = [
            (gen, subdir)
            for subdir in subdirs
            for gen in self._generations(subdir)
            if gen < current
        ]
        commits = set(self._committed_generations()) - {
            current,
            *self._archiving_generations(),
        }
        return [
            *(self._folder(*args) for args in folders),
            *map(self._commit_file, sorted(commits)),
        ]

    def _start(self) -> int:
        """Return the current generation, committing an empty one if none exists."""
        generation = self.generation()
        if generation is None:
            generation = self._next_generation()
            Location(self.spark, self._folder(generation)).make_folder()
            self._commit(generation)
        return generation

    def _is_read_by(self, rows: DataFrame) -> bool:
        stored_df = self._read([self._folder(gen) for gen in self._generations("rows")])
        return count_unread_files(stored_df, rows) < count_input_files(stored_df)

    def _read_generation(self, generation: int) -> DataFrame:
        return self._read([self._folder(generation)])

    def _add_rows(
        self, rows: DataFrame, generation: int, options: dict[str, str]
    ) -> None:
        writer = self._conform(rows).write.options(**options)
        writer.mode("append").parquet(self._folder(generation))

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_columns = ", ".join(f"NULL AS `{name}`" for name in self.schema.names)
            return self._conform(self.spark.sql(f"SELECT {null_columns} LIMIT 0"))
        return self.spark.read.schema(self.schema).parquet(*map(escape_glob, folders))

    def _commit(self, generation: int) -> None:
        Location(self.spark, self._commit_file(generation)).publish(
            self._commit_text(generation)
        )

    def _commit_text(self, generation: int) -> str:
        return str(generation)

    def _glob_path(self) -> str:
        return escape_glob(Location(self.spark, self.path).qualified())

    def _sql_path(self) -> str:
        return self._glob_path().replace("`", "``")

    def _commit_file(self, generation: int) -> str:
        return f"{self.path}/commits/{generation}"

    def _committed_generations(self) -> list[int]:
        commits = Location(self.spark, f"{self.path}/commits").entries()
        return sorted(
            int(name) for name, size in commits.items() if name.isdigit() and size
        )

    def _archiving_generations(self) -> list[int]:
        return sorted(
            {*self._generations("archive")} & {*self._committed_generations()}
        )

    def _next_generation(self) -> int:
        return max(self._generations("rows"), default=-1) + 1

    def _generations(self, subdir: str) -> list[int]:
        names = Location(self.spark, f"{self.path}/{subdir}").entries()
        return sorted(
            int(name.split("=")[1]) for name in names if name.startswith("generation=")
        )

    def _folder(self, generation: int, subdir: str = "rows") -> str:
        return f"{self.path}/{subdir}/generation={generation}"

    def _conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        dtypes = {
            f"`{column.name}`": column.dataType.simpleString() for column in self.schema
        }
        casts = (f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items())
        return rows.selectExpr(*casts, *extra_columns)


def write_table(rows: DataFrame, path: str) -> Table:
    """Create or replace the table at `path` with `rows`."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table


class KeyedTable:
    """A merge-on-read table with one current row per key, maintained by streaming upserts.

    An upsert appends only the changed rows with a revision number, and readers select the latest
    revision per key. Write cost is thus proportional to the changes, and batch replays are
    idempotent. The table is compacted every `fold_every` revisions to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold_every: int = 100,
    ):
        self.path = path.rstrip("/")
        self.revisions = Table(spark, path, f"{schema}, revision bigint")
        self.keys = list(keys)
        self.fold_every = fold_every

    @property
    def checkpoint(self) -> str:
        """Checkpoint location of the writing stream, whose batch IDs are this table's revisions."""
        return f"{self.path}/checkpoint"

    def read(self) -> DataFrame:
        return self.read_with_revisions().drop("revision")

    def next_revision(self) -> int:
        return (
            self.revisions.read()
            .selectExpr("coalesce(max(revision) + 1, 0)")
            .first()[0]
        )

    def upsert(self, rows: DataFrame, revision: int) -> None:
        self.revisions.append(rows.withColumn("revision", F.lit(revision)))
        if (revision + 1) % self.fold_every == 0:
            self.revisions.replace(self.read_with_revisions())

    def read_with_revisions(self) -> DataFrame:
        return self.newest(self.revisions.read())

    def newest(self, revisions_df: DataFrame) -> DataFrame:
        """Return the row with the highest revision for each key."""
        latest_row = F.expr("max_by(struct(*), revision) AS newest")
        return revisions_df.groupBy(*self.keys).agg(latest_row).select("newest.*")
