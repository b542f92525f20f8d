"""The tables maintained by the jobs: two catalogs and eight result tables under one root path."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from brandreel.analyses import ANALYSES, STAGES, VIDEO, Analysis
from brandreel.runtime import run_concurrently
from brandreel.sources.filesystem import Location
from brandreel.sources.sharded import ShardedTable
from brandreel.sources.table import Table

CHANGES_SCHEMA = (
    "change_id bigint, stage string, relative_path string, size bigint, "
    "last_modified timestamp, action string, captured_at timestamp"
)


class Warehouse:
    """The catalogs, results and stream checkpoints of one media library.

    `stage_roots` maps each stage to its upload directory, which defaults to `<root>/stages/<stage>`.
    For a new warehouse, `shards` sets the number of file path buckets in the catalog and result
    tables. The shard count is persisted and cannot be changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stage_roots: Mapping[str, str] | None = None,
        shards: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        roots = {stage: f"{self.root}/stages/{stage}" for stage in STAGES} | dict(
            stage_roots or {}
        )
        # Stored file references outlive this process, so they must not depend on its working directory.
        self.stage_roots = {
            stage: Location(spark, path).qualified() for stage, path in roots.items()
        }
        self.shards = self._settle_shards(shards)

    def catalog(self, stage: str) -> Table:
        """Return the catalog, one row per upload. `change_id` is the originating change, if any."""
        if stage not in STAGES:
            raise ValueError(f"Unknown stage {stage!r}; expected one of {STAGES}.")
        schema = (
            f"{stage}_file struct<root:string,path:string>, file_path string, file_name string, "
            "file_size_bytes bigint, ingested_at timestamp, change_id bigint"
        )
        return self._table(f"{stage}_catalog", schema)

    def changes(self, stage: str) -> Table:
        """Return a watched stage's change feed, with the catalog generation at capture time."""
        schema = f"{CHANGES_SCHEMA}, catalog_generation int"
        return Table(self.spark, f"{self.root}/{stage}_changes", schema)

    def results(self, analysis: Analysis, stage: str = VIDEO) -> Table:
        """Return the result table for one analysis and stage."""
        if stage not in analysis.stages:
            raise ValueError(
                f"The {analysis.name} analysis does not apply to {stage!r} files."
            )
        name = (
            analysis.table if len(analysis.stages) == 1 else f"{stage}_{analysis.table}"
        )
        return self._table(name, analysis.schema)

    def tables(self) -> list[Table]:
        """Return both catalogs and all eight result tables."""
        results = [
            self.results(analysis, stage)
            for analysis in ANALYSES
            for stage in analysis.stages
        ]
        return [self.catalog(stage) for stage in STAGES] + results

    def tables_of(self, stage: str) -> dict[str, Table]:
        """Return the catalog and result tables of one stage, keyed by library table name."""
        results = {
            analysis.table: self.results(analysis, stage)
            for analysis in ANALYSES
            if stage in analysis.stages
        }
        return {"media_catalog": self.catalog(stage), **results}

    def create_tables(self) -> None:
        """Create any missing tables as empty tables."""
        run_concurrently(
            self.spark, (table.create_if_absent for table in self.tables())
        )

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def _table(self, name: str, schema: str) -> Table:
        if self.shards is None:
            return Table(self.spark, f"{self.root}/{name}", schema)
        return ShardedTable(self.spark, f"{self.root}/{name}", schema, self.shards)

    def _settle_shards(self, requested: int | None) -> int | None:
        stored = next(
            map(int, Location(self.spark, f"{self.root}/shards").entries()), None
        )
        if requested in (None, stored):
            return stored
        if requested < 1:
            raise ValueError("A warehouse needs at least one shard.")
        suffixes = ("_catalog", *(analysis.table for analysis in ANALYSES))
        if stored or any(
            name.endswith(suffixes)
            for name in Location(self.spark, self.root).entries()
        ):
            raise ValueError(
                f"{self.root} has another layout; organize it into a new folder."
            )
        Location(self.spark, f"{self.root}/shards/{requested}").make_folder()
        return requested
