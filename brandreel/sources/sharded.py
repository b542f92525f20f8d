"""Tables bucketed by file path, for shuffle-free joins and partial rewrites."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brandreel.sources.filesystem import Location
from brandreel.sources.table import Table

# Extracts a row's shard ID from its Parquet file name, where Spark encodes the bucket ID.
SHARD_ID_EXPR = r"int(regexp_extract(_metadata.file_path, r'_([0-9]+)\.[^/]*$'))"
_GENERATION_EXPR = "int(regexp_extract(_metadata.file_path, '([0-9]+)/[^/]+$'))"


class ShardedTable(Table):
    """A `Table` bucketed by file_path into `shards` buckets.

    Tables with the same shard count can be joined and grouped on file_path without a shuffle. A
    rewrite through `holding` creates a generation containing only the affected shards. Each commit
    therefore lists the active `generations` and, in `since`, each shard's minimum valid generation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        shards: int,
        only: Iterable[int] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.shards = shards
        self._own_shards = set(range(shards) if only is None else only)
        self._shard = f"pmod(hash(file_path), {shards})"

    def holding(self, paths_df: DataFrame) -> ShardedTable:
        shard_ids = [
            row[0] for row in paths_df.selectExpr(self._shard).distinct().collect()
        ]
        return ShardedTable(self.spark, self.path, self.schema, self.shards, shard_ids)

    def create_if_absent(self) -> None:
        """Write a schema-only generation, since Spark writes no files for empty buckets."""
        self._start()
        schema_dir = self._folder(-1)
        if not Location(self.spark, f"{schema_dir}/_SUCCESS").exists():
            self._read([]).write.mode("append").parquet(schema_dir)

    def in_force(self, generation: int) -> str:
        return self._counts(self._layout(generation), "generation", self._shard)

    def sql(self) -> str:
        layouts_sql = f"""SELECT from_json(value, 'generations array<int>, since array<int>') AS it
                      FROM text.`{self._sql_path()}/commits`"""
        latest_sql = "(SELECT max_by(it.{}, array_max(it.generations)) FROM ({}))"
        return f"""SELECT * EXCEPT (generation) FROM parquet.`{self._sql_path()}/rows`
                   WHERE array_contains({latest_sql.format("generations", layouts_sql)}, generation)
                     AND generation >= get({latest_sql.format("since", layouts_sql)}, {self._shard})"""

    def superseded(self) -> list[str]:
        """Return obsolete paths, including a glob for each stale shard of an active generation."""
        layout = self._layout(self.generation())
        active_dirs = {
            self._folder(generation) for generation in (-1, *layout["generations"])
        }
        stale_globs = [
            f"{self._folder(generation)}/*_{shard:05}.*"
            for generation in layout["generations"]
            for shard, min_generation in enumerate(layout["since"])
            if min_generation > generation
        ]
        return [
            *(path for path in super().superseded() if path not in active_dirs),
            *stale_globs,
        ]

    def _read_generation(self, generation: int) -> DataFrame:
        layout = self._layout(generation)
        generation_ids = ",".join(map(str, layout["generations"]))
        pattern = f"{self._glob_path()}/rows/generation={{{generation_ids}}}"
        options = {
            "recursiveFileLookup": "true",
            "pathGlobFilter": _build_shard_glob(self._own_shards),
        }
        with self._as_bucketed(pattern, options) as table_name:
            df = self.spark.table(table_name)
        if len(layout["generations"]) == 1:
            return df
        # A predicate on file paths alone is applied during listing, so no stale file is opened.
        return df.where(self._counts(layout, _GENERATION_EXPR, SHARD_ID_EXPR))

    def _add_rows(
        self, rows: DataFrame, generation: int, options: dict[str, str]
    ) -> None:
        folder = f"{self._glob_path()}/rows/generation={generation}"
        with self._as_bucketed(folder, options) as table_name:
            self._conform(rows).write.insertInto(table_name)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by shard to limit the file count while letting AQE split skewed shards."""
        return rows.selectExpr("*", f"{self._shard} AS _shard").hint(
            "rebalance", "_shard"
        )

    def _commit_text(self, generation: int) -> str:
        layout = self._layout(self.generation())
        min_generations = [
            generation if shard in self._own_shards else previous
            for shard, previous in enumerate(layout["since"])
        ]
        active = [gen for gen in layout["generations"] if gen >= min(min_generations)]
        return json.dumps(
            {"generations": sorted({*active, generation}), "since": min_generations}
        )

    def _layout(self, generation: int | None) -> dict[str, list[int]]:
        if generation is None:
            return {"generations": [], "since": [0] * self.shards}
        return json.loads(
            Location(self.spark, self._commit_file(generation)).read_text()
        )

    def _counts(
        self, layout: dict[str, list[int]], gen_expr: str, shard_expr: str
    ) -> str:
        active, min_gens = (
            ", ".join(map(str, layout[key])) for key in ("generations", "since")
        )
        return f"{gen_expr} IN ({active}) AND {gen_expr} >= get(array({min_gens}), {shard_expr})"

    @contextmanager
    def _as_bucketed(self, pattern: str, options: dict[str, str]) -> Iterator[str]:
        """Temporarily register the files as a table, since bucketing requires catalog metadata."""
        table_name = f"brandreel_{uuid.uuid4().hex}"
        sql_options = (
            f"`{key}` {_quote_sql_literal(value)}"
            for key, value in (options | {"path": pattern}).items()
        )
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet
                OPTIONS ({", ".join(sql_options)})
                CLUSTERED BY (file_path) SORTED BY (file_path) INTO {self.shards} BUCKETS"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _build_shard_glob(shards: Iterable[int]) -> str:
    return f"*_{{{','.join(f'{shard:05}' for shard in sorted(shards))}}}.*"


def _quote_sql_literal(text: str) -> str:
    """Quote `text` as a SQL literal, escaping `$` to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
