"""Read access to the tables of a media library, for reports and as input to jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandreel.analyses import ANALYSES, STAGES, TREND, Analysis
from brandreel.sources.filesystem import Location, escape_glob
from brandreel.sources.table import STREAM_OPTIONS
from brandreel.sources.warehouse import CHANGES_SCHEMA, Warehouse

SCHEMAS = {
    "stage_files": "relative_path string, stage string, size bigint, last_modified timestamp",
    "stage_changes": CHANGES_SCHEMA,
    "media_catalog": (
        "file_path string, stage string, file_name string, file_size_bytes bigint, "
        "ingested_at timestamp"
    ),
    "probed_media": (
        "file_path string, file_size_bytes bigint, audio_codec string, duration_s double"
    ),
    "media_blobs": "relative_path string, last_modified timestamp, content binary",
    "lexicon_terms": "term string, kind string",
    "archive_trend_results": TREND.schema,
    **{analysis.table: analysis.schema for analysis in ANALYSES},
}


class Library:
    """A directory that stores each table in `SCHEMAS` as a `<name>.parquet` file or directory."""

    is_sharded = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        path = escape_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read the table's existing and new Parquet files as a stream."""
        # The file source requires a directory or a glob; the braces turn a single file into a glob.
        pattern = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.options(**(STREAM_OPTIONS | options)).parquet(pattern)

    def catalog(self) -> DataFrame:
        """Return the catalog rows for both stages."""
        return self.read("media_catalog")

    def results(self, analysis: Analysis) -> DataFrame:
        """Return the stored results of one analysis across all its stages."""
        return self.read(analysis.table)

    def stream_results(self, analysis: Analysis, state_dir: str) -> DataFrame:
        """Stream existing and new `results` rows. May persist metadata in `state_dir`."""
        return self.stream(analysis.table)

    def archived_trends(self) -> DataFrame:
        """Return trend results for archived videos, or an empty DataFrame if there is no table."""
        name = "archive_trend_results"
        table_exists = Location(self.spark, f"{self.folder}/{name}.parquet").exists()
        return self.read(name) if table_exists else self.results(TREND).limit(0)

    def results_of(self, analyses: Iterable[Analysis]) -> dict[Analysis, DataFrame]:
        return {analysis: self.results(analysis) for analysis in analyses}


class WarehouseLibrary(Library):
    """A library backed by the live catalog and result tables of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse
        self.is_sharded = warehouse.shards is not None

    def catalog(self) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._catalog_of, STAGES))

    def results(self, analysis: Analysis) -> DataFrame:
        dfs = {
            stage: self.warehouse.results(analysis, stage).read()
            for stage in analysis.stages
        }
        if "stage" in analysis.columns:
            # A literal stage lets Spark prune the other stage's table from the query plan.
            dfs = {
                stage: df.withColumn("stage", F.lit(stage)) for stage, df in dfs.items()
            }
        return reduce(DataFrame.unionByName, dfs.values())

    def stream_results(self, analysis: Analysis, state_dir: str) -> DataFrame:
        tables = (self.warehouse.results(analysis, stage) for stage in analysis.stages)
        return reduce(
            DataFrame.unionByName, (table.stream(state_dir) for table in tables)
        )

    def _catalog_of(self, stage: str) -> DataFrame:
        catalog_df = self.warehouse.catalog(stage).read()
        return catalog_df.selectExpr(
            "file_path",
            f"'{stage}' AS stage",
            "file_name",
            "file_size_bytes",
            "ingested_at",
        )


def open_library(spark: SparkSession, folder: str) -> Library:
    """Open `folder`, which holds either a warehouse or a set of exported Parquet tables."""
    if any(Location(spark, f"{folder}/{stage}_catalog").exists() for stage in STAGES):
        return WarehouseLibrary(Warehouse(spark, folder))
    return Library(spark, folder)


def read_results(
    spark: SparkSession, folder: str, *analyses: Analysis
) -> list[DataFrame]:
    """Read the result tables of `analyses`, in the given order, from the library in `folder`."""
    return list(open_library(spark, folder).results_of(analyses).values())
