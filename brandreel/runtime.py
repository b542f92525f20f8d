"""Spark session setup and helpers for materializing intermediate results in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from brandreel.functions.measures import named_exprs
from brandreel.sources.filesystem import ManagedDirectory, escape_glob

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Lets AQE split partitions skewed by a hot file path in the combined SQL view's join chain.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, Spark launches one listing task per matched or new media file, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # The streams accept arbitrarily late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics are delivered as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # Capturing the Python call site of every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with `overrides` applied on top of `SESSION_DEFAULTS`."""
    config = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("brandreel").config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="brandreel-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store_as_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Like `materialize`, but write Parquet to get predicate pushdown and size statistics.

    The table is written under `folder` if given, e.g. a `ManagedDirectory` removed after use.
    """
    path = f"{folder or get_shared_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def create_scratch_dir(spark: SparkSession) -> ManagedDirectory:
    """Create a directory for temporary tables under the shared directory."""
    return ManagedDirectory(spark, get_shared_dir(spark))


class IterationTableStore:
    """Stores each iteration's result with `store_as_table`, then deletes the previous one."""

    def __init__(self) -> None:
        self._folder: ManagedDirectory | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._folder = self._folder, create_scratch_dir(rows.sparkSession)
        stored_df = store_as_table(rows, self._folder.path)
        if previous_dir:
            previous_dir.remove()
        return stored_df


def materialize_with_metrics(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: str,
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    materialized_df = store(rows.observe(observation, *named_exprs(**aggregates)))
    return materialized_df, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, total="count(*)")
    return materialized_df, metrics["total"]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
