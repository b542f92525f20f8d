"""Builders for small test tables and media files. All data is synthetic."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import Analysis
from brandreel.jobs import ledger
from brandreel.sources.library import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(hours: float = 0) -> datetime:
    """Return the timestamp `hours` after 00:00 UTC on Monday, 5 January 2026."""
    return datetime(2026, 1, 5, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or the name of a library table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_result_row(
    analysis: Analysis, path: str, answer, hours: float = 0, stage="video"
) -> tuple:
    """Build a result table row. `answer` is serialized as JSON unless it is a string or None."""
    values = {
        "file_path": path,
        "stage": stage,
        "file_name": path.rpartition("/")[2],
        "ingested_at": timestamp_at(hours),
        analysis.document: (
            answer if isinstance(answer, str | None) else json.dumps(answer)
        ),
        analysis.stamp: timestamp_at(hours),
    }
    return tuple(values[name] for name in analysis.columns)


def results(spark: SparkSession, analysis: Analysis, *rows: tuple) -> DataFrame:
    return make_df(
        spark, analysis.table, (make_result_row(analysis, *row) for row in rows)
    )


def listing(spark: SparkSession, *paths: str) -> DataFrame:
    """Build a listing of 100-byte files with modification times one hour apart."""
    schema = "relative_path string, size bigint, last_modified timestamp"
    return make_df(
        spark,
        schema,
        ((path, 100, timestamp_at(hour)) for hour, path in enumerate(paths)),
    )


def make_change_row(
    change_id: int, path: str, action="INSERT", stage="video", size=100, hours=0.0
) -> tuple:
    return (
        change_id,
        stage,
        path,
        size,
        timestamp_at(hours),
        action,
        timestamp_at(hours),
    )


def write_library(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every library table as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_parquet_file(folder: Path, name: str, rows: Iterable[tuple]) -> None:
    """Append a Parquet file to a table that is used as a streaming source."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows),
        table_dir / f"{len(os.listdir(table_dir))}.parquet",
    )


def write_tree(
    root: Path, files: Mapping[str, bytes], modified_at: datetime | None = None
) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        if modified_at:
            os.utime(root / name, (modified_at.timestamp(), modified_at.timestamp()))
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    """Read every file under `root`, including hidden files but excluding the job output ledger."""
    files = (
        path
        for path in root.rglob("*")
        if path.is_file() and ledger.FOLDER not in path.parts
    )
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def wav(
    samples: bytes, bits=16, channels=1, rate=8000, tag=1, before_data=b""
) -> bytes:
    frame_bytes = channels * bits // 8
    fmt_chunk = struct.pack(
        "<IHHIIHH", 16, tag, channels, rate, rate * frame_bytes, frame_bytes, bits
    )
    body = (
        b"WAVEfmt "
        + fmt_chunk
        + before_data
        + b"data"
        + struct.pack("<I", len(samples))
        + samples
    )
    return b"RIFF" + struct.pack("<I", len(body)) + body
