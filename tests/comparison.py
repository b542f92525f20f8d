"""Order-insensitive comparison of Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from brandreel.sources.library import SCHEMAS


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only `columns` if given."""
    selected = df.selectExpr(*columns) if columns else df
    return sort_rows(_to_tuples(selected.toArrow()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def run_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_duckdb(folder, sql)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(value) -> tuple:
    if value is None:
        return (1,)
    if isinstance(value, (list, dict)):
        return (0, repr(value))
    return (0, float(f"{value:.9g}") if isinstance(value, float) else value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
