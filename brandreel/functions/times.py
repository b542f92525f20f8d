"""Duration parsing, and UTC timestamp truncation that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_week(timestamp: str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: str) -> Column:
    """Return the UTC month of a timestamp as 'YYYY-MM'."""
    return F.substring(utc_day(timestamp).cast("string"), 1, 7)


def parse_duration_seconds(duration: str) -> Column:
    """Parse an 'M:SS' or 'H:MM:SS' duration into seconds. Return null for any other format."""
    return F.expr(
        rf"""CASE WHEN trim({duration}) RLIKE r'^[0-9]{{1,3}}(:[0-5][0-9]){{1,2}}\z'
                  THEN reduce(split(trim({duration}), ':'), 0L, (sum, part) -> sum * 60 + int(part))
             END"""
    )
