"""Helpers for date keys, durations and local times.

Timestamps are timezone-naive and represent UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    convert_timezone,
    date_format,
    expr,
    floor,
    format_string,
    lit,
    month,
    substring_index,
    when,
    year,
)

REPORT_TIMEZONE = "Europe/Warsaw"
ALL_TIME = "ALL"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC. Naive input is assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ'{timestamp.isoformat()}'")


def date_id(date_col: str) -> Column:
    """Convert a date column to an integer key in YYYYMMDD format."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def year_and_month(date_col: Column | str) -> list[Column]:
    """Extract `year` and `month` columns from a date."""
    return [year(date_col).alias("year"), month(date_col).alias("month")]


def period_names(date_col: Column | str) -> Column:
    """Return an array of the month, year and all-time period labels for a date."""
    return array(
        date_format(date_col, "yyyy-MM"), date_format(date_col, "yyyy"), lit(ALL_TIME)
    )


def to_epoch_minutes(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole minutes since the Unix epoch."""
    return expr(f"bigint({timestamp_col} - TIMESTAMP_NTZ'1970-01-01 00:00:00') div 60")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed from one timestamp column to a later one, rounded half up."""
    return expr(f"bigint({end_col} - {start_col} + INTERVAL '0.5' SECOND)")


def format_local_time(
    timestamp_col: Column | str, timezone: str = REPORT_TIMEZONE
) -> Column:
    """Format a UTC timestamp as YYYY-MM-DD HH:MM:SS in the given time zone."""
    local_time = convert_timezone(lit("UTC"), lit(timezone), timestamp_col)
    return substring_index(local_time.cast("string"), ".", 1)


def duration_text(seconds: Column) -> Column:
    """Format seconds as hh:mm:ss with unbounded hours, or as N/A if null or zero."""
    parts = floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    return when(seconds > 0, format_string("%02d:%02d:%02d", *parts)).otherwise("N/A")
