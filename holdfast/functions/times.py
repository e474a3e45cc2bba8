"""Date and time helpers for `timestamp_ntz` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_timestamp_string(timestamp: Column | str) -> Column:
    """Return the max timestamp as a string to collect. A Python datetime would gain a time zone as a literal."""
    return F.max(timestamp).cast("string")


def timestamp_literal(timestamp_str: str | None) -> Column:
    """Convert a collected `max_timestamp_string` value to a `timestamp_ntz` literal."""
    return F.lit(timestamp_str).cast("timestamp_ntz")


def start_of_day(date: Column) -> Column:
    """Convert a date to a timestamp at 00:00."""
    return date.cast("timestamp_ntz")


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from `start` to a later `end`. For example, 23:00 to 01:00 is 0 days."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def subtract_days(timestamp: Column, days: int) -> Column:
    """Subtract `days` 24-hour periods from a timestamp."""
    return timestamp - F.expr(f"INTERVAL {days} DAYS")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_index(timestamp: Column) -> Column:
    """Return `year * 12 + month`, or 0 for null."""
    return F.coalesce(F.year(timestamp) * 12 + F.month(timestamp), F.lit(0))
