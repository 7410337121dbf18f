"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, sequence, trunc, when, window


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per number or date from ``start`` to ``end``, inclusive.

    Produces no rows if ``end`` is before ``start``, where a plain ``sequence`` would count down.
    """
    return explode(when(start <= end, sequence(start, end)))


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def truncate_to_week(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def truncate_to_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a non-null timestamp to the start of its tumbling window of length ``interval``."""
    return window(timestamp, f"{int(interval.total_seconds())} seconds")["start"]


def is_in_date_range(
    timestamp_col: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check that a timestamp is non-null and its date is within the inclusive range.

    The predicate is pushed down to the Parquet scan.
    """
    condition = col(timestamp_col).isNotNull()
    if start_date is not None:
        condition &= col(timestamp_col).cast("date") >= start_date
    if end_date is not None:
        condition &= col(timestamp_col).cast("date") <= end_date
    return condition
