"""Convert date lists to activity calendars and 32-bit masks, row by row and without a shuffle.

A date's ``age`` is the number of days from it to the snapshot date ``as_of``. Its bit weight is
``2 ** (32 - age)``, so the previous day is the most significant bit and ``as_of`` is excluded.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    date_sub,
    exists,
    explode,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.bits import (
    MASK_WIDTH,
    dates_to_mask,
    mask_to_text,
    power_of_two,
)
from tallyhouse.functions.names import ColumnNames, as_list


def build_activity_calendar(
    snapshot: DataFrame, key: ColumnNames, dates_col: str, as_of: date, days: int = 31
) -> DataFrame:
    """Return one row per entity for each of the ``days`` dates ending on ``as_of``.

    Outputs ``series_date``, ``is_active``, ``age`` and ``weight``, which is 0 on inactive dates.
    """
    _validate_window(days)
    weight = when(col("is_active"), power_of_two(MASK_WIDTH - col("age"))).otherwise(0)
    return (
        snapshot.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("series_date", date_sub(lit(as_of), "age"))
        .withColumn("is_active", array_contains(dates_col, col("series_date")))
        .select(
            *as_list(key), "series_date", "is_active", "age", weight.alias("weight")
        )
    )


def build_activity_mask(
    dates: Column, as_of: date, days: int = 31, include_today: bool = False
) -> Column:
    """Build the activity bitmask for the ``days`` dates ending on ``as_of``.

    ``include_today`` shifts every date one bit to the right to make room for ``as_of`` itself.
    """
    _validate_window(days)
    if include_today:
        return dates_to_mask(dates, lit(as_of), days)
    return dates_to_mask(dates, lit(as_of - timedelta(days=1)), days - 1)


def datelist_to_bitmask(
    snapshot: DataFrame,
    dates_col: str,
    as_of: date,
    days: int = 31,
    include_today: bool = False,
) -> DataFrame:
    """Add the mask ``datelist_int``, its text form ``bits`` and ``dim_is_active`` (any bit set)."""
    mask = build_activity_mask(col(dates_col), as_of, days, include_today)
    return snapshot.withColumn("datelist_int", mask).withColumns(
        {
            "bits": mask_to_text(col("datelist_int")),
            "dim_is_active": col("datelist_int") != 0,
        }
    )


def activity_map_to_bitmask(
    snapshot: DataFrame,
    key: ColumnNames,
    map_col: str,
    category_col: str,
    as_of: date,
    days: int = 31,
    include_today: bool = False,
) -> DataFrame:
    """Return one mask per entity and category active in the ``days`` dates ending on ``as_of``."""
    start_date = as_of - timedelta(days=days - 1)
    entries = snapshot.select(
        *as_list(key), explode(map_col).alias(category_col, "_dates")
    ).filter(exists("_dates", lambda day: day.between(start_date, as_of)))
    return datelist_to_bitmask(entries, "_dates", as_of, days, include_today).drop(
        "_dates"
    )


def _validate_window(days: int) -> None:
    if not 1 <= days <= MASK_WIDTH:
        raise ValueError(f"the window must have 1 to {MASK_WIDTH} days, not {days}")
