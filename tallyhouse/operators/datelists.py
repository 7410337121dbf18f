"""Activity history as date lists and as maps from category to date list.

Events are deduplicated to distinct days before aggregation, so list size is bounded by the date
range regardless of an entity's event volume. Each model has a backfill, which computes a whole
range in one query, and an incremental step, which adds one day to the previous snapshot. Steps
merge by set union, so they are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_from_unix_date,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    reverse,
    sort_array,
    struct,
    transform_values,
    unix_date,
)

from tallyhouse.functions.arrays import sorted_union
from tallyhouse.functions.dates import explode_range, is_in_date_range
from tallyhouse.functions.names import ColumnNames, as_list

MergeStrategy = Literal["union", "keep_first"]


@dataclass(frozen=True)
class DateListModel:
    """Date list config: ``dates`` holds the distinct dates of ``timestamp`` for each ``key``."""

    key: str
    timestamp: str
    dates: str
    newest_first: bool = False


@dataclass(frozen=True)
class ActivityMapModel:
    """Activity map config: for each ``key``, ``activity`` maps ``category`` to ascending dates.

    Categories come from a dimension table, with ``on`` as the join key. With ``merge="keep_first"``
    each list holds only the date on which the category was first seen.
    """

    key: str
    timestamp: str
    on: str
    category: str
    activity: str
    merge: MergeStrategy = "union"

    def __post_init__(self) -> None:
        if self.merge not in ("union", "keep_first"):
            raise ValueError(
                f"merge must be 'union' or 'keep_first', not {self.merge!r}"
            )

    def kept(self, dates: Column) -> Column:
        return dates if self.merge == "union" else F.slice(dates, 1, 1)


def active_days(
    events: DataFrame,
    key: ColumnNames,
    timestamp: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return distinct, non-null ``key`` and ``date`` combinations for events in a date range."""
    filtered_events = events.filter(is_in_date_range(timestamp, start, end))
    for name in as_list(key):
        filtered_events = filtered_events.filter(isnotnull(name))
    return filtered_events.select(
        *as_list(key), col(timestamp).cast("date").alias("date")
    ).distinct()


def datelists(
    events: DataFrame,
    model: DateListModel,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one row per entity with all its active dates in a date range."""
    dates = sort_array(collect_list("date"), asc=not model.newest_first)
    days = active_days(events, model.key, model.timestamp, start, end)
    return days.groupBy(model.key).agg(dates.alias(model.dates))


def datelist_backfill(
    events: DataFrame,
    model: DateListModel,
    start: date,
    end: date,
    emit_from: date | None = None,
) -> DataFrame:
    """Build daily snapshots for each entity from its first event in the range through ``end``.

    Total output size is quadratic in the range length; ``emit_from`` skips earlier snapshots.
    """
    return datelist_snapshots(
        datelists(events, model, start, end), model, emit_from or start, end
    )


def datelist_snapshots(
    lists: DataFrame, model: DateListModel, first: date, last: date
) -> DataFrame:
    """Expand ``lists`` as of ``last`` into daily snapshots from ``first``, without a shuffle."""
    lists = lists.select(model.key, sort_array(model.dates).alias("_days"))
    cumulative_dates = F.slice("_days", 1, col("_index") + 1)
    ordered_dates = (
        reverse(cumulative_dates) if model.newest_first else cumulative_dates
    )
    return _build_daily_snapshots(
        lists, model.key, model.dates, ordered_dates, first, last
    )


def merge_datelists(
    stored: DataFrame, arrived: DataFrame, model: DateListModel
) -> DataFrame:
    """Merge stored and incoming date lists by set union for each entity."""
    merged = sorted_union(
        col("_stored"), col("_arrived"), descending=model.newest_first
    )
    joined = _full_join_updates(stored, arrived, model.key, model.dates)
    return joined.select(model.key, merged.alias(model.dates))


def datelist_step(
    previous: DataFrame, events: DataFrame, model: DateListModel, day: date
) -> DataFrame:
    """Build the snapshot for ``day`` from the previous snapshot and only that day's events."""
    daily_activity = active_days(events, model.key, model.timestamp, day, day)
    updates = daily_activity.withColumn(model.dates, array("date"))
    return merge_datelists(previous, updates, model).withColumn("date", lit(day))


def build_category_datelists(
    events: DataFrame,
    dimension: DataFrame,
    model: ActivityMapModel,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one row per entity and category with its active ``dates`` in a date range.

    An event counts toward every category it matches in the dimension table. Unmatched events
    are dropped.
    """
    categories = dimension.select(model.on, model.category).dropna().distinct()
    return (
        active_days(events, [model.key, model.on], model.timestamp, start, end)
        .join(categories, model.on)
        .groupBy(model.key, model.category)
        .agg(model.kept(sort_array(collect_set("date"))).alias("dates"))
    )


def activity_maps(
    events: DataFrame,
    dimension: DataFrame,
    model: ActivityMapModel,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one row per entity with a map from category to active dates in a date range."""
    entries = sort_array(collect_list(struct(model.category, "dates")))
    return (
        build_category_datelists(events, dimension, model, start, end)
        .groupBy(model.key)
        .agg(map_from_entries(entries).alias(model.activity))
    )


def build_daily_activity_map(
    events: DataFrame, dimension: DataFrame, model: ActivityMapModel, day: date
) -> DataFrame:
    """Build single-day activity maps for the entities active on ``day``."""
    return activity_maps(events, dimension, model, day, day).withColumn(
        "date", lit(day)
    )


def activity_map_backfill(
    events: DataFrame,
    dimension: DataFrame,
    model: ActivityMapModel,
    start: date,
    end: date,
    emit_from: date | None = None,
) -> DataFrame:
    """Build daily snapshots like ``datelist_backfill``, with a cumulative activity map per row."""
    maps = activity_maps(events, dimension, model, start, end)
    return activity_map_snapshots(maps, model, emit_from or start, end)


def activity_map_snapshots(
    maps: DataFrame, model: ActivityMapModel, first: date, last: date
) -> DataFrame:
    """Expand ``maps`` as of ``last`` into daily snapshots from ``first``, without a shuffle."""
    all_active_dates = sort_array(array_distinct(flatten(map_values(model.activity))))
    maps = maps.withColumn("_days", all_active_dates)
    activity_to_date = transform_values(
        model.activity, lambda _, dates: F.filter(dates, lambda day: day <= col("_day"))
    )
    snapshot_map = map_filter(activity_to_date, lambda _, dates: array_size(dates) > 0)
    return _build_daily_snapshots(
        maps, model.key, model.activity, snapshot_map, first, last
    )


def merge_activity_maps(
    stored: DataFrame, arrived: DataFrame, model: ActivityMapModel
) -> DataFrame:
    """Merge stored and incoming activity maps for each entity and category."""
    old, new = col("_stored"), col("_arrived")
    merged = map_zip_with(
        old, new, lambda _, left, right: model.kept(sorted_union(left, right))
    )
    joined = _full_join_updates(stored, arrived, model.key, model.activity)
    return joined.select(model.key, coalesce(merged, old, new).alias(model.activity))


def activity_map_step(
    previous: DataFrame,
    events: DataFrame,
    dimension: DataFrame,
    model: ActivityMapModel,
    day: date,
) -> DataFrame:
    """Build the snapshot for ``day`` from the previous snapshot and only that day's events."""
    daily_activity = build_daily_activity_map(events, dimension, model, day)
    return merge_activity_maps(previous, daily_activity, model).withColumn(
        "date", lit(day)
    )


def _full_join_updates(
    stored: DataFrame, arrived: DataFrame, key: str, column: str
) -> DataFrame:
    return stored.select(key, col(column).alias("_stored")).join(
        arrived.select(key, col(column).alias("_arrived")), key, "full"
    )


def _build_daily_snapshots(
    entities: DataFrame, key: str, name: str, state: Column, first: date, last: date
) -> DataFrame:
    """Compute ``state`` on each of an entity's active ``_days`` and forward-fill the gaps.

    ``state`` may reference the active ``_day`` and its ``_index``.
    """
    next_active_day = get("_days", col("_index") + 1)
    valid_from = unix_date(greatest("_day", lit(first)))
    valid_to = coalesce(unix_date(next_active_day) - 1, unix_date(lit(last)))
    return (
        entities.select("*", posexplode("_days").alias("_index", "_day"))
        .filter(valid_from <= valid_to)
        .select(
            key, state.alias(name), valid_from.alias("_from"), valid_to.alias("_until")
        )
        .select(key, name, explode_range(col("_from"), col("_until")).alias("date"))
        .withColumn("date", date_from_unix_date("date"))
    )
