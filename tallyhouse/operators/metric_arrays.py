"""Reduced fact tables: one array of daily values per month, where position i represents day i.

Events are aggregated per entity and day first, so no array or group exceeds 31 values. Loads write
to a day's position instead of appending, so days can be reloaded or loaded out of order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    dayofmonth,
    expr,
    get,
    greatest,
    ifnull,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.dates import (
    explode_range,
    truncate_to_month,
    is_in_date_range,
)
from tallyhouse.functions.names import ColumnNames, alias_columns, as_list


@dataclass(frozen=True)
class MetricModel:
    """Defines monthly arrays per non-null ``key``. ``metrics`` are daily Column or SQL aggregates.

    The ``long`` layout has one row per metric, with ``metric_name`` and ``metric_array``. The
    ``wide`` layout has an array column named after each metric. If ``pad`` is false, an array
    starts on the entity's first active day of the month and positions no longer map to days.
    """

    key: str
    timestamp: str
    metrics: Mapping[str, Column | str]
    layout: Literal["long", "wide"] = "long"
    pad: bool = True

    def __post_init__(self) -> None:
        if self.layout not in ("long", "wide"):
            raise ValueError(f"layout must be 'long' or 'wide', not {self.layout!r}")

    @property
    def row_key(self) -> list[str]:
        return [
            self.key,
            "month_start",
            *(["metric_name"] if self.layout == "long" else []),
        ]

    @property
    def arrays(self) -> list[str]:
        return ["metric_array"] if self.layout == "long" else list(self.metrics)

    def with_metrics(self, **metrics: Column | str) -> MetricModel:
        return replace(self, metrics={**self.metrics, **metrics})


def compute_daily_metrics(
    events: DataFrame,
    model: MetricModel,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate events to one row per entity and ``date``, with a column for each metric."""
    metrics = [
        (expr(metric) if isinstance(metric, str) else metric).alias(name)
        for name, metric in model.metrics.items()
    ]
    return (
        events.filter(
            is_in_date_range(model.timestamp, start, end) & isnotnull(model.key)
        )
        .groupBy(model.key, col(model.timestamp).cast("date").alias("date"))
        .agg(*metrics)
    )


def metric_array_backfill(
    events: DataFrame, model: MetricModel, start: date | None, end: date
) -> DataFrame:
    """Build arrays for every month with events, through the earlier of month end and ``end``."""
    first_day = lit(1) if model.pad else array_min(map_keys("_days"))
    positions = sequence(first_day, month_length(lit(end)))

    def build_array(name: str) -> Column:
        return transform(
            positions, lambda day: coalesce(_get_day_value(day, name), lit(0))
        )

    monthly_df = _group_by_month(
        compute_daily_metrics(events, model, start, end), model
    )
    return monthly_df.select(
        *model.row_key, *(build_array(name).alias(name) for name in model.arrays)
    )


def update_metric_arrays(
    previous_df: DataFrame, events: DataFrame, model: MetricModel, days: Sequence[date]
) -> DataFrame:
    """Upsert ``days`` into their monthly arrays, using only existing rows and those days' events.

    Each loaded day is overwritten with its new value, or 0 if it has no events. Other days are
    unchanged. Rows for other months and metrics are not returned.
    """
    if not model.pad:
        return _append_day(previous_df, events, model, days)
    daily_df = compute_daily_metrics(events, model, min(days), max(days)).filter(
        col("date").isin(*days)
    )
    stored_df = _select_stored_rows(previous_df, model, days)
    load_dates = lit(sorted(days))
    # Pad new entities to the same length as the month's existing arrays.
    end_date = greatest(lit(max(days)), last_array_day(stored_df, model).scalar())

    def update_array(name: str) -> Column:
        def compute_element(day: Column) -> Column:
            is_load_date = array_contains(load_dates, date_add("month_start", day - 1))
            value = when(is_load_date, _get_day_value(day, name)).otherwise(
                get(name, day - 1)
            )
            return coalesce(value, lit(0))

        return transform(sequence(lit(1), "_length"), compute_element).alias(name)

    return (
        stored_df.join(_group_by_month(daily_df, model), model.row_key, "full")
        .withColumn("_length", month_length(end_date))
        .select(*model.row_key, *map(update_array, model.arrays))
    )


def patch_metric_arrays(
    stored_df: DataFrame,
    daily_df: DataFrame,
    model: MetricModel,
    end_date: date,
    add: bool = False,
) -> DataFrame:
    """Overwrite stored elements with values from ``daily_df``, or add to them if ``add`` is true.

    Only the entities and months in ``daily_df`` are returned, with arrays extended to month end or
    ``end_date``. An entity and month with no stored row is initialized with zeros.
    """
    length = greatest(month_length(lit(end_date)), array_size(model.arrays[0]))

    def patch_array(name: str) -> Column:
        def compute_element(day: Column) -> Column:
            old = coalesce(get(name, day - 1), lit(0))
            new = _get_day_value(day, name)
            return coalesce(old + new if add else new, old)

        return transform(sequence(lit(1), length), compute_element).alias(name)

    return (
        _group_by_month(daily_df, model)
        .join(stored_df.select(*model.row_key, *model.arrays), model.row_key, "left")
        .select(*model.row_key, *map(patch_array, model.arrays))
    )


def last_array_day(arrays_df: DataFrame, model: MetricModel) -> DataFrame:
    """Return a single-value DataFrame with the latest date covered by any padded array."""
    return arrays_df.agg(
        F.max(date_add("month_start", array_size(model.arrays[0]) - 1))
    )


def month_length(end_date: Column) -> Column:
    """Return the number of days in the month of ``month_start``, capped at ``end_date``."""
    return dayofmonth(least(last_day("month_start"), end_date))


def array_length_histogram(
    df: DataFrame, array_col: str, by: ColumnNames = ()
) -> DataFrame:
    """Return ``row_count`` per ``array_length``. Mixed lengths in a month indicate misalignment."""
    length = array_size(array_col).alias("array_length")
    return df.groupBy(*as_list(by), length).agg(count("*").alias("row_count"))


def sum_metric_arrays(
    df: DataFrame, by: ColumnNames, array_col: str, width: int | None = None
) -> DataFrame:
    """Sum each group's arrays element-wise, returning ``summed_array`` and ``array_count``.

    If ``width`` is set, the result has that length, with nulls at positions no array covers.
    Otherwise it matches the longest array. Positions are partially aggregated before the shuffle.
    """
    by, values = as_list(by), col(array_col)
    if width is not None:
        values = array(*(get(values, position) for position in range(width)))
    sorted_sums = sort_array(collect_list(struct("_position", "_sum")))
    return (
        df.select(*by, posexplode(values).alias("_position", "_value"))
        .groupBy(*by, "_position")
        .agg(F.sum("_value").alias("_sum"), count("*").alias("_arrays"))
        .groupBy(*by)
        .agg(
            sorted_sums["_sum"].alias("summed_array"),
            F.max("_arrays").alias("array_count"),
        )
    )


def metric_array_to_daily(df: DataFrame, start_col: str, array_col: str) -> DataFrame:
    """Explode to one row per element, replacing the start and array with ``date`` and ``value``."""
    other_cols = df.drop(start_col, array_col).columns
    return df.select(
        *other_cols, start_col, posexplode(array_col).alias("_offset", "value")
    ).select(*other_cols, date_add(start_col, "_offset").alias("date"), "value")


def metric_arrays_to_series(
    arrays_df: DataFrame, model: MetricModel, end_date: date
) -> DataFrame:
    """Explode wide, padded arrays into a dense time series with one row per entity and ``date``.

    Each series starts on the first day the first metric is non-zero and ends on ``end_date``.
    Missing months are filled with zeros.
    """
    window = Window.partitionBy(model.key).orderBy("month_start")
    first_active_day = array_position(
        transform(model.arrays[0], lambda value: value != 0), True
    )
    first_day = when(
        row_number().over(window) == 1, first_active_day.cast("int")
    ).otherwise(1)
    next_start = coalesce(lead("month_start").over(window), date_add(lit(end_date), 1))
    values = {
        name: ifnull(try_element_at(name, "_day"), lit(0)) for name in model.arrays
    }
    return (
        arrays_df.withColumns(
            {"_first": first_day, "_last": datediff(next_start, "month_start")}
        )
        .withColumn("_day", explode_range(greatest("_first", lit(1)), col("_last")))
        .select(
            model.key,
            date_add("month_start", col("_day") - 1).alias("date"),
            *alias_columns(values),
        )
    )


def _group_by_month(daily_df: DataFrame, model: MetricModel) -> DataFrame:
    """Group by ``model.row_key``, collecting ``_days``, a map from day of month to its values."""
    if model.layout == "long":
        day_key = [model.key, "date"]
        daily_df = daily_df.unpivot(
            day_key, list(model.metrics), "metric_name", "metric_array"
        )
    entry = struct(dayofmonth("date"), struct(*model.arrays))
    return (
        daily_df.withColumn("month_start", truncate_to_month("date"))
        .groupBy(*model.row_key)
        .agg(map_from_entries(collect_list(entry)).alias("_days"))
    )


def _get_day_value(day: Column, name: str) -> Column:
    return try_element_at("_days", day)[name]


def _select_stored_rows(
    previous_df: DataFrame, model: MetricModel, days: Sequence[date]
) -> DataFrame:
    stored_df = previous_df.filter(
        col("month_start").isin(*{day.replace(day=1) for day in days})
    )
    if model.layout == "long":
        stored_df = stored_df.filter(col("metric_name").isin(*model.metrics))
    return stored_df.select(*model.row_key, *model.arrays)


def _append_day(
    previous_df: DataFrame, events: DataFrame, model: MetricModel, days: Sequence[date]
) -> DataFrame:
    """Append the next day. Unpadded arrays do not track dates, so days must load consecutively."""
    if len(days) != 1:
        raise ValueError("unpadded arrays take one day at a time")
    current_df = _group_by_month(
        compute_daily_metrics(events, model, days[0], days[0]), model
    )

    def append_value(name: str) -> Column:
        value = array(coalesce(_get_day_value(lit(days[0].day), name), lit(0)))
        return coalesce(concat(name, value), value).alias(name)

    return (
        _select_stored_rows(previous_df, model, days)
        .join(current_df, model.row_key, "full")
        .select(*model.row_key, *map(append_value, model.arrays))
    )
