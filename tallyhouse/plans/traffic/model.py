"""Metric definitions and table specs for aggregating page hits into monthly arrays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.dates import day_range
from tallyhouse.operators.metric_arrays import (
    MetricModel,
    last_array_day,
    metric_array_backfill,
)
from tallyhouse.plans.activity.model import ONE_DAY, read_hits
from tallyhouse.sources.tables import Table, TableSpec, Warehouse

# Default date range for loads.
MONTH_START = date(2023, 1, 1)
MONTH_END = date(2023, 1, 31)

# Metric names and their array columns in the host table.
HITS_METRIC = "site_hits"
VISITORS_METRIC = "unique_visitors"
HOST_ARRAYS = {
    HITS_METRIC: "metric_array_hit",
    VISITORS_METRIC: "metric_array_unique_visitors",
}

USER_METRICS = MetricModel("user_id", "event_time", {HITS_METRIC: "count(*)"})
# A row with a null user_id counts as a hit, but not as a visitor.
HOST_METRICS = MetricModel(
    "host_name",
    "event_time",
    {
        HOST_ARRAYS[HITS_METRIC]: "count(*)",
        HOST_ARRAYS[VISITORS_METRIC]: "count(DISTINCT user_id)",
    },
    layout="wide",
)
HOST_HITS = MetricModel("host_name", "event_time", {"hits": "count(*)"}, layout="wide")
# The same metrics computed from ``daily_hits``, where one row can represent multiple hits.
DAILY_USER_METRICS = USER_METRICS.with_metrics(**{HITS_METRIC: "sum(hits)"})
DAILY_HOST_METRICS = HOST_METRICS.with_metrics(
    **{HOST_ARRAYS[HITS_METRIC]: "sum(hits)"}
)

ARRAY_METRICS = TableSpec(
    "array_metrics",
    "user_id decimal(38,0), month_start date, metric_name string, metric_array array<bigint>",
    key=("user_id", "month_start", "metric_name"),
    partition="month_start",
)
HOST_ARRAY_METRICS = TableSpec(
    "host_array_metrics",
    """host_name string, month_start date, metric_name_hits string, metric_array_hit array<bigint>,
    metric_name_unique_visitors string, metric_array_unique_visitors array<bigint>""",
    key=("host_name", "month_start", "metric_name_hits", "metric_name_unique_visitors"),
    partition="month_start",
    domains={
        "metric_name_hits": [HITS_METRIC],
        "metric_name_unique_visitors": [VISITORS_METRIC],
    },
    defaults={
        "metric_name_hits": HITS_METRIC,
        "metric_name_unique_visitors": VISITORS_METRIC,
    },
)


def get_latest_hit_date(hits: DataFrame) -> date:
    """Return the date of the latest hit, which is the end date of the current month's arrays.

    Falls back to ``MONTH_END`` if no hit has an event time. No arrays are built in that case, so
    the date is arbitrary.
    """
    return hits.agg(F.max("event_time").cast("date")).first()[0] or MONTH_END


def get_last_loaded_date(table: Table, model: MetricModel) -> date | None:
    """Return the last date in the stored hit arrays, using only the latest month that has any."""
    for month in reversed(table.partitions()):
        arrays = table.read([month])
        if model.layout == "long":
            arrays = arrays.filter(col("metric_name").isin(*model.metrics))
        if day := last_array_day(arrays, model).first()[0]:
            return day
    return None


def get_days_to_load(
    table: Table, model: MetricModel, first_day: date, last_day: date
) -> list[date]:
    """Return the requested days plus any that would otherwise be incorrectly zero-filled.

    The extra days are those skipped since the last load and the other days of any new month.
    """
    requested_days = day_range(first_day, last_day)
    stored_months = set(table.partitions())
    last_loaded = get_last_loaded_date(table, model) or last_day
    days = {*requested_days, *day_range(last_loaded + ONE_DAY, last_day)}
    for month in {day.replace(day=1) for day in requested_days}:
        if str(month) not in stored_months:
            month_days = day_range(
                month, min(month + 30 * ONE_DAY, max(last_loaded, last_day))
            )
            days.update(day for day in month_days if day.month == month.month)
    return sorted(days)


def get_host_arrays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    model: MetricModel = HOST_METRICS,
) -> tuple[DataFrame, date]:
    """Return the host arrays for all months, along with their end date.

    Reads the published table if ``warehouse_dir`` is set; otherwise computes them from raw hits.
    """
    if warehouse_dir:
        arrays = Warehouse(spark, warehouse_dir).published(HOST_ARRAY_METRICS)
        return arrays, last_array_day(arrays, model).first()[0] or MONTH_END
    hits = read_hits(spark, data_dir)
    last_day = get_latest_hit_date(hits)
    return metric_array_backfill(hits, model, None, last_day), last_day
