"""Activity models, page hit transformations and specs for the three snapshot tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, flatten, map_values

from tallyhouse.functions.dates import is_in_date_range
from tallyhouse.operators.datelists import ActivityMapModel, DateListModel
from tallyhouse.sources.raw import WEB_EVENTS
from tallyhouse.sources.tables import TableSpec

# Default date range of the snapshots.
FIRST_DAY = date(2022, 12, 31)
LAST_DAY = date(2023, 1, 31)

ONE_DAY = timedelta(days=1)
SESSION_GAP = timedelta(minutes=30)

USER_DATELIST_MODEL = DateListModel("user_id", "event_time", "dates_active")
HOST_DATELIST_MODEL = DateListModel(
    "host_name", "event_time", "host_activity_datelist", newest_first=True
)
BROWSER_ACTIVITY_MODEL = ActivityMapModel(
    key="user_id",
    timestamp="event_time",
    on="device_id",
    category="browser_type",
    activity="device_activity_datelist",
)

USERS_CUMULATED = TableSpec(
    "users_cumulated",
    "user_id string, dates_active array<date>, date date",
    key=("user_id", "date"),
    partition="date",
)
HOSTS_CUMULATED = TableSpec(
    "hosts_cumulated",
    "host_name string, host_activity_datelist array<date>, date date",
    key=("host_name", "date"),
    partition="date",
)
USER_DEVICES_CUMULATED = TableSpec(
    "user_devices_cumulated",
    "user_id string, device_activity_datelist map<string,array<date>>, date date",
    key=("user_id", "date"),
    partition="date",
)
SNAPSHOT_TABLES = (USERS_CUMULATED, HOSTS_CUMULATED, USER_DEVICES_CUMULATED)


def snapshot_activity_dates(spec: TableSpec) -> Column:
    """Return a snapshot row's activity dates, flattening browser maps without deduplicating."""
    activity_col = col(spec.schema.names[1])
    return (
        flatten(map_values(activity_col))
        if spec is USER_DEVICES_CUMULATED
        else activity_col
    )


def to_hits(web_events: DataFrame) -> DataFrame:
    """Normalize raw events: cast ``user_id`` to string and rename ``host`` to ``host_name``."""
    typed_events = web_events.withColumn("user_id", col("user_id").cast("string"))
    return typed_events.withColumnRenamed("host", "host_name")


def to_user_hits(web_events: DataFrame) -> DataFrame:
    """Return the hits with a non-null ``user_id`` and ``event_time``."""
    return to_hits(web_events.filter("user_id IS NOT NULL AND event_time IS NOT NULL"))


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_hits(WEB_EVENTS.read(spark, data_dir))


def read_user_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_user_hits(WEB_EVENTS.read(spark, data_dir))


def aggregate_daily_hits(
    hits: DataFrame, first_day: date | None, last_day: date
) -> DataFrame:
    """Count ``hits`` per user, device, host and day, the grain all five activity tables need.

    ``event_time`` is cast to a date, so these rows can replace raw hits when building date lists.
    """
    event_date = col("event_time").cast("date").alias("event_time")
    hits_in_range = hits.filter(is_in_date_range("event_time", first_day, last_day))
    return hits_in_range.groupBy("user_id", "device_id", "host_name", event_date).agg(
        count("*").alias("hits")
    )


def explode_browser_map(browser_maps: DataFrame) -> DataFrame:
    """Explode the browser map into a ``browser_type`` and ``activity_dates`` row per entry."""
    entry = explode(BROWSER_ACTIVITY_MODEL.activity).alias(
        "browser_type", "activity_dates"
    )
    return browser_maps.select("*", entry).drop(BROWSER_ACTIVITY_MODEL.activity)
