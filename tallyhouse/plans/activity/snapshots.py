"""Daily cumulative activity snapshots per user, per user and browser, and per host."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tallyhouse.functions.dates import day_range
from tallyhouse.functions.names import union_all
from tallyhouse.operators.datelists import (
    DateListModel,
    activity_map_backfill,
    activity_map_step,
    datelist_backfill,
    datelist_step,
)
from tallyhouse.plans.activity.model import (
    BROWSER_ACTIVITY_MODEL,
    FIRST_DAY,
    HOST_DATELIST_MODEL,
    HOSTS_CUMULATED,
    LAST_DAY,
    ONE_DAY,
    USER_DATELIST_MODEL,
    USER_DEVICES_CUMULATED,
    USERS_CUMULATED,
    explode_browser_map,
    snapshot_activity_dates,
    read_hits,
)
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.sources.raw import DEVICES
from tallyhouse.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class SnapshotLoader:
    """Loader for a daily snapshot table, supporting backfills and incremental loads.

    ``backfill`` takes ``start``, ``end`` and ``emit_from``, and ``step`` takes ``previous`` and
    ``day``.
    """

    table: Table
    backfill: Callable[..., DataFrame]
    step: Callable[..., DataFrame]

    @classmethod
    def of_datelists(
        cls, table: Table, hits: DataFrame, model: DateListModel
    ) -> SnapshotLoader:
        inputs = {"events": hits, "model": model}
        return cls(
            table,
            partial(datelist_backfill, **inputs),
            partial(datelist_step, **inputs),
        )

    @classmethod
    def of_browser_maps(
        cls, table: Table, hits: DataFrame, devices: DataFrame
    ) -> SnapshotLoader:
        inputs = {"events": hits, "dimension": devices, "model": BROWSER_ACTIVITY_MODEL}
        backfill = partial(activity_map_backfill, **inputs)
        return cls(table, backfill, partial(activity_map_step, **inputs))

    def load_range(
        self, start: date, end: date, emit_from: date | None = None
    ) -> DataFrame:
        """Overwrite the partitions from ``emit_from`` to ``end`` with activity since ``start``."""
        snapshots = self.backfill(start=start, end=end, emit_from=emit_from)
        return self.table.replace_partitions(
            snapshots, day_range(emit_from or start, end)
        )

    def load_day(self, day: date, start: date) -> DataFrame:
        """Load ``day`` incrementally, backfilling the previous day from ``start`` if missing."""
        previous_day = day - ONE_DAY
        if not self.table.has_partition(previous_day):
            self.load_range(start, previous_day, emit_from=previous_day)
        snapshot = self.step(previous=self.table.read([previous_day]), day=day)
        return self.table.replace_partitions(snapshot, [day])

    def catch_up(self, start: date, end: date) -> None:
        """Load missing days after the first partition in order, or backfill an empty table."""
        published_days = self.table.partitions()
        if not published_days:
            self.load_range(start, end)
            return
        for day in day_range(date.fromisoformat(published_days[0]), end):
            if str(day) not in published_days:
                self.load_day(day, start)

    def describe(self) -> DataFrame:
        """Count the rows, rows active that day and activity dates in each published partition."""
        published_days = [date.fromisoformat(day) for day in self.table.partitions()]
        one_row = self.table.spark.range(1, numPartitions=1)
        snapshots = self.table.read().select(
            "date", snapshot_activity_dates(self.table.spec).alias("listed")
        )
        return (
            union_all(
                [snapshots, one_row.select(explode(lit(published_days)).alias("date"))]
            )
            .groupBy(lit(self.table.spec.name).alias("table_name"), "date")
            .agg(
                count("listed").alias("row_count"),
                count_if(array_contains("listed", col("date"))).alias("active_rows"),
                coalesce(F.sum(array_size("listed")), lit(0)).alias("listed_dates"),
            )
        )


def users_cumulated_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill a date range of ``users_cumulated`` with each user's cumulative active dates."""
    table = Warehouse(spark, output_dir).table(USERS_CUMULATED)
    loader = SnapshotLoader.of_datelists(
        table, read_hits(spark, data_dir), USER_DATELIST_MODEL
    )
    return loader.load_range(first_day, last_day)


def users_cumulated_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = LAST_DAY,
    first_day: date = FIRST_DAY,
    newest_first: bool = False,
) -> DataFrame:
    """Add one day to ``users_cumulated`` using only the previous snapshot and that day's hits."""
    table = Warehouse(spark, output_dir).table(USERS_CUMULATED)
    model = replace(USER_DATELIST_MODEL, newest_first=newest_first)
    loader = SnapshotLoader.of_datelists(table, read_hits(spark, data_dir), model)
    return loader.load_day(day, first_day)


def hosts_cumulated_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill a date range of ``hosts_cumulated`` with each host's active dates, newest first."""
    table = Warehouse(spark, output_dir).table(HOSTS_CUMULATED)
    loader = SnapshotLoader.of_datelists(
        table, read_hits(spark, data_dir), HOST_DATELIST_MODEL
    )
    return loader.load_range(first_day, last_day)


def user_devices_cumulated_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill a date range of ``user_devices_cumulated`` and return the exploded browser maps."""
    loader = _build_browser_loader(Warehouse(spark, output_dir), data_dir)
    return explode_browser_map(loader.load_range(first_day, last_day))


def user_devices_daily_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = LAST_DAY,
    first_day: date = FIRST_DAY,
) -> DataFrame:
    """Merge one day into ``user_devices_cumulated``; return each entry with its ``change`` type."""
    loader = _build_browser_loader(Warehouse(spark, output_dir), data_dir)
    first_active_date = array_min(snapshot_activity_dates(USER_DEVICES_CUMULATED))
    snapshot = loader.load_day(day, first_day).withColumn("since", first_active_date)
    change_type = (
        when(col("since") == day, "new_user")
        .when(array_min("activity_dates") == day, "new_browser")
        .when(array_max("activity_dates") == day, "extended")
        .otherwise("carried")
    )
    return explode_browser_map(snapshot).withColumn("change", change_type).drop("since")


def user_browsers_first_seen(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """For each day, list the browsers each user has used to date and their first-seen dates."""
    hits = read_hits(spark, data_dir)
    devices = DEVICES.read(spark, data_dir)
    model = replace(BROWSER_ACTIVITY_MODEL, merge="keep_first")
    entries = explode_browser_map(
        activity_map_backfill(hits, devices, model, first_day, last_day)
    )
    return entries.withColumn("first_seen", array_min("activity_dates")).drop(
        "activity_dates"
    )


def build_snapshot_loaders(warehouse: Warehouse, data_dir: str) -> list[SnapshotLoader]:
    """Build the loaders for the user, host and browser snapshot tables."""
    hits = read_hits(warehouse.spark, data_dir)
    return [
        SnapshotLoader.of_datelists(
            warehouse.table(USERS_CUMULATED), hits, USER_DATELIST_MODEL
        ),
        SnapshotLoader.of_datelists(
            warehouse.table(HOSTS_CUMULATED), hits, HOST_DATELIST_MODEL
        ),
        _build_browser_loader(warehouse, data_dir),
    ]


def activity_snapshots_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Load all three snapshot tables through ``last_day`` and return per-partition statistics.

    Each table resumes from its own first missing partition. An interrupted load is never
    published, so that day is reloaded and its partial output is never used as state.
    """
    loaders = build_snapshot_loaders(Warehouse(spark, output_dir), data_dir)
    run_concurrently(
        spark, *(partial(loader.catch_up, first_day, last_day) for loader in loaders)
    )
    return union_all(loader.describe() for loader in loaders)


def _build_browser_loader(warehouse: Warehouse, data_dir: str) -> SnapshotLoader:
    spark = warehouse.spark
    table = warehouse.table(USER_DEVICES_CUMULATED)
    hits = read_hits(spark, data_dir)
    devices = DEVICES.read(spark, data_dir)
    return SnapshotLoader.of_browser_maps(table, hits, devices)
