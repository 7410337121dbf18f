"""Incrementally update the five activity tables and keep them consistent as new data arrives."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tallyhouse.functions.dates import day_range, explode_range, is_in_date_range
from tallyhouse.functions.names import union_all
from tallyhouse.operators import datelists
from tallyhouse.operators.metric_arrays import (
    MetricModel,
    metric_array_backfill,
    update_metric_arrays,
)
from tallyhouse.operators.quality import ConstraintViolation
from tallyhouse.operators.skew import estimate_task_count
from tallyhouse.plans.activity import model as activity
from tallyhouse.plans.activity.model import ONE_DAY
from tallyhouse.plans.traffic import model as traffic
from tallyhouse.plans.warehouse.consistency import (
    TableState,
    build_activity_checks,
    run_checks,
)
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.runtime.scratch import materialize, release_materialized, tracked_steps
from tallyhouse.sources.raw import DEVICES
from tallyhouse.sources.tables import (
    Draft,
    PartitionFolders,
    Manifest,
    Table,
    TableSpec,
    Warehouse,
)

RUN_DAYS = (date(2023, 1, 30), date(2023, 2, 2))
ARRAY_TABLES = (traffic.ARRAY_METRICS, traffic.HOST_ARRAY_METRICS)
SYNCED_TABLES = (*activity.SNAPSHOT_TABLES, *ARRAY_TABLES)

# Target number of restated snapshot rows for each task to sort and write.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SyncBatch:
    """The input of a sync run through ``day``.

    ``daily`` aggregates all hits on the dates that received new hits. ``days`` maps each key column
    to the dates of new hits where that column is non-null. It is empty on a full load.
    """

    first_day: date
    day: date
    daily: DataFrame
    days: Mapping[str, list[date]]


def activity_warehouse_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] = RUN_DAYS,
    first_day: date = activity.FIRST_DAY,
) -> DataFrame:
    """Sync the date lists, browser maps and hit arrays for each of ``days`` and return a report.

    The report has one row per run, table and period, with the stored, inserted and updated row
    counts and the total activity dates or hits. A warehouse that has never been synced is first
    backfilled as of the day before the first run.
    """
    warehouse = Warehouse(spark, output_dir)
    tables = [warehouse.table(spec) for spec in SYNCED_TABLES]
    bootstrap_days = (
        [] if all(table.note("sync") for table in tables) else [min(days) - ONE_DAY]
    )
    for run_date in sorted({*bootstrap_days, *days}):
        sync_activity(warehouse, data_dir, run_date, first_day)
    return union_all(
        _describe_run(table, run_date) for run_date in set(days) for table in tables
    )


def sync_activity(
    warehouse: Warehouse, data_dir: str, run_date: date, first_day: date
) -> None:
    """Update the five tables to match a full rebuild from hits dated and loaded by ``run_date``.

    Only new dates and dates with late-arriving hits are read, and only changed partitions are
    written. Nothing is published until the five new versions pass cross-table consistency checks.
    Each table records its last run, so reruns are idempotent and interrupted runs resume. A table
    that another job has since written to is rebuilt, because it is unknown which loads it includes.
    """
    spark = warehouse.spark
    tables = {spec.name: warehouse.table(spec) for spec in SYNCED_TABLES}
    last_synced = {
        name: _get_last_synced_date(table.manifest()) for name, table in tables.items()
    }
    stale_names = [
        name for name in tables if (last_synced[name] or date.min) < run_date
    ]
    last_run = max(table.note("sync", {}).get("day", "") for table in tables.values())
    if not stale_names or last_run > str(run_date):
        return
    watermark = min(last_synced[name] or date.min for name in stale_names)
    batch = _build_sync_batch(
        activity.read_hits(spark, data_dir), watermark, run_date, first_day
    )
    updaters = _build_table_updaters(DEVICES.read(spark, data_dir))

    def create_draft(name: str) -> Draft:
        table = tables[name]
        metadata = {
            "sync": {"day": str(run_date), "version": table.manifest().version + 1}
        }
        with tracked_steps() as intermediate_dfs:
            updates_df, partitions = updaters[name](table, last_synced[name], batch)
        table_draft = table.draft(
            updates_df, partitions, metadata, afresh=last_synced[name] is None
        )
        release_materialized(*intermediate_dfs)
        return table_draft

    drafts = dict(
        zip(
            stale_names,
            run_concurrently(
                spark, *(partial(create_draft, name) for name in stale_names)
            ),
        )
    )
    release_materialized(batch.daily)
    _validate_consistency(
        {
            name: _get_table_state(table, drafts.get(name))
            for name, table in tables.items()
        },
        batch,
    )
    for name, draft in drafts.items():
        tables[name].publish(draft)


def _get_last_synced_date(manifest: Manifest) -> date | None:
    state = manifest.notes.get("sync")
    return (
        date.fromisoformat(state["day"])
        if state and state["version"] == manifest.version
        else None
    )


def _build_sync_batch(
    hits: DataFrame, watermark: date, run_date: date, first_day: date
) -> SyncBatch:
    hits = hits.filter(
        is_in_date_range("loaded_at", None, run_date)
        & is_in_date_range("event_time", None, run_date)
    )
    event_date = col("event_time").cast("date")
    days_by_key = {}
    if watermark != date.min:
        is_new = (event_date > watermark) | (col("loaded_at").cast("date") > watermark)
        keys = ("user_id", "host_name")
        agg_exprs = [
            collect_set(when(isnotnull(key), event_date)).alias(key) for key in keys
        ]
        days_by_key = hits.filter(is_new).agg(*agg_exprs).first().asDict()
        affected_days = set().union(*days_by_key.values())
        hits = hits.filter(
            (event_date >= min(affected_days, default=run_date))
            & event_date.isin(*affected_days)
        )
    return SyncBatch(
        first_day,
        run_date,
        materialize(activity.aggregate_daily_hits(hits, None, run_date)),
        days_by_key,
    )


def _build_table_updaters(
    devices: DataFrame,
) -> dict[str, Callable[..., tuple[DataFrame, Sequence[date]]]]:
    """Map each table name to a function that returns its new rows and the partitions to replace."""

    def build_datelist_updater(model: datelists.DateListModel) -> Callable:
        steps = (
            datelists.datelists,
            datelists.merge_datelists,
            datelists.datelist_snapshots,
        )
        return partial(
            _compute_snapshot_updates, *(partial(step, model=model) for step in steps)
        )

    aggregate_maps = partial(datelists.activity_maps, dimension=devices)
    map_steps = (
        aggregate_maps,
        datelists.merge_activity_maps,
        datelists.activity_map_snapshots,
    )
    map_updater = partial(
        _compute_snapshot_updates,
        *(partial(step, model=activity.BROWSER_ACTIVITY_MODEL) for step in map_steps),
    )
    return {
        activity.USERS_CUMULATED.name: build_datelist_updater(
            activity.USER_DATELIST_MODEL
        ),
        activity.HOSTS_CUMULATED.name: build_datelist_updater(
            activity.HOST_DATELIST_MODEL
        ),
        activity.USER_DEVICES_CUMULATED.name: map_updater,
        traffic.ARRAY_METRICS.name: partial(
            _compute_array_updates, traffic.DAILY_USER_METRICS
        ),
        traffic.HOST_ARRAY_METRICS.name: partial(
            _compute_array_updates, traffic.DAILY_HOST_METRICS
        ),
    }


def _compute_snapshot_updates(
    gather: Callable,
    merge: Callable,
    unroll: Callable,
    table: Table,
    previous: date | None,
    new: SyncBatch,
) -> tuple[DataFrame, list[date]]:
    """Return the new and restated snapshot rows and the date partitions they replace.

    An activity date missing from the latest snapshot changes every snapshot from that date on.
    """
    activity_df = gather(new.daily, start=new.first_day, end=new.day)
    start_date = new.first_day
    if previous:
        existing_df = table.read([previous])
        activity_df = materialize(merge(existing_df, activity_df))
        first_added_date = (
            _find_first_added_date(existing_df, activity_df, table.spec) or date.max
        )
        start_date = max(start_date, min(first_added_date, previous + ONE_DAY))
        estimated_rows = activity_df.count() * len(day_range(start_date, new.day))
        activity_df = activity_df.repartition(
            estimate_task_count(activity_df, estimated_rows, ROWS_PER_TASK),
            table.spec.key[0],
        )
    return unroll(activity_df, first=start_date, last=new.day), day_range(
        start_date, new.day
    )


def _find_first_added_date(
    existing_df: DataFrame, merged_df: DataFrame, spec: TableSpec
) -> date | None:
    """Return the earliest activity date added by the merge, if any.

    Merging never removes dates, so comparing the occurrence counts of each date is sufficient.
    """
    day_col = explode(activity.snapshot_activity_dates(spec)).alias("day")
    signed_counts = union_all(
        df.select(day_col, lit(sign).alias("added"))
        for df, sign in ((merged_df, 1), (existing_df, -1))
    )
    net_counts = signed_counts.groupBy("day").agg(F.sum("added").alias("added"))
    return net_counts.filter("added > 0").agg(F.min("day")).first()[0]


def _compute_array_updates(
    model: MetricModel, table: Table, previous: date | None, new: SyncBatch
) -> tuple[DataFrame, list[date]]:
    """Update the metric arrays incrementally, or backfill them on a full load.

    Keys remain strings until they are written, because wide decimals are slow to group and sort.
    """
    key_as_string = {model.key: col(model.key).cast("string")}
    if previous and new.days:
        days = sorted({*new.days[model.key], *day_range(previous + ONE_DAY, new.day)})
        existing_df = table.read({day.replace(day=1) for day in days}).withColumns(
            key_as_string
        )
        updates_df = update_metric_arrays(existing_df, new.daily, model, days)
    else:
        existing_df = table.read().withColumns(key_as_string)
        updates_df = metric_array_backfill(new.daily, model, None, new.day)
    if model.layout == "long":
        updates_df = updates_df.unionByName(
            existing_df.filter(~col("metric_name").isin(*model.metrics))
        )
    return updates_df, []


def _get_table_state(table: Table, draft: Draft | None) -> TableState:
    folders = (draft.manifest if draft else table.manifest()).folders
    return TableState(
        table.spec,
        sorted(folders),
        lambda *partitions: table.scan(folders, partitions or None),
    )


def _validate_consistency(tables: Mapping[str, TableState], new: SyncBatch) -> None:
    expected_partitions = set(map(str, day_range(new.first_day, new.day)))
    for spec in activity.SNAPSHOT_TABLES:
        if missing := sorted(
            expected_partitions.difference(tables[spec.name].partitions)
        ):
            raise ConstraintViolation(f"{spec.name} lacks the days {missing}")
    checks = build_activity_checks(tables)
    if checks and (failed := run_checks(checks).filter("unmatched_rows > 0").collect()):
        raise ConstraintViolation(
            f"the tables disagree: {[row.asDict() for row in failed]}"
        )


def _describe_run(table: Table, run_date: date) -> DataFrame:
    """Compare the version published for ``run_date`` with the previous version, by period."""
    version = table.manifest().version
    while version and _get_last_synced_date(table.manifest(version)) != run_date:
        version -= 1
    after = table.manifest(version)
    before = table.manifest(max(version - 1, 0))
    is_incremental_snapshot = (
        table.spec in activity.SNAPSHOT_TABLES and _get_last_synced_date(before)
    )
    compare = (
        _compare_latest_datelists
        if is_incremental_snapshot and before.folders
        else _compare_rows
    )
    return (
        compare(table, before.folders, after.folders)
        .groupBy(
            lit(run_date).alias("run_date"),
            lit(table.spec.name).alias("table_name"),
            "period",
        )
        .agg(
            count_if("stored").alias("row_count"),
            zeroifnull(F.sum("inserted")).alias("inserted_rows"),
            count_if("updated").alias("updated_rows"),
            F.sum("total").alias("total"),
            F.sum("visitors").alias("visitor_total"),
        )
    )


def _compare_rows(
    table: Table, before: PartitionFolders, after: PartitionFolders
) -> DataFrame:
    """Return the stored rows with ``inserted`` and ``updated`` flags relative to ``before``."""
    changed_partitions = _get_changed_partitions(before, after)
    old_df = _read_row_measures(table, before, changed_partitions).selectExpr(
        "id", "period", "content AS old"
    )
    joined_df = _read_row_measures(table, after, changed_partitions).join(
        old_df, ["id", "period"], "left"
    )
    flags = {
        "inserted": isnull("old").cast("int"),
        "updated": col("old") != col("content"),
    }
    return union_all(
        [
            joined_df.withColumns(flags),
            _read_row_measures(table, after, set(after) - changed_partitions),
        ]
    )


def _compare_latest_datelists(
    table: Table, before: PartitionFolders, after: PartitionFolders
) -> DataFrame:
    """Return rows with the same totals as ``_compare_rows``, for snapshots that only gained data.

    No rows were deleted, so the insert count is the difference in row counts. Adding a date to a
    list updates the entity's rows from that date on, so only the latest snapshot date present in
    both versions needs to be joined.
    """
    changed_partitions = _get_changed_partitions(before, after)
    last_date = date.fromisoformat(max(before))
    join_key = table.spec.key[0]
    dates = activity.snapshot_activity_dates(table.spec)
    old_df, new_df = (
        table.scan(folders, [last_date]).select(join_key, dates.alias(name))
        for name, folders in (("old", before), ("new", after))
    )
    mismatched_dates = zip_with(sort_array("new"), sort_array("old"), _null_if_equal)
    first_updated_date = greatest(array_min(mismatched_dates), array_min("old"))
    updated_df = (
        new_df.join(old_df, join_key)
        .filter("size(new) > size(old)")
        .select(
            explode_range(first_updated_date, lit(last_date)).alias("period"),
            lit(True).alias("updated"),
        )
    )
    stored_df = _read_row_measures(table, after, set(after)).drop("id", "content")
    is_changed = col("period").isin(*map(date.fromisoformat, changed_partitions))
    replaced_df = _read_row_measures(table, before, changed_partitions).selectExpr(
        "period", "-1 AS inserted"
    )
    return union_all(
        [
            stored_df.withColumn("inserted", is_changed.cast("int")),
            replaced_df,
            updated_df,
        ]
    )


def _null_if_equal(value: Column, other: Column) -> Column:
    return when(~value.eqNullSafe(other), value)


def _get_changed_partitions(
    before: PartitionFolders, after: PartitionFolders
) -> set[str]:
    return {
        partition for partition in after if after[partition] != before.get(partition)
    }


def _read_row_measures(
    table: Table, folders: PartitionFolders, partitions: set[str]
) -> DataFrame:
    key_cols = col(table.spec.key[0]).alias("id"), col(table.spec.partition).alias(
        "period"
    )
    df = table.scan(folders, partitions)
    if table.spec is traffic.ARRAY_METRICS:
        df = df.filter(col("metric_name") == traffic.HITS_METRIC)
    return df.select(
        *key_cols, lit(True).alias("stored"), *_measure_columns(table.spec)
    )


def _measure_columns(spec: TableSpec) -> list[Column]:
    """Return a row's comparable ``content``, ``total`` (dates or hits) and ``visitors`` columns."""

    def sum_array(col_name: str) -> Column:
        return aggregate(col_name, lit(0).cast("long"), lambda acc, value: acc + value)

    value_cols = [name for name in spec.schema.names if name not in spec.key]
    content = struct(*value_cols)
    visitors = lit(None).cast("long")
    if spec is activity.USER_DEVICES_CUMULATED:
        content = sort_array(map_entries(*value_cols))
    if spec is traffic.HOST_ARRAY_METRICS:
        visitors = sum_array(traffic.HOST_ARRAYS[traffic.VISITORS_METRIC])
    total = (
        sum_array(value_cols[0])
        if spec in ARRAY_TABLES
        else size(activity.snapshot_activity_dates(spec))
    )
    return [content.alias("content"), total.alias("total"), visitors.alias("visitors")]
