"""Streaming updates to per-user state: date lists, browser maps, activity bitmasks and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_union,
    bit_count,
    bool_or,
    col,
    collect_set,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.bits import MASK_WIDTH, shift_mask, dates_to_mask
from tallyhouse.functions.names import union_all
from tallyhouse.operators.journeys import build_activity_spans, merge_spans
from tallyhouse.plans.activity.model import (
    BROWSER_ACTIVITY_MODEL,
    SESSION_GAP,
    USER_DATELIST_MODEL,
    to_user_hits,
    explode_browser_map,
)
from tallyhouse.runtime.scratch import temporary
from tallyhouse.sources.raw import BYTES_PER_BATCH, DEVICES, WEB_EVENTS
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.datelists import read_datelist, stream_datelist
from tallyhouse.streaming.live import (
    UpsertTable,
    start_aggregate_upserts,
    start_foreach_batch,
)

BROWSER_MAPS = TableSpec(
    "user_browser_maps",
    "user_id string, device_activity_datelist map<string,array<date>>",
    key=("user_id",),
)
# Each bitmask is stored as of the user's last active date, so inactive users need no update.
MASKS = TableSpec(
    "user_masks", "user_id string, last_active date, mask bigint", key=("user_id",)
)
# Sessions are partitioned by end date. When a session's end moves later, a tombstone row with
# 0 hits is written for its previous end.
SESSIONS = TableSpec(
    "user_sessions",
    """user_id string, session_start timestamp_ntz, session_end timestamp_ntz, hits bigint,
    date date""",
    key=("user_id", "session_end"),
    partition="date",
)


def stream_user_datelist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Update each user's active dates as hits arrive, returning a snapshot as of the latest date."""
    warehouse = Warehouse(spark, output_dir)
    hits = WEB_EVENTS.stream(spark, data_dir, bytes_per_batch)
    stream_datelist(hits, warehouse, USER_DATELIST_MODEL).awaitTermination()
    return read_datelist(warehouse, USER_DATELIST_MODEL)


def maintain_browser_maps(
    web_events: DataFrame,
    warehouse: Warehouse,
    devices: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Look up each batch's browsers in ``devices`` and merge its dates into the users' maps."""
    visit = struct("browser_type", col("event_time").cast("date").alias("date"))
    visits = (
        _select_hit_columns(web_events, "device_id")
        .join(
            devices.select("device_id", "browser_type").dropna().distinct(), "device_id"
        )
        .groupBy("user_id")
        .agg(sort_array(collect_set(visit)).alias("visits"))
    )

    def build_map_entry(browser: Column) -> Column:
        return struct(
            browser, F.filter("visits", lambda v: v.browser_type == browser)["date"]
        )

    def add_browser_map(updated_df: DataFrame) -> DataFrame:
        entries = transform(array_distinct("visits.browser_type"), build_map_entry)
        return updated_df.withColumn(
            BROWSER_ACTIVITY_MODEL.activity, map_from_entries(entries)
        )

    return start_aggregate_upserts(
        visits, warehouse, UpsertTable(warehouse, BROWSER_MAPS), add_browser_map, every
    )


def stream_user_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Track the active dates and first-seen date per user and browser as hits arrive."""
    warehouse = Warehouse(spark, output_dir)
    devices = DEVICES.read(spark, data_dir)
    hits = WEB_EVENTS.stream(spark, data_dir, bytes_per_batch)
    maintain_browser_maps(hits, warehouse, devices).awaitTermination()
    first_seen = array_min("activity_dates").alias("first_seen")
    entries = explode_browser_map(UpsertTable(warehouse, BROWSER_MAPS).read())
    return entries.select("user_id", "browser_type", first_seen, "activity_dates")


def maintain_masks(
    web_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each batch into a 32-day activity bitmask per user.

    State per user has a fixed size: a 32-slot ring buffer holding the latest date for each slot.
    """
    slots_sql = ", ".join(
        f"max(if(place = {slot}, date, NULL))" for slot in range(MASK_WIDTH)
    )
    recent_activity = (
        _select_hit_columns(web_events)
        .withColumn("date", col("event_time").cast("date"))
        .withColumn("place", pmod(unix_date("date"), lit(MASK_WIDTH)))
        .groupBy("user_id")
        .agg(
            F.max("date").alias("last_active"),
            expr(f"array({slots_sql})").alias("dates"),
        )
    )

    def add_mask(updated_df: DataFrame) -> DataFrame:
        return updated_df.withColumn(
            "mask", dates_to_mask(col("dates"), col("last_active"))
        )

    return start_aggregate_upserts(
        recent_activity, warehouse, UpsertTable(warehouse, MASKS), add_mask, every
    )


def stream_user_bitmask(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain a rolling 32-day activity bitmask per user and return it as of the latest date."""
    warehouse = Warehouse(spark, output_dir)
    hits = WEB_EVENTS.stream(spark, data_dir, bytes_per_batch)
    maintain_masks(hits, warehouse).awaitTermination()
    masks = UpsertTable(warehouse, MASKS).read()
    return (
        masks.withColumn("date", masks.agg(F.max("last_active")).scalar())
        .withColumn(
            "datelist_int", shift_mask(col("mask"), datediff("date", "last_active"))
        )
        .withColumn("days_active", bit_count("datelist_int"))
        .select("user_id", "date", "last_active", "datelist_int", "days_active")
    )


def maintain_sessions(
    web_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each batch, extending or merging its users' existing sessions where needed."""
    sessions_table = UpsertTable(warehouse, SESSIONS)

    def merge_sessions(existing_sessions: DataFrame, new_spans: DataFrame) -> DataFrame:
        is_new = isnotnull("slot")
        merged = merge_spans(
            union_all([existing_sessions.filter("hits > 0"), new_spans]),
            "user_id",
            SESSION_GAP,
            bool_or(is_new).alias("changed"),
            collect_set(when(~is_new, col("session_end"))).alias("replaced"),
        )
        end_time = explode(array_union(array("session_end"), "replaced"))
        return (
            merged.filter("changed")
            .withColumn("end", end_time)
            .withColumn("hits", expr("if(end = session_end, hits, 0)"))
            .withColumns({"session_end": col("end"), "date": col("end").cast("date")})
        )

    def process_batch(hits: DataFrame, batch_id: int) -> None:
        spans = build_activity_spans(hits, "user_id", "event_time", SESSION_GAP)
        lookback_date = (F.min("session_start") - SESSION_GAP).cast("date")
        with temporary(spans, reach=lookback_date) as (staged_spans, stats):
            if stats["rows"]:
                partitions = [
                    day
                    for day in sessions_table.table.partitions()
                    if day >= str(stats["reach"])
                ]
                existing_sessions = sessions_table.touched_by(
                    staged_spans, ["user_id"], batch_id, partitions
                )
                sessions_table.add(
                    SESSIONS.regrouped(merge_sessions(existing_sessions, staged_spans)),
                    batch_id,
                )

    return start_foreach_batch(
        _select_hit_columns(web_events), warehouse, SESSIONS.name, process_batch, every
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    return UpsertTable(warehouse, SESSIONS).read().filter("hits > 0").drop("date")


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Update user sessions as hits arrive, merging two when a late hit closes the gap between them."""
    warehouse = Warehouse(spark, output_dir)
    hits = WEB_EVENTS.stream(spark, data_dir, bytes_per_batch)
    maintain_sessions(hits, warehouse).awaitTermination()
    return read_sessions(warehouse)


def _select_hit_columns(web_events: DataFrame, *extra_cols: str) -> DataFrame:
    """Prune columns up front, since a select inside ``foreachBatch`` is not pushed down to the scan."""
    return to_user_hits(web_events).select("user_id", "event_time", *extra_cols)
