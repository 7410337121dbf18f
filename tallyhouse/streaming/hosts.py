"""Streaming updates to the traffic tables: deduplicated hits, hourly counts and monthly arrays."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import truncate_to_month, truncate_to_interval
from tallyhouse.functions.names import union_all
from tallyhouse.operators.metric_arrays import patch_metric_arrays
from tallyhouse.plans.activity.model import to_hits
from tallyhouse.plans.traffic.model import (
    HITS_METRIC,
    HOST_ARRAY_METRICS,
    HOST_ARRAYS,
    HOST_METRICS,
    VISITORS_METRIC,
)
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.runtime.scratch import temporary
from tallyhouse.sources.raw import BYTES_PER_BATCH, WEB_EVENTS
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.live import AppendOnlyTable, UpsertTable, start_foreach_batch

# Events that match on these columns are duplicates of the same hit.
HIT_DEDUP_KEY = ("user_id", "device_id", "host", "event_time", "url")
DISTINCT_HITS = TableSpec(
    "distinct_hits",
    """user_id string, device_id string, host string, event_time timestamp_ntz, url string,
    date date""",
    partition="date",
)

HOUR = timedelta(hours=1)
# How long an hourly window keeps accepting hits after it ends.
ALLOWED_LATENESS = timedelta(hours=24)
HOURLY_TRAFFIC = TableSpec(
    "host_hourly_traffic",
    """host_name string, hour_start timestamp_ntz, hits bigint, anonymous_hits bigint,
    late_hits bigint, date date""",
    key=("host_name", "hour_start"),
    partition="date",
)
LATE_HITS = TableSpec("hits_after_closing", WEB_EVENTS.columns)

LIVE_HOST_ARRAYS = replace(HOST_ARRAY_METRICS, key=tuple(HOST_METRICS.row_key))
# Tracks counted visitors for exact distinct counts. One row per visit lets busy hosts span tasks.
COUNTED_VISITS = TableSpec(
    "host_counted_visits",
    "host_name string, user_id string, date date",
    partition="date",
)


def maintain_distinct_hits(
    web_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append hits not yet in the table, checking only the date partitions present in each batch."""
    hits_table = AppendOnlyTable(warehouse, DISTINCT_HITS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        hits = batch.withColumns(
            {
                "user_id": col("user_id").cast("string"),
                "device_id": col("device_id").cast("string"),
                "date": col("event_time").cast("date"),
            }
        )
        hits_table.add(hits_table.unseen(hits, batch_id), batch_id)

    hit_keys = web_events.select(*HIT_DEDUP_KEY)
    return start_foreach_batch(
        hit_keys, warehouse, DISTINCT_HITS.name, process_batch, every
    )


def stream_hit_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Deduplicate the hit stream into a table, no matter how often or how late a hit is delivered."""
    warehouse = Warehouse(spark, output_dir)
    hits = WEB_EVENTS.stream(spark, data_dir, bytes_per_batch)
    maintain_distinct_hits(hits, warehouse).awaitTermination()
    return AppendOnlyTable(warehouse, DISTINCT_HITS).read().select(*HIT_DEDUP_KEY)


def maintain_hourly_traffic(
    web_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add each batch to the hourly counts, and write hits for closed windows to a separate table.

    Lateness is based on each row's ingestion time, so unlike a watermark it does not depend on
    batch boundaries.
    """
    hourly_table = UpsertTable(warehouse, HOURLY_TRAFFIC)
    late_hits_table = AppendOnlyTable(warehouse, LATE_HITS)
    is_late = col("loaded_at") > col("hour_start") + (HOUR + ALLOWED_LATENESS)
    count_conditions = {
        "hits": ~is_late,
        "anonymous_hits": ~is_late & isnull("user_id"),
        "late_hits": is_late,
    }

    def upsert_counts(hits: DataFrame, batch_id: int) -> None:
        date_col = col("hour_start").cast("date").alias("date")
        counts = hits.groupBy(
            col("host").alias("host_name"), "hour_start", date_col
        ).agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        with temporary(counts, days=collect_set("date")) as (staged_counts, stats):
            existing_counts = hourly_table.touched_by(
                staged_counts, HOURLY_TRAFFIC.key, batch_id, stats["days"]
            )
            grouped = existing_counts.unionByName(staged_counts).groupBy(
                *HOURLY_TRAFFIC.key, "date"
            )
            totals = grouped.agg(
                *(F.sum(name).alias(name) for name in count_conditions)
            )
            hourly_table.add(HOURLY_TRAFFIC.regrouped(totals), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        hits = batch.withColumn("hour_start", truncate_to_interval("event_time", HOUR))
        run_concurrently(
            warehouse.spark,
            lambda: upsert_counts(hits, batch_id),
            lambda: late_hits_table.add(hits.filter(is_late), batch_id),
        )

    valid_hits = web_events.filter("host IS NOT NULL AND event_time IS NOT NULL")
    return start_foreach_batch(
        valid_hits, warehouse, HOURLY_TRAFFIC.name, process_batch, every
    )


def stream_host_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Count hits per host and hour as they arrive; those over a day late are counted separately."""
    warehouse = Warehouse(spark, output_dir)
    hits = WEB_EVENTS.stream(spark, data_dir, bytes_per_batch)
    maintain_hourly_traffic(hits, warehouse).awaitTermination()
    return UpsertTable(warehouse, HOURLY_TRAFFIC).read().drop("date")


def maintain_host_arrays(
    web_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add each batch's hits and previously uncounted visitors to the hosts' monthly arrays."""
    arrays_table = UpsertTable(warehouse, LIVE_HOST_ARRAYS)
    visits_table = AppendOnlyTable(warehouse, COUNTED_VISITS)
    visit_key = COUNTED_VISITS.schema.names

    def process_batch(hits: DataFrame, batch_id: int) -> None:
        with temporary(hits.groupBy(*visit_key).count(), days=collect_set("date")) as (
            visits,
            stats,
        ):
            if stats["rows"]:
                upsert_arrays(
                    visits.filter("host_name IS NOT NULL"), stats["days"], batch_id
                )

    def upsert_arrays(visits: DataFrame, dates: list[date], batch_id: int) -> None:
        visits_table.add(
            visits_table.unseen(visits.select(*visit_key).dropna(), batch_id), batch_id
        )
        previous_end_date = date.fromisoformat(
            arrays_table.table.note("through", str(min(dates)))
        )
        end_date = max(*dates, previous_end_date)
        input_dfs = [visits.drop("user_id"), visits_table.added_by(batch_id, dates)]
        if end_date > previous_end_date:
            # A new day extends all arrays of the previously open month, even for inactive hosts.
            hosts = arrays_table.before(batch_id, [previous_end_date.replace(day=1)])
            input_dfs.append(
                hosts.select("host_name", lit(previous_end_date).alias("date"))
            )
        increments = (
            union_all(input_dfs)
            .groupBy(
                "host_name", "date", truncate_to_month("date").alias("month_start")
            )
            .agg(
                F.sum("count").alias(HOST_ARRAYS[HITS_METRIC]),
                count("user_id").alias(HOST_ARRAYS[VISITORS_METRIC]),
            )
        )
        with temporary(increments, months=collect_set("month_start")) as (
            staged_increments,
            stats,
        ):
            existing_arrays = arrays_table.touched_by(
                staged_increments, HOST_METRICS.row_key, batch_id, stats["months"]
            )
            updated_arrays = patch_metric_arrays(
                existing_arrays, staged_increments, HOST_METRICS, end_date, add=True
            )
            arrays_table.add(updated_arrays, batch_id, {"through": str(end_date)})

    hits_with_date = to_hits(web_events).withColumn(
        "date", col("event_time").cast("date")
    )
    valid_hits = hits_with_date.filter("date IS NOT NULL").select(*visit_key)
    return start_foreach_batch(
        valid_hits, warehouse, LIVE_HOST_ARRAYS.name, process_batch, every
    )


def stream_host_metric_arrays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Update each host's monthly arrays of hits and exact unique visitors as hits arrive."""
    warehouse = Warehouse(spark, output_dir)
    hits = WEB_EVENTS.stream(spark, data_dir, bytes_per_batch)
    maintain_host_arrays(hits, warehouse).awaitTermination()
    return UpsertTable(warehouse, LIVE_HOST_ARRAYS).read()
