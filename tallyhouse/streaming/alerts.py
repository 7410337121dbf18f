"""Alerts for hosts whose traffic spikes or stops.

Only on-time hits are counted, bucketed by ingestion time. Alerts therefore never wait for late data
and are never retracted.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.alerts import (
    SPIKE_WINDOWS,
    TICK_INTERVAL,
    AlertRule,
    detect_volume_alerts,
)
from tallyhouse.runtime.scratch import temporary
from tallyhouse.sources.raw import BYTES_PER_BATCH, WEB_EVENTS
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.live import AppendOnlyTable, start_foreach_batch

ON_TIME_THRESHOLD = timedelta(hours=1)

ON_TIME_HITS = TableSpec(
    "host_prompt_hits",
    "source string, tick bigint, hits bigint, date date",
    partition="date",
)
ALERTS = TableSpec(
    "host_alerts",
    """host_name string, kind string, since timestamp_ntz, raised_at timestamp_ntz,
    observed_hits bigint, expected_hits double""",
    key=("host_name", "kind", "raised_at"),
    domains={"kind": ("spike", "silence")},
)


def maintain_alerts(
    web_events: DataFrame,
    warehouse: Warehouse,
    rule: AlertRule = AlertRule(),
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch's hit counts, re-evaluate the affected dates and raise any new alerts.

    Batches may arrive out of order.
    """
    alerts_table = AppendOnlyTable(warehouse, ALERTS)
    counts_table = AppendOnlyTable(warehouse, ON_TIME_HITS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tick_counts = batch.groupBy("source", "tick", "date").agg(
            count("*").alias("hits")
        )
        with temporary(tick_counts, days=collect_set("date")) as (staged_counts, stats):
            counts_table.add(ON_TIME_HITS.regrouped(staged_counts), batch_id)
        stored_dates = set(map(date.fromisoformat, counts_table.table.partitions()))
        affected_dates = (
            _expand_dates(stats["days"], 0, rule.memory_days) & stored_dates
        )
        lookback_counts = counts_table.read(
            _expand_dates(affected_dates, -rule.memory_days, 0)
        )
        totals = lookback_counts.groupBy("source", "tick").agg(
            F.sum("hits").alias("hits")
        )
        with temporary(totals) as (staged_totals, _):
            candidates = detect_volume_alerts(staged_totals, rule).withColumns(
                {
                    "host_name": col("source"),
                    "since": _tick_to_timestamp("since"),
                    "raised_at": _tick_to_timestamp("tick"),
                }
            )
            candidates = candidates.filter(
                col("raised_at").cast("date").isin(*affected_dates)
            )
            alerts_table.add(
                _filter_new_alerts(candidates, alerts_table.before(batch_id)), batch_id
            )

    delay = col("loaded_at") - col("event_time")
    on_time_hits = web_events.filter(
        isnotnull("host") & (F.abs(delay) <= ON_TIME_THRESHOLD)
    ).select(
        col("host").alias("source"),
        floor((col("loaded_at") - _epoch()).cast("long") / TICK_INTERVAL.seconds).alias(
            "tick"
        ),
        col("loaded_at").cast("date").alias("date"),
    )
    return start_foreach_batch(
        on_time_hits, warehouse, ALERTS.name, process_batch, every
    )


def stream_host_live_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    false_alarms_per_day: float = AlertRule.false_alarms_per_day,
) -> DataFrame:
    """Raise an alert as soon as a host's traffic spikes or stops, ignoring late hits.

    Each host is compared with its own baseline rate over the past week, so under normal traffic it
    raises at most about ``false_alarms_per_day`` alerts per day.
    """
    warehouse = Warehouse(spark, output_dir)
    hits = WEB_EVENTS.stream(spark, data_dir, bytes_per_batch)
    maintain_alerts(hits, warehouse, AlertRule(false_alarms_per_day)).awaitTermination()
    return AppendOnlyTable(warehouse, ALERTS).read()


def _filter_new_alerts(candidates: DataFrame, existing_alerts: DataFrame) -> DataFrame:
    """Drop candidates that overlap an existing alert of the same host and kind.

    Additional counts can shift an alert's time range slightly without making it a new incident.
    """
    tolerance = when(
        col("kind") == "spike", max(SPIKE_WINDOWS) * TICK_INTERVAL
    ).otherwise(timedelta(0))
    existing_ranges = existing_alerts.select(
        struct("host_name", "kind").alias("subject"),
        (col("since") - tolerance).alias("first"),
        (col("raised_at") + tolerance).alias("last"),
    )
    is_same_incident = expr(
        "struct(host_name, kind) = subject AND since <= last AND raised_at >= first"
    )
    return candidates.join(existing_ranges, is_same_incident, "left_anti")


def _expand_dates(dates: Iterable[date], min_offset: int, max_offset: int) -> set[date]:
    return {
        day + timedelta(days=offset)
        for day in dates
        for offset in range(min_offset, max_offset + 1)
    }


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _tick_to_timestamp(tick_col: str) -> Column:
    return _epoch() + lit(TICK_INTERVAL) * col(tick_col)
