"""Schema enforcement for loading raw hits into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import split_conforming
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.sources.raw import WEB_EVENTS
from tallyhouse.sources.tables import TableSpec, Warehouse

DAILY_HITS = TableSpec(
    "daily_hits",
    "event_time date, host string, user_id string, device_id string, hits bigint",
    partition="event_time",
    required=("event_time",),
    defaults={"host": "-", "hits": 1},
)
QUARANTINE = TableSpec("daily_hits_quarantine", f"{WEB_EVENTS.columns}, reason string")


def web_events_conform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``daily_hits`` from the raw hits and quarantine rows that violate its schema.

    Every raw row is written to exactly one of the two tables. Returns the accepted rows.
    """
    hits = WEB_EVENTS.read(spark, data_dir)
    accepted, rejected = split_conforming(
        hits, DAILY_HITS.schema, DAILY_HITS.defaults, DAILY_HITS.required
    )
    warehouse = Warehouse(spark, output_dir)
    daily_hits, _ = run_concurrently(
        spark,
        lambda: warehouse.table(DAILY_HITS).replace(DAILY_HITS.regrouped(accepted)),
        lambda: warehouse.table(QUARANTINE).replace(rejected),
    )
    return daily_hits
