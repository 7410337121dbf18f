"""Each host's daily hits and unique visitors as two arrays per month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dayofmonth,
    isnotnull,
    lit,
    try_element_at,
)

from tallyhouse.functions.dates import truncate_to_month, is_in_date_range
from tallyhouse.operators.facts import upsert
from tallyhouse.operators.metric_arrays import (
    compute_daily_metrics,
    metric_array_backfill,
    update_metric_arrays,
    patch_metric_arrays,
    sum_metric_arrays,
)
from tallyhouse.plans.activity.model import read_hits
from tallyhouse.plans.traffic.model import (
    HITS_METRIC,
    HOST_ARRAY_METRICS,
    HOST_ARRAYS,
    HOST_METRICS,
    MONTH_END,
    MONTH_START,
    VISITORS_METRIC,
    get_days_to_load,
    get_host_arrays,
    get_latest_hit_date,
    get_last_loaded_date,
)
from tallyhouse.runtime.scratch import materialize, materialize_and_measure
from tallyhouse.sources.tables import Warehouse


def host_metric_array_month_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = MONTH_START,
    last_day: date = MONTH_END,
) -> DataFrame:
    """Upsert a date range into ``host_array_metrics`` and return the affected months' rows.

    Loading a month in one run gives the same rows as loading its days individually, in any order.
    Skipped days are backfilled, because arrays cannot distinguish missing data from zero activity.
    """
    table = Warehouse(spark, output_dir).table(HOST_ARRAY_METRICS)
    days = get_days_to_load(table, HOST_METRICS, first_day, last_day)
    months = {day.replace(day=1) for day in days}
    arrays = update_metric_arrays(
        table.read(months), read_hits(spark, data_dir), HOST_METRICS, days
    )
    return table.replace_partitions(arrays, months)


def host_metric_array_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum all hosts' arrays element-wise. A user who visits two hosts on one day counts twice."""
    arrays, _ = get_host_arrays(spark, data_dir, warehouse_dir)
    metric_columns = [
        col(column).alias(metric) for metric, column in HOST_ARRAYS.items()
    ]
    unpivoted = arrays.unpivot(
        "month_start", metric_columns, "metric_name", "metric_array"
    )
    totals = sum_metric_arrays(
        unpivoted, ["metric_name", "month_start"], "metric_array"
    )
    return totals.withColumnRenamed("array_count", "host_count")


def late_hits_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivered_since: date | None = None,
) -> DataFrame:
    """Recompute metrics for each host and date with late-arriving hits, and report the corrections.

    A visitor may have both on-time and late hits, so affected days are recomputed rather than
    incremented. Only affected days that the table already covers are repaired. Scheduled runs pass
    their previous run date as ``delivered_since`` to skip searching older deliveries. If the table
    does not exist, it is first backfilled without late hits, as the daily loads would have built it.
    """
    hits = read_hits(spark, data_dir)
    is_late = col("loaded_at").cast("date") > col("event_time").cast("date")
    table = Warehouse(spark, output_dir).table(HOST_ARRAY_METRICS)
    if table.exists():
        last_day = get_last_loaded_date(table, HOST_METRICS) or MONTH_END
        loaded_months = [date.fromisoformat(month) for month in table.partitions()]
        hits = hits.filter(
            truncate_to_month(col("event_time").cast("date")).isin(loaded_months)
        )
    else:
        last_day = get_latest_hit_date(hits)
        table.replace(
            metric_array_backfill(hits.filter(~is_late), HOST_METRICS, None, last_day)
        )

    hits = hits.filter(
        is_in_date_range("event_time", None, last_day) & isnotnull("host_name")
    )
    hits = hits.withColumn("date", col("event_time").cast("date"))
    late_hits = hits.filter(
        is_late & is_in_date_range("loaded_at", delivered_since, None)
    )
    affected_keys, stats = materialize_and_measure(
        late_hits.select("host_name", "date").distinct(),
        first_day=F.min("date"),
        last_day=F.max("date"),
        months=collect_set(truncate_to_month("date")),
    )
    affected_hits = hits.join(affected_keys, ["host_name", "date"], "left_semi")
    recomputed = compute_daily_metrics(
        affected_hits, HOST_METRICS, stats["first_day"], stats["last_day"]
    )
    corrections = materialize(
        recomputed.withColumn("month_start", truncate_to_month("date"))
    )
    existing = table.read(stats["months"]).select(
        *HOST_METRICS.row_key, *HOST_METRICS.arrays
    )
    patched = patch_metric_arrays(existing, corrections, HOST_METRICS, last_day)
    table.replace_partitions(upsert(existing, patched, HOST_METRICS.row_key))

    def get_previous_value(metric: str) -> Column:
        value = try_element_at(existing[HOST_ARRAYS[metric]], dayofmonth("date"))
        return coalesce(value, lit(0))

    return corrections.join(existing, HOST_METRICS.row_key, "left").select(
        "host_name",
        "date",
        get_previous_value(HITS_METRIC).alias("stored_hits"),
        get_previous_value(VISITORS_METRIC).alias("stored_visitors"),
        corrections[HOST_ARRAYS[HITS_METRIC]].alias("repaired_hits"),
        corrections[HOST_ARRAYS[VISITORS_METRIC]].alias("repaired_visitors"),
    )
