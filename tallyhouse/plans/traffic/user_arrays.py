"""Each user's daily hits as one array per month."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.names import union_all
from tallyhouse.operators.metric_arrays import (
    array_length_histogram,
    metric_array_backfill,
    update_metric_arrays,
    metric_array_to_daily,
    sum_metric_arrays,
)
from tallyhouse.plans.traffic.model import (
    ARRAY_METRICS,
    HITS_METRIC,
    USER_METRICS,
    get_days_to_load,
    get_latest_hit_date,
)
from tallyhouse.sources.raw import WEB_EVENTS
from tallyhouse.sources.tables import Warehouse


def user_metric_array_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill ``array_metrics`` from all hits, with one array of daily hits per user and month."""
    hits = WEB_EVENTS.read(spark, data_dir)
    arrays = metric_array_backfill(hits, USER_METRICS, None, get_latest_hit_date(hits))
    return Warehouse(spark, output_dir).table(ARRAY_METRICS).replace_partitions(arrays)


def user_metric_array_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = date(2023, 1, 4),
) -> DataFrame:
    """Upsert one day's hits into that month's arrays and return the full table.

    Days skipped since the last load are included, because arrays cannot distinguish missing data
    from zero activity. Other months and metrics are unchanged. If the table does not exist, it is
    first backfilled through the previous day.
    """
    hits, days = WEB_EVENTS.read(spark, data_dir), [day]
    table = Warehouse(spark, output_dir).table(ARRAY_METRICS)
    if table.partitions():
        days = get_days_to_load(table, USER_METRICS, day, day)
    else:
        table.replace(
            metric_array_backfill(hits, USER_METRICS, None, day - timedelta(days=1))
        )
    existing = table.read({load_day.replace(day=1) for load_day in days})
    # update_metric_arrays returns every existing row for its metric, so no second join is needed.
    upserted = update_metric_arrays(existing, hits, USER_METRICS, days)
    table.replace_partitions(
        upserted.unionByName(existing.filter(col("metric_name") != HITS_METRIC))
    )
    return table.read()


def metric_array_daily_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, days: int = 4
) -> DataFrame:
    """Sum the arrays into site-wide daily hit totals for the first ``days`` days of each month."""
    if warehouse_dir:
        arrays = Warehouse(spark, warehouse_dir).published(ARRAY_METRICS)
    else:
        hits = WEB_EVENTS.read(spark, data_dir)
        arrays = metric_array_backfill(
            hits, USER_METRICS, None, get_latest_hit_date(hits)
        )
    totals = sum_metric_arrays(
        arrays, ["metric_name", "month_start"], "metric_array", width=days
    )
    return metric_array_to_daily(
        totals.drop("array_count"), "month_start", "summed_array"
    )


def metric_array_length_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count arrays by length to detect those whose indexes are misaligned with days of the month.

    Element-wise sums require all arrays in a month to have the same length. This checks the
    published arrays or, without a warehouse, compares backfills with and without leading zeros.
    """
    if warehouse_dir:
        layouts = {
            "published": Warehouse(spark, warehouse_dir).published(ARRAY_METRICS)
        }
    else:
        hits = WEB_EVENTS.read(spark, data_dir)
        backfill = partial(
            metric_array_backfill, hits, start=None, end=get_latest_hit_date(hits)
        )
        layouts = {
            "padded": backfill(USER_METRICS),
            "appended": backfill(replace(USER_METRICS, pad=False)),
        }
    arrays = union_all(
        df.withColumn("layout", lit(name)) for name, df in layouts.items()
    )
    num_distinct_lengths = count("*").over(Window.partitionBy("layout", "month_start"))
    histogram = array_length_histogram(
        arrays, "metric_array", by=["layout", "month_start"]
    )
    return histogram.withColumn("is_aligned", num_distinct_lengths == 1)
