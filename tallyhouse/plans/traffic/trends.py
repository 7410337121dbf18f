"""Daily traffic time series per host, with trends and anomaly detection.

The series are derived from the monthly arrays, so window functions get one row per calendar day.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lag,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.operators.metric_arrays import MetricModel, metric_arrays_to_series
from tallyhouse.plans.traffic.model import (
    HITS_METRIC,
    HOST_ARRAYS,
    HOST_METRICS,
    get_host_arrays,
)

BASELINE_DAYS = 14
SPIKE_SCORE = 3
DROP_SCORE = -2


def host_traffic_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return daily host metrics with month-to-date hits, a 7-day mean and a week-over-week ratio."""
    host_window = Window.partitionBy("host_name").orderBy("date")
    month_window = Window.partitionBy("host_name", truncate_to_month("date")).orderBy(
        "date"
    )
    series = _get_daily_series(spark, data_dir, warehouse_dir, HOST_METRICS)
    return series.toDF("host_name", "date", "hits", "unique_visitors").withColumns(
        {
            "month_to_date_hits": F.sum("hits").over(month_window),
            "moving_average": avg("hits").over(host_window.rowsBetween(-6, 0)),
            "week_ratio": try_divide("hits", lag("hits", 7).over(host_window)),
        }
    )


def host_traffic_anomalies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag the days on which a host's hits spike or drop relative to the previous two weeks.

    The score is a z-score against that baseline, with the standard deviation floored at 1 hit.
    """
    host_window = Window.partitionBy("host_name").orderBy("date")
    baseline_window = host_window.rowsBetween(-BASELINE_DAYS, -1)
    # Round to six decimals so floating-point error cannot flag a score exactly on a threshold.
    score = F.round("score", 6)
    hits_model = replace(HOST_METRICS, metrics={HOST_ARRAYS[HITS_METRIC]: "count(*)"})
    return (
        _get_daily_series(spark, data_dir, warehouse_dir, hits_model)
        .toDF("host_name", "date", "hits")
        .withColumns(
            {
                "day_number": row_number().over(host_window),
                "baseline": avg("hits").over(baseline_window),
                "spread": greatest(stddev_pop("hits").over(baseline_window), lit(1.0)),
            }
        )
        .filter(col("day_number") > BASELINE_DAYS)
        .withColumn("score", expr("(hits - baseline) / spread"))
        .withColumn(
            "kind", when(score > SPIKE_SCORE, "spike").when(score < DROP_SCORE, "drop")
        )
        .filter("kind IS NOT NULL")
        .drop("day_number", "spread")
    )


def _get_daily_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, model: MetricModel
) -> DataFrame:
    arrays, last_day = get_host_arrays(spark, data_dir, warehouse_dir, model)
    return metric_arrays_to_series(arrays, model, last_day)
