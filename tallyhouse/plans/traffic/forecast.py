"""A forecast of each host's daily hits."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    exists,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tallyhouse.functions.arrays import array_mean
from tallyhouse.functions.dates import explode_range
from tallyhouse.operators.learning import fit_ridge_regression
from tallyhouse.operators.metric_arrays import compute_daily_metrics
from tallyhouse.plans.activity.model import read_hits
from tallyhouse.plans.traffic.model import HOST_HITS, MONTH_END
from tallyhouse.runtime.scratch import materialize

FORECAST_DAYS = 7
HISTORY_DAYS = 28

MEAN_DAYS = {
    "three_days": 3,
    "one_week": 7,
    "two_weeks": 14,
    "four_weeks": HISTORY_DAYS,
}
FEATURES = (*MEAN_DAYS, "median", "same_weekday")


def host_traffic_forecast(
    spark: SparkSession, data_dir: str, as_of: date = MONTH_END
) -> DataFrame:
    """Forecast the next seven days for each host with a hit in the month up to ``as_of``.

    A single ridge regression is fitted across all hosts, with trailing means, the median and the
    same-weekday mean as features. It is trained on weekly cutoffs over each host's full history.
    ``actual_hits`` and the naive baseline ``last_week_hits`` are included for evaluation.
    """
    last_day = as_of + timedelta(FORECAST_DAYS)
    hits_by_age = map_from_entries(
        collect_list(struct(datediff(lit(as_of), "date"), "hits"))
    )
    hosts = materialize(
        compute_daily_metrics(read_hits(spark, data_dir), HOST_HITS, None, last_day)
        .groupBy("host_name")
        .agg(hits_by_age.alias("hits_by_age"))
        .withColumn("first_age", array_max(map_keys("hits_by_age")))
    )
    weeks = explode_range(lit(1), expr(f"int(first_age / {FORECAST_DAYS})"))
    cutoffs = hosts.withColumn("weeks", weeks).withColumn(
        "lag", col("weeks") * FORECAST_DAYS
    )
    # High-traffic hosts have larger errors. Downweight them so a few do not dominate the fit.
    weight = 1 / F.pow(col("four_weeks") + 1, 1.5)
    forecast = fit_ridge_regression(
        _build_forecast_examples(cutoffs),
        FEATURES,
        "actual_hits",
        weight,
        col("two_weeks"),
    )
    is_active = exists(
        map_keys("hits_by_age"), lambda age: age.between(0, as_of.day - 1)
    )
    return _build_forecast_examples(
        hosts.filter(is_active).withColumn("lag", lit(0))
    ).select(
        "host_name",
        date_add(lit(as_of), "ahead").alias("date"),
        "actual_hits",
        "last_week_hits",
        greatest(forecast, lit(0.0)).alias("forecast_hits"),
    )


def _build_forecast_examples(cutoffs: DataFrame) -> DataFrame:
    """Build features and ``actual_hits`` per host, cutoff (``lag`` days ago) and day ``ahead``.

    Days before a host's first hit are missing rather than zero, so the means exclude them.
    """

    def get_hits_at_age(age: Column) -> Column:
        return coalesce(try_element_at("hits_by_age", col("lag") + age), lit(0))

    max_age = least(col("first_age") - col("lag"), lit(HISTORY_DAYS - 1))
    means = {
        name: array_mean(F.slice("history", 1, days))
        for name, days in MEAN_DAYS.items()
    }
    num_days = size("fortnight")
    middle_values = F.slice(
        "fortnight", ceil(num_days / 2).cast("int"), 2 - num_days % 2
    )
    same_weekday_hits = F.filter(
        "history", lambda _, age: (age + col("ahead")) % 7 == 0
    )
    return (
        cutoffs.withColumn(
            "history", transform(sequence(lit(0), max_age), get_hits_at_age)
        )
        .withColumn("fortnight", sort_array(F.slice("history", 1, 14)))
        .withColumns({**means, "median": array_mean(middle_values)})
        .withColumn("ahead", explode_range(lit(1), lit(FORECAST_DAYS)))
        .withColumn("same_weekday", coalesce(array_mean(same_weekday_hits), "one_week"))
        .withColumn("actual_hits", get_hits_at_age(-col("ahead")))
        .withColumn("last_week_hits", get_hits_at_age(7 - col("ahead")))
    )
