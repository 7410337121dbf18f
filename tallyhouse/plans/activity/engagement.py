"""Engagement metrics over time, derived from each user's list of active dates.

These reports avoid generating a row per user and calendar day. Users are first aggregated by the
gaps between their active dates, and only those counts are expanded across the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from tallyhouse.functions.arrays import consecutive_runs
from tallyhouse.functions.dates import explode_range, truncate_to_week
from tallyhouse.operators.datelists import datelists
from tallyhouse.plans.activity.model import USER_DATELIST_MODEL, read_user_hits
from tallyhouse.runtime.scratch import materialize_and_measure

WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users and stickiness (DAU/MAU) for each day.

    On any given day, only a user's most recent visit is counted, so sums can replace distinct
    counts.
    """
    max_window_days = max(WINDOW_DAYS.values())
    capped_gap_days = least(datediff("next", "date"), lit(max_window_days)).alias(
        "latest_for"
    )
    counts_by_gap = (
        _read_user_active_dates(spark, data_dir)
        .groupBy("date", capped_gap_days)
        .count()
    )
    visit_counts, calendar, _ = _materialize_with_calendar(counts_by_gap)
    window_aggregates = [
        F.sum(when(col("age") < days, col("count"))).alias(name)
        for name, days in WINDOW_DAYS.items()
    ]
    user_counts = (
        visit_counts.withColumn("age", explode_range(lit(0), col("latest_for") - 1))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(*window_aggregates)
    )
    return (
        calendar.join(user_counts, "date", "left")
        .fillna(0)
        .withColumn("stickiness", try_divide("daily_users", "monthly_users"))
    )


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for each day."""
    days_since_previous = datediff("date", "previous")
    daily_counts, calendar, last_date = _materialize_with_calendar(
        _read_user_active_dates(spark, data_dir)
        .groupBy("date")
        .agg(
            count_if(isnull("previous")).alias("new_users"),
            count_if(days_since_previous == 1).alias("retained_users"),
            count_if(days_since_previous > 1).alias("resurrected_users"),
            count_if(~datediff("next", "date").eqNullSafe(1)).alias("leaving"),
        )
    )
    next_day = date_add("date", 1)
    prior_counts = (
        daily_counts.withColumn("later", explode_range(next_day, last_date))
        .groupBy("later")
        .agg(
            F.sum("new_users").alias("known"),
            F.sum(when(col("later") == next_day, col("leaving"))).alias(
                "churned_users"
            ),
        )
        .withColumnRenamed("later", "date")
    )
    return (
        calendar.join(daily_counts, "date", "left")
        .join(prior_counts, "date", "left")
        .fillna(0)
        .selectExpr(
            "date",
            "new_users",
            "retained_users",
            "resurrected_users",
            "churned_users",
            "known - retained_users - resurrected_users - churned_users AS stale_users",
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    week_start = truncate_to_week(col("event_time").cast("date"))
    cohort_counts, metrics = materialize_and_measure(
        datelists(
            read_user_hits(spark, data_dir).withColumn("event_time", week_start),
            USER_DATELIST_MODEL,
        )
        .select(
            array_min(USER_DATELIST_MODEL.dates).alias("cohort_week"),
            explode(USER_DATELIST_MODEL.dates).alias("week"),
        )
        .groupBy("cohort_week", "week")
        .count(),
        last_week=F.max("week"),
    )
    last_offset = (datediff(lit(metrics["last_week"]), "cohort_week") / 7).cast("int")
    week = date_add("cohort_week", 7 * col("week_offset"))
    return (
        cohort_counts.groupBy("cohort_week")
        .agg(map_from_entries(collect_list(struct("week", "count"))).alias("users"))
        .withColumn("week_offset", explode_range(lit(0), last_offset))
        .select(
            "cohort_week",
            "week_offset",
            try_element_at("users", "cohort_week").alias("cohort_size"),
            coalesce(try_element_at("users", week), lit(0)).alias("active_users"),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive active days, with the gap before each streak."""
    user_datelists = datelists(read_user_hits(spark, data_dir), USER_DATELIST_MODEL)
    last_date = user_datelists.agg(F.max(array_max(USER_DATELIST_MODEL.dates))).scalar()
    return (
        user_datelists.withColumn(
            "days", transform(USER_DATELIST_MODEL.dates, unix_date)
        )
        .select("user_id", inline(consecutive_runs(col("days"))))
        .select(
            "user_id",
            date_from_unix_date("first").alias("start_date"),
            date_from_unix_date("last").alias("end_date"),
            col("length").alias("streak_days"),
            col("gap").alias("idle_days_before"),
        )
        .withColumn("is_current", col("end_date") == last_date)
    )


def daily_hits_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median and upper percentiles of hits per active user.

    The estimates use mergeable quantile sketches with a rank error of at most 0.1 percent.
    """
    estimates = percentile_approx("hits", list(QUANTILES.values()), accuracy=1_000)
    return (
        read_user_hits(spark, data_dir)
        .groupBy(col("event_time").cast("date").alias("date"), "user_id")
        .agg(count("*").alias("hits"))
        .groupBy("date")
        .agg(
            count("*").alias("active_users"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("hits").alias("max_hits"),
        )
    )


def _read_user_active_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per user and active ``date``, with the ``previous`` and ``next`` active date."""
    dates = col(USER_DATELIST_MODEL.dates)
    index = col("place")
    return (
        datelists(read_user_hits(spark, data_dir), USER_DATELIST_MODEL)
        .select(dates, posexplode(dates).alias("place", "date"))
        .select(
            "date",
            get(dates, index - 1).alias("previous"),
            get(dates, index + 1).alias("next"),
        )
    )


def _materialize_with_calendar(
    counts: DataFrame,
) -> tuple[DataFrame, DataFrame, Column]:
    """Materialize ``counts`` and return it with a date spine over its range and its last date."""
    materialized_df, metrics = materialize_and_measure(
        counts, first=F.min("date"), last=F.max("date")
    )
    first_date, last_date = (
        lit(metrics[bound]).cast("date") for bound in ("first", "last")
    )
    single_row_df = counts.sparkSession.range(1, numPartitions=1)
    return (
        materialized_df,
        single_row_df.select(explode_range(first_date, last_date).alias("date")),
        last_date,
    )
