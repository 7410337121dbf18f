"""Activity across browsers and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    greatest,
    lead,
    least,
    lit,
    when,
)

from tallyhouse.functions.dates import explode_range
from tallyhouse.functions.sketches import build_distinct_sketch, estimate_distinct_count
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.datelists import active_days, build_category_datelists
from tallyhouse.operators.memberships import with_smallest_member
from tallyhouse.operators.pairs import build_cooccurrence_pairs
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.plans.activity.model import BROWSER_ACTIVITY_MODEL, read_user_hits
from tallyhouse.runtime.scratch import materialize, materialize_and_measure
from tallyhouse.sources.raw import DEVICES, WEB_EVENTS

WINDOW_DAYS = {"weekly_users": 7, "monthly_users": 30}


def browser_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of browsers, both overall and on the same day."""
    hits = read_user_hits(spark, data_dir)
    devices = DEVICES.read(spark, data_dir)
    browser_datelists = materialize(
        build_category_datelists(hits, devices, BROWSER_ACTIVITY_MODEL)
    )
    user_counts = browser_datelists.groupBy("browser_type").count()
    return (
        build_cooccurrence_pairs(browser_datelists, "user_id", "browser_type")
        .groupBy(
            col("a.browser_type").alias("browser_a"),
            col("b.browser_type").alias("browser_b"),
        )
        .agg(
            count("*").alias("shared_users"),
            count_if(arrays_overlap("a.dates", "b.dates")).alias("same_day_users"),
        )
        .join(user_counts.toDF("browser_a", "users_a"), "browser_a")
        .join(user_counts.toDF("browser_b", "users_b"), "browser_b")
        .select(
            "browser_a",
            "browser_b",
            "users_a",
            "users_b",
            "shared_users",
            "same_day_users",
        )
        .withColumn(
            "overlap", expr("shared_users / (users_a + users_b - shared_users)")
        )
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling weekly and monthly active users per browser by merging daily sketches."""
    visits = active_days(
        read_user_hits(spark, data_dir), ["user_id", "device_id"], "event_time"
    )
    daily_sketches, metrics = materialize_and_measure(
        visits.join(DEVICES.read(spark, data_dir).distinct(), "device_id")
        .groupBy("browser_type", col("date").alias("active_on"))
        .agg(build_distinct_sketch("user_id").alias("users")),
        last_date=F.max("active_on"),
    )
    # Each sketch contributes to the rolling windows that contain its date. It is extended past
    # them only to generate rows for inactive days.
    last_date = lit(metrics["last_date"]).cast("date")
    next_active_date = lead("active_on").over(
        Window.partitionBy("browser_type").orderBy("active_on")
    )
    window_end = least(date_add("active_on", max(WINDOW_DAYS.values()) - 1), last_date)
    gap_end = coalesce(date_sub(next_active_date, 1), last_date)
    estimates = [
        estimate_distinct_count(
            when(datediff("date", "active_on") < days, col("users"))
        ).alias(name)
        for name, days in WINDOW_DAYS.items()
    ]
    return (
        daily_sketches.withColumn("until", greatest(window_end, gap_end))
        .withColumn("date", explode_range(col("active_on"), col("until")))
        .groupBy("browser_type", "date")
        .agg(*estimates)
    )


def user_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users transitively linked by shared devices, labeled by their minimum user ID."""
    user_devices = materialize(
        WEB_EVENTS.read(spark, data_dir)
        .filter("user_id IS NOT NULL")
        .select("user_id", "device_id")
        .distinct()
    )
    device_memberships = user_devices.filter("device_id IS NOT NULL")
    edges = with_smallest_member(device_memberships, "user_id", "device_id").select(
        "user_id", "smallest"
    )
    # Assign each device to its minimum user ID so it is counted only once in its cluster.
    device_assignments = device_memberships.groupBy("device_id").agg(
        F.min("user_id").alias("user_id")
    )
    users = (
        user_devices.select("user_id")
        .unionByName(device_assignments, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(count("device_id").alias("devices"))
    )
    return with_group_aggregates(
        connected_components(users, "user_id", edges),
        "component",
        cluster_id=F.min("user_id").cast("string"),
        cluster_users=count("*"),
        cluster_devices=F.sum("devices"),
    ).select(
        col("user_id").cast("string"), "cluster_id", "cluster_users", "cluster_devices"
    )
