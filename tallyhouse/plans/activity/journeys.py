"""User journey analysis: sessions, page transitions and the sign-up funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallyhouse.functions.text import url_page
from tallyhouse.operators.journeys import (
    compute_funnel_depth,
    sessionize,
    compute_transitions,
)
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.plans.activity.model import SESSION_GAP, read_user_hits
from tallyhouse.runtime.scratch import materialize

# Output column and page for each funnel step, in order.
FUNNEL = {
    "pricing_users": "/pricing",
    "signup_users": "/signup",
    "welcome_users": "/welcome",
}


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's hits across hosts and devices with a 30-minute inactivity timeout."""
    distinct_count_columns = {"host_count": "host_name", "device_count": "device_id"}
    hits = read_user_hits(spark, data_dir)
    return sessionize(
        hits, "user_id", "event_time", SESSION_GAP, distinct_count_columns
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and distinct users for each pair of consecutively viewed pages."""
    transition_counts = (
        compute_transitions(
            _read_page_views(spark, data_dir),
            "user_id",
            "event_time",
            "page",
            SESSION_GAP,
        )
        .groupBy(col("from_state").alias("from_page"), col("to_state").alias("to_page"))
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    return (
        with_group_aggregates(
            materialize(transition_counts), "from_page", leaving=F.sum("transitions")
        )
        .withColumn("share", col("transitions") / col("leaving"))
        .drop("leaving")
    )


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per host who view the pricing, sign-up and welcome pages in that order."""
    page_views = _read_page_views(spark, data_dir).filter("host_name IS NOT NULL")
    pages = list(FUNNEL.values())
    step_counts = [
        count_if(col("depth") > step).alias(name) for step, name in enumerate(FUNNEL)
    ]
    return (
        compute_funnel_depth(
            page_views, ["host_name", "user_id"], "event_time", "page", pages
        )
        .groupBy("host_name")
        .agg(*step_counts)
        .withColumn("conversion", col("welcome_users") / col("pricing_users"))
    )


def _read_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = read_user_hits(spark, data_dir).filter("url IS NOT NULL")
    return hits.withColumn("page", url_page("url"))
