"""Host audiences: mergeable distinct visitor counts and audience similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping, when

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.sketches import build_distinct_sketch, estimate_distinct_count
from tallyhouse.operators.metric_arrays import compute_daily_metrics
from tallyhouse.operators.similarity import similar_sets
from tallyhouse.plans.activity.model import read_hits
from tallyhouse.plans.traffic.model import HOST_HITS
from tallyhouse.sources.tables import TableSpec, Warehouse

VISITOR_SKETCHES = TableSpec(
    "host_visitor_sketches",
    "host_name string, date date, month_start date, hits bigint, visitors binary",
    key=("host_name", "date"),
    partition="month_start",
)


def host_visitors_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a visitor sketch per host and day; estimate monthly visitors per host and overall.

    Sketches are mergeable, so each user is counted once across days and hosts.
    """
    model = HOST_HITS.with_metrics(visitors=build_distinct_sketch("user_id"))
    daily = compute_daily_metrics(read_hits(spark, data_dir), model)
    table = Warehouse(spark, output_dir).table(VISITOR_SKETCHES)
    sketches = table.replace_partitions(
        daily.withColumn("month_start", truncate_to_month("date"))
    )
    group_columns = ("host_name", "month_start")
    return (
        sketches.groupingSets([group_columns, ("month_start",)], *group_columns)
        .agg(
            when(grouping("host_name") == 1, "all").otherwise("host").alias("level"),
            F.sum("hits").alias("hits"),
            estimate_distinct_count("visitors").alias("visitors"),
        )
        .select("level", *group_columns, "hits", "visitors")
        .fillna({"host_name": "*"})
    )


def host_audience_overlap_approx(
    spark: SparkSession, data_dir: str, threshold: float = 0.2, min_audience: int = 10
) -> DataFrame:
    """Find pairs of hosts whose visitor sets have a high Jaccard similarity."""
    hits = read_hits(spark, data_dir)
    pairs = similar_sets(hits, "host_name", "user_id", threshold, min_audience)
    return pairs.toDF("host_a", "host_b", "audience_a", "audience_b", "similarity")
