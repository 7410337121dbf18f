"""Reports on actor careers and quality class trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    sort_array,
    try_divide,
    when,
)

from tallyhouse.functions.arrays import consecutive_runs
from tallyhouse.plans.films.model import (
    FIRST_YEAR,
    HISTORY_LAYOUT,
    LAST_YEAR,
    QUALITY_CLASSES,
    get_history_for_report,
    read_credits,
    get_states_for_report,
)


def actor_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each career: its span, longest active streak, comebacks and longest gap."""
    return (
        read_credits(spark, data_dir)
        .filter("year IS NOT NULL")
        .groupBy("actorid")
        .agg(
            sort_array(collect_set("year")).alias("years"),
            count_distinct("filmid").alias("film_count"),
        )
        .withColumn("runs", consecutive_runs(col("years")))
        .select(
            "actorid",
            array_min("years").alias("first_year"),
            array_max("years").alias("last_year"),
            array_size("years").cast("long").alias("active_years"),
            "film_count",
            array_max("runs.length").cast("long").alias("longest_run"),
            (array_size("runs") - 1).cast("long").alias("comebacks"),
            coalesce(array_max("runs.gap"), lit(0)).cast("long").alias("longest_break"),
        )
    )


def actor_class_transitions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: int = LAST_YEAR,
) -> DataFrame:
    """Count actors per year and quality class transition; ``from_class`` is ``new`` for debuts."""
    previous_class = lag("quality_class", default="new").over(HISTORY_LAYOUT.in_order())
    from_class_total = F.sum("actor_count").over(
        Window.partitionBy("year", "from_class")
    )
    return (
        get_states_for_report(spark, data_dir, warehouse_dir, as_of)
        .select(
            "year",
            previous_class.alias("from_class"),
            col("quality_class").alias("to_class"),
        )
        .groupBy("year", "from_class", "to_class")
        .agg(count("*").alias("actor_count"))
        .withColumn("share", col("actor_count") / from_class_total)
    )


def actor_class_yearly_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: int = LAST_YEAR,
) -> DataFrame:
    """Count total and active actors per year and class, with the year-over-year active ratio.

    Identical SCD2 intervals are aggregated before being exploded into years, so the exploded row
    count does not grow with the number of actors.
    """
    yearly_counts = (
        get_history_for_report(spark, data_dir, warehouse_dir, as_of)
        .groupBy("quality_class", "is_active", "start_date", "end_date")
        .count()
        .select(
            explode(sequence("start_date", "end_date")).alias("year"),
            "quality_class",
            col("count").alias("actors"),
            when(col("is_active"), col("count")).alias("active"),
        )
    )
    zero_counts = spark.range(FIRST_YEAR, as_of + 1, numPartitions=1).select(
        col("id").cast("int").alias("year"),
        explode(lit(list(QUALITY_CLASSES))).alias("quality_class"),
        lit(0).alias("actors"),
        lit(0).alias("active"),
    )
    previous_active_count = lag("active_count").over(
        Window.partitionBy("quality_class").orderBy("year")
    )
    return (
        yearly_counts.unionByName(zero_counts)
        .groupBy("year", "quality_class")
        .agg(
            F.sum("actors").alias("actor_count"), F.sum("active").alias("active_count")
        )
        .withColumn("active_ratio", try_divide("active_count", previous_active_count))
    )
