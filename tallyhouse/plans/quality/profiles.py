"""Raw table profiles, used to choose validation rules and load schedules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit

from tallyhouse.functions.names import union_all
from tallyhouse.operators.quality import profile_columns
from tallyhouse.sources.raw import RAW_TABLES, WEB_EVENTS


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blank strings and whitespace-padded strings in every raw column."""
    return union_all(
        profile_columns(table.read(spark, data_dir)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in RAW_TABLES
    )


def hit_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per event date, to size the lookback window for repairs.

    ``missed_by_daily_load`` counts the hits that arrived after their event date, and
    ``days_until_complete`` is the number of days until the last one arrived.
    """
    event_date = col("event_time").cast("date")
    days_late = datediff(col("loaded_at").cast("date"), event_date)
    delay = col("loaded_at") - col("event_time")
    return (
        WEB_EVENTS.read(spark, data_dir)
        .filter("event_time IS NOT NULL")
        .groupBy(event_date.alias("date"))
        .agg(
            count("*").alias("hits"),
            count_if(delay < timedelta(0)).alias("from_the_future"),
            count_if(delay > timedelta(hours=1)).alias("over_an_hour_late"),
            count_if(days_late > 0).alias("missed_by_daily_load"),
            greatest(F.max(days_late), lit(0)).alias("days_until_complete"),
        )
    )
