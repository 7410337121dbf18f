"""Streaming updates to the actors' SCD Type 2 history from film credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.cumulative import states_from_totals
from tallyhouse.operators.history import scd2_backfill
from tallyhouse.plans.films.model import (
    ACTORS_HISTORY,
    CAREER_MODEL,
    FIRST_YEAR,
    HISTORY_LAYOUT,
    NEXT_YEAR,
    to_actor_states,
)
from tallyhouse.sources.raw import ACTOR_FILMS, BYTES_PER_BATCH
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.live import UpsertTable, start_aggregate_upserts


def maintain_actor_history(
    actor_films: DataFrame,
    warehouse: Warehouse,
    first_year: int = FIRST_YEAR,
    last_year: int = NEXT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Add each batch to the yearly totals and rebuild the SCD2 intervals of affected actors only.

    State per actor has a fixed size: a rating sum and count for each year of the history, plus one
    bucket for all earlier years.
    """
    years = range(first_year - 1, last_year + 1)

    def build_yearly_agg_sql(agg_func: str) -> str:
        return f"array({', '.join(f'{agg_func}(if(year = {y}, rating, NULL))' for y in years)})"

    career_totals = (
        actor_films.filter(col("film_year") <= last_year)
        .withColumn("year", greatest("film_year", lit(years[0])))
        .groupBy("actorid")
        .agg(
            expr("max(if(actor IS NULL, NULL, struct(film_year, actor))).actor").alias(
                "actor"
            ),
            collect_set("year").alias("years"),
            expr(build_yearly_agg_sql("sum")).alias("sums"),
            expr(build_yearly_agg_sql("count")).alias("counts"),
        )
    )

    def build_scd2_intervals(updated_df: DataFrame) -> DataFrame:
        totals = updated_df.withColumn("year", explode("years")).selectExpr(
            "actorid",
            "year",
            "actor",
            f"sums[year - {years[0]}] AS score_sum",
            f"counts[year - {years[0]}] AS score_count",
        )
        states = to_actor_states(
            states_from_totals(totals, CAREER_MODEL, first_year, last_year)
        )
        return scd2_backfill(states, HISTORY_LAYOUT, last_year)

    history_table = UpsertTable(warehouse, ACTORS_HISTORY, entity=HISTORY_LAYOUT.key)
    return start_aggregate_upserts(
        career_totals, warehouse, history_table, build_scd2_intervals, every
    )


def stream_actors_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Update the actors' history as credits arrive, restating past intervals for late credits."""
    warehouse = Warehouse(spark, output_dir)
    credits = ACTOR_FILMS.stream(spark, data_dir, bytes_per_batch)
    maintain_actor_history(credits, warehouse).awaitTermination()
    return (
        UpsertTable(warehouse, ACTORS_HISTORY, entity=HISTORY_LAYOUT.key)
        .read()
        .drop("actor_name")
    )
