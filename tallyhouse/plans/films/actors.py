"""The cumulative actors table: yearly snapshots of each actor's films to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cumulative import (
    build_cumulative_dimension,
    build_next_snapshot,
    flag_active,
    build_period_spine,
)
from tallyhouse.plans.films.model import (
    ACTORS,
    CAREER_MODEL,
    FIRST_YEAR,
    LAST_YEAR,
    NEXT_YEAR,
    read_credits,
)
from tallyhouse.sources.tables import Warehouse


def actors_cumulative_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Rebuild ``actors``: one row per actor and year with films to date, class and active flag.

    A single year's snapshot can answer career-level queries without a join or an aggregation.
    """
    snapshots = build_cumulative_dimension(
        read_credits(spark, data_dir), CAREER_MODEL, first_year, last_year
    )
    return Warehouse(spark, output_dir).table(ACTORS).replace(snapshots)


def actors_cumulative_year_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = NEXT_YEAR,
) -> DataFrame:
    """Add one year to ``actors`` using only the previous snapshot and that year's credits.

    If the previous year's snapshot is missing, it is backfilled first.
    """
    credits = read_credits(spark, data_dir)
    actors_table = Warehouse(spark, output_dir).table(ACTORS)
    if not actors_table.has_partition(year - 1):
        previous_snapshot = build_cumulative_dimension(
            credits, CAREER_MODEL, year - 1, year - 1
        )
        actors_table.replace_partitions(previous_snapshot, [year - 1])
    snapshot = build_next_snapshot(
        actors_table.read([year - 1]), credits, CAREER_MODEL, year
    )
    return actors_table.replace_partitions(snapshot, [year])


def actor_activity_calendar(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return one row per actor and year since their debut, flagging the years with a film."""
    credits = read_credits(spark, data_dir)
    year_spine = build_period_spine(credits, "actorid", "year", first_year, last_year)
    return flag_active(year_spine, credits, "actorid", "year")
