"""SCD2 history of each actor's quality class and active status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.cumulative import (
    build_next_snapshot,
    compute_period_totals,
    states_from_totals,
    aggregate_entity_totals,
)
from tallyhouse.operators.history import (
    with_change_streaks,
    diff_history,
    lookup_as_of,
    scd2_increment,
)
from tallyhouse.plans.films.model import (
    ACTORS,
    ACTORS_HISTORY,
    CAREER_MODEL,
    CAREER_TOTALS,
    FIRST_YEAR,
    HISTORY_LAYOUT,
    LAST_YEAR,
    NEXT_YEAR,
    build_actor_history,
    to_actor_states,
    get_history_for_report,
    read_credits,
    get_states_for_report,
)
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.sources.tables import Warehouse


def actor_change_streaks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: int = LAST_YEAR,
) -> DataFrame:
    """Flag the years in which an actor's class or active status changed, and number the streaks."""
    return with_change_streaks(
        get_states_for_report(spark, data_dir, warehouse_dir, as_of), HISTORY_LAYOUT
    )


def actors_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Rebuild ``actors_history_scd``: a row per actor and run of years in the same state."""
    credits = read_credits(spark, data_dir)
    return _backfill_history(
        Warehouse(spark, output_dir), credits, first_year, last_year, afresh=True
    )


def actors_history_increment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    year: int = NEXT_YEAR,
) -> DataFrame:
    """Add one year to the stored history and publish the result as a separate partition.

    The year's states are read from ``actors`` if that partition exists. Otherwise they are derived
    from the previous year's stored data and the new year's credits. If the previous year's history
    is missing, it is backfilled from ``first_year`` first.
    """
    warehouse = Warehouse(spark, output_dir)
    previous_history, states = _get_increment_inputs(
        warehouse, data_dir, first_year, year
    )
    updated_history = scd2_increment(previous_history, states, HISTORY_LAYOUT, year)
    return warehouse.table(ACTORS_HISTORY).replace_partitions(updated_history, [year])


def actors_history_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    year: int = NEXT_YEAR,
) -> DataFrame:
    """Return only the SCD2 intervals that are extended, closed or opened by adding ``year``.

    A downstream replica can stay in sync by upserting these rows. The job has the same inputs as
    ``actors_history_increment`` and may run before or after it.
    """
    previous_history, states = _get_increment_inputs(
        Warehouse(spark, output_dir), data_dir, first_year, year
    )
    updated_history = scd2_increment(
        previous_history,
        states,
        HISTORY_LAYOUT,
        year,
        restamp=False,
        keep_missing=False,
    )
    return updated_history.filter(col(HISTORY_LAYOUT.stamp) == year)


def actors_history_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Restate the history to include late-arriving credits and return the intervals that differ.

    If the ``last_year`` partition is missing, it is first backfilled from the credits loaded by
    the end of that year. The replaced version remains readable.
    """
    credits = read_credits(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    history_table = warehouse.table(ACTORS_HISTORY)
    if not history_table.has_partition(last_year):
        credits_at_year_end = credits.filter(
            col("loaded_at").cast("date") <= date(last_year, 12, 31)
        )
        _backfill_history(warehouse, credits_at_year_end, first_year, last_year)
    previous_history = history_table.read([last_year])
    return diff_history(
        previous_history,
        _backfill_history(warehouse, credits, first_year, last_year),
        HISTORY_LAYOUT,
    )


def credits_point_in_time(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: int = NEXT_YEAR,
) -> DataFrame:
    """Join each credit to the actor's state as of the year before the film; null for a debut."""
    credits = read_credits(spark, data_dir)
    films = (
        credits.filter(col("year") <= as_of)
        .select("actorid", "filmid", "year")
        .distinct()
    )
    history = get_history_for_report(spark, data_dir, warehouse_dir, as_of)
    films_with_state = lookup_as_of(films, history, HISTORY_LAYOUT, col("year") - 1)
    return films_with_state.withColumnRenamed("year", "film_year")


def _backfill_history(
    warehouse: Warehouse,
    credits: DataFrame,
    first_year: int,
    last_year: int,
    afresh: bool = False,
) -> DataFrame:
    """Store the totals the next increment needs, then publish the history as of ``last_year``."""
    history_table = warehouse.table(ACTORS_HISTORY)
    history = build_actor_history(credits, first_year, last_year)
    draft, _ = run_concurrently(
        warehouse.spark,
        lambda: history_table.draft(history, [last_year], afresh=afresh),
        lambda: _store_totals(
            warehouse,
            compute_period_totals(credits, CAREER_MODEL, last_year),
            last_year,
        ),
    )
    return history_table.publish(draft)


def _store_totals(warehouse: Warehouse, totals: DataFrame, year: int) -> DataFrame:
    career_totals = aggregate_entity_totals(totals, CAREER_MODEL).withColumn(
        "as_of", lit(year)
    )
    return warehouse.table(CAREER_TOTALS).replace_partitions(career_totals, [year])


def _get_increment_inputs(
    warehouse: Warehouse, data_dir: str, first_year: int, year: int
) -> tuple[DataFrame, DataFrame]:
    """Return the previous year's history, backfilled if missing, and the states for ``year``."""
    history_table = warehouse.table(ACTORS_HISTORY)
    if not history_table.has_partition(year - 1):
        _backfill_history(
            warehouse, read_credits(warehouse.spark, data_dir), first_year, year - 1
        )
    return history_table.read([year - 1]), to_actor_states(
        _get_actor_states_for_year(warehouse, data_dir, year)
    )


def _get_actor_states_for_year(
    warehouse: Warehouse, data_dir: str, year: int
) -> DataFrame:
    actors_table = warehouse.table(ACTORS)
    totals_table = warehouse.table(CAREER_TOTALS)
    if actors_table.has_partition(year):
        return actors_table.read([year])
    credits = read_credits(warehouse.spark, data_dir)
    candidate_tables = [
        table for table in (totals_table, actors_table) if table.has_partition(year - 1)
    ]
    latest_table = max(
        candidate_tables, key=lambda table: table.published_at(), default=None
    )
    if latest_table is actors_table:
        return build_next_snapshot(
            actors_table.read([year - 1]), credits, CAREER_MODEL, year
        )
    new_totals = compute_period_totals(
        credits.filter(col("year") == year) if candidate_tables else credits,
        CAREER_MODEL,
        year,
    )
    previous_totals = totals_table.read([year - 1]).drop("as_of")
    career_totals = _store_totals(
        warehouse, new_totals.unionByName(previous_totals), year
    )
    return states_from_totals(career_totals, CAREER_MODEL, year, year)
