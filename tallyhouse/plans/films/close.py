"""Yearly close: incrementally load the cumulative actors table and its SCD2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.cumulative import (
    build_cumulative_dimension,
    build_next_snapshot,
)
from tallyhouse.operators.history import scd2_backfill, scd2_increment
from tallyhouse.operators.skew import estimate_task_count
from tallyhouse.plans.films.model import (
    ACTORS,
    ACTORS_HISTORY,
    CAREER_MODEL,
    FIRST_YEAR,
    HISTORY_LAYOUT,
    LAST_YEAR,
    to_actor_states,
    read_credits,
)
from tallyhouse.sources.tables import Table, Warehouse

# Target number of entries (yearly state rows or film array elements) sorted per task.
ENTRIES_PER_TASK = 500_000


def actors_yearly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    opening_year: int = LAST_YEAR,
    last_year: int = 2022,
) -> DataFrame:
    """Load every missing year through ``last_year`` and return the history as of each year.

    Each year extends ``actors`` from the previous snapshot and that year's credits, then updates
    the history using only those stored rows. Missing partitions are detected per table, so reruns
    are idempotent and an interrupted run resumes. Missing data through ``opening_year`` is
    backfilled first. The result contains all history versions after ``opening_year``, with each
    actor's cumulative ``film_count``.
    """
    credits = read_credits(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    actors_table = warehouse.table(ACTORS)
    history_table = warehouse.table(ACTORS_HISTORY)
    has_history = history_table.has_partition(opening_year)
    if missing_years := _find_missing_years(
        actors_table, opening_year if has_history else first_year, opening_year
    ):
        snapshots = build_cumulative_dimension(
            credits, CAREER_MODEL, missing_years[0], opening_year
        )
        actors_table.replace_partitions(
            snapshots.filter(col("year").isin(missing_years)), missing_years
        )
    if not has_history:
        states = to_actor_states(actors_table.read())
        states_by_actor = states.repartition(
            _estimate_tasks_for_entries(states, "count(*)"), CAREER_MODEL.key
        )
        history_table.replace_partitions(
            scd2_backfill(states_by_actor, HISTORY_LAYOUT, opening_year), [opening_year]
        )

    incremental_years = range(opening_year + 1, last_year + 1)
    for year in incremental_years:
        if not actors_table.has_partition(year):
            actors_table.replace_partitions(
                _build_next_year_snapshot(actors_table.read([year - 1]), credits, year),
                [year],
            )
        if not history_table.has_partition(year):
            states = to_actor_states(actors_table.read([year]))
            updated_history = scd2_increment(
                history_table.read([year - 1]), states, HISTORY_LAYOUT, year
            )
            history_table.replace_partitions(updated_history, [year])

    film_counts = actors_table.read(incremental_years).selectExpr(
        "year AS current_year", "actorid", "bigint(size(films.filmid)) AS film_count"
    )
    return history_table.read(incremental_years).join(
        film_counts, ["current_year", "actorid"], "left"
    )


def _build_next_year_snapshot(
    previous_snapshot: DataFrame, credits: DataFrame, year: int
) -> DataFrame:
    """Build the snapshot for ``year`` from co-partitioned inputs.

    Both sides of the join need the same partition count, or Spark reverts to the session default.
    """
    num_partitions = _estimate_tasks_for_entries(
        previous_snapshot, "sum(size(films.votes))"
    )
    join_inputs = (
        df.repartition(num_partitions, CAREER_MODEL.key)
        for df in (previous_snapshot, credits)
    )
    return build_next_snapshot(*join_inputs, CAREER_MODEL, year)


def _estimate_tasks_for_entries(df: DataFrame, count_expr: str) -> int:
    """Estimate the task count from the SQL aggregate ``count_expr``. Triggers a Spark action."""
    return estimate_task_count(
        df, df.selectExpr(count_expr).first()[0] or 0, ENTRIES_PER_TASK
    )


def _find_missing_years(table: Table, first_year: int, last_year: int) -> list[int]:
    published_years = set(table.partitions())
    return [
        year
        for year in range(first_year, last_year + 1)
        if str(year) not in published_years
    ]
