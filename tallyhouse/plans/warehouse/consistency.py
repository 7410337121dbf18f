"""Reconciliation of the published tables, to catch issues that single-table checks cannot."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)

from tallyhouse.functions.dates import explode_range, truncate_to_month
from tallyhouse.functions.names import union_all
from tallyhouse.operators.graph import VERTEX_KEY
from tallyhouse.operators.metric_arrays import (
    MetricModel,
    last_array_day,
    metric_array_to_daily,
)
from tallyhouse.operators.quality import unmatched_rows
from tallyhouse.plans.activity.model import (
    HOSTS_CUMULATED,
    SNAPSHOT_TABLES,
    USER_DEVICES_CUMULATED,
    USERS_CUMULATED,
    snapshot_activity_dates,
)
from tallyhouse.plans.films.model import ACTORS, ACTORS_HISTORY, HISTORY_LAYOUT
from tallyhouse.plans.games.model import GAME_FACTS
from tallyhouse.plans.graph.model import EDGES, VERTICES
from tallyhouse.plans.traffic.model import (
    ARRAY_METRICS,
    HITS_METRIC,
    HOST_ARRAY_METRICS,
    HOST_METRICS,
    USER_METRICS,
)
from tallyhouse.plans.warehouse.refresh import TABLES, warehouse_full_refresh
from tallyhouse.sources.tables import TableSpec, Warehouse


class Check(NamedTuple):
    """A check that all ``rows`` in ``scope`` exist in ``among``, or vice versa if ``reverse``."""

    rows: DataFrame
    among: DataFrame
    scope: Column | None = None
    reverse: bool = False


Checks = dict[str, Check]


@dataclass(frozen=True)
class TableState:
    """A published or unpublished table version, with its sorted partitions and a reader for them."""

    spec: TableSpec
    partitions: Sequence[str]
    read: Callable[..., DataFrame]

    def latest(self) -> DataFrame:
        return self.read(*self.partitions[-1:])


def warehouse_consistency_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows in each published table that lack an expected match in a related table.

    Tables loaded by different jobs can drift apart, for example when only one was repaired for
    late hits or a day was skipped. Table pairs are compared in both directions over their
    overlapping periods. Checks on missing tables are skipped; an empty warehouse is built first.
    """
    warehouse = Warehouse(spark, output_dir)
    if not any(map(warehouse.newest, TABLES)):
        warehouse_full_refresh(spark, data_dir, warehouse.root)
    tables = {
        spec.name: TableState(
            spec, table.partitions(), partial(warehouse.published, spec)
        )
        for spec in TABLES
        if (table := warehouse.newest(spec))
    }
    checks = (
        _build_film_checks(tables)
        | _build_game_checks(tables)
        | _build_gap_checks(tables)
    )
    checks |= build_activity_checks(tables)
    if not checks:
        raise LookupError(f"{warehouse.root} has no tables that confirm each other")
    return run_checks(checks)


def run_checks(checks: Checks) -> DataFrame:
    """Return the ``checked_rows`` and ``unmatched_rows`` counts for each ``check_name``."""
    return union_all(
        unmatched_rows(*check).select(lit(name).alias("check_name"), "*")
        for name, check in checks.items()
    )


def build_activity_checks(tables: Mapping[str, TableState]) -> Checks:
    """Build checks that reconcile active dates across the activity tables.

    Browser dates must appear in the user date lists, and date lists must match the hit arrays.
    """
    snapshot_dates = {
        spec.name: _get_snapshot_active_dates(tables[spec.name])
        for spec in SNAPSHOT_TABLES
        if spec.name in tables and tables[spec.name].partitions
    }
    checks = {}
    if {USERS_CUMULATED.name, USER_DEVICES_CUMULATED.name} <= set(snapshot_dates):
        user_days, in_user_range = snapshot_dates[USERS_CUMULATED.name]
        browser_days, _ = snapshot_dates[USER_DEVICES_CUMULATED.name]
        checks["browser_days_in_user_lists"] = Check(
            browser_days.filter(in_user_range), user_days
        )
    for entity, snapshot_spec, array_spec, model in (
        ("user", USERS_CUMULATED, ARRAY_METRICS, USER_METRICS),
        ("host", HOSTS_CUMULATED, HOST_ARRAY_METRICS, HOST_METRICS),
    ):
        if snapshot_spec.name in snapshot_dates and array_spec.name in tables:
            list_days, in_list_range = snapshot_dates[snapshot_spec.name]
            array_days, in_array_range = _get_array_active_dates(
                tables[array_spec.name], model
            )
            checks[f"{entity}_array_days_in_lists"] = Check(
                array_days, list_days, in_list_range
            )
            checks[f"{entity}_list_days_in_arrays"] = Check(
                array_days, list_days, in_array_range, reverse=True
            )
    return checks


def _get_snapshot_active_dates(snapshots: TableState) -> tuple[DataFrame, Column]:
    """Return the latest snapshot's active dates per entity and a predicate for its date range."""
    spec = snapshots.spec
    days = snapshots.latest().select(
        spec.key[0], explode(snapshot_activity_dates(spec)).alias("date")
    )
    first_day = (
        snapshots.latest().agg(F.min(array_min(snapshot_activity_dates(spec)))).scalar()
    )
    return days, col("date").between(
        first_day, date.fromisoformat(snapshots.partitions[-1])
    )


def _get_array_active_dates(
    table: TableState, model: MetricModel
) -> tuple[DataFrame, Column]:
    """Return each entity's dates with hits and a predicate for the dates the arrays cover."""
    arrays = table.read()
    if model.layout == "long":
        arrays = arrays.filter(col("metric_name") == HITS_METRIC)
    days = metric_array_to_daily(arrays, "month_start", model.arrays[0]).filter(
        "value > 0"
    )
    in_loaded_month = truncate_to_month("date").isin(
        *map(date.fromisoformat, table.partitions)
    )
    within_end_date = col("date") <= last_array_day(arrays, model).scalar()
    return (
        days.select(col(model.key).cast("string"), "date"),
        in_loaded_month & within_end_date,
    )


def _build_gap_checks(tables: Mapping[str, TableState]) -> Checks:
    """Build checks for gaps in the daily snapshots.

    Each entity in the latest snapshot must appear in every snapshot since its first active date.
    """
    checks = {}
    for spec in SNAPSHOT_TABLES:
        if (snapshots := tables.get(spec.name)) and snapshots.partitions:
            first_snapshot_date = lit(date.fromisoformat(snapshots.partitions[0]))
            start_date = greatest(
                array_min(snapshot_activity_dates(spec)), first_snapshot_date
            )
            expected = snapshots.latest().select(
                spec.key[0], explode_range(start_date, col("date"))
            )
            checks[f"days_in_{spec.name}"] = Check(
                expected, snapshots.read().select(*spec.key)
            )
    return checks


def _build_film_checks(tables: Mapping[str, TableState]) -> Checks:
    actors = tables.get(ACTORS.name)
    history = tables.get(ACTORS_HISTORY.name)
    if not (actors and actors.partitions and history and history.partitions):
        return {}
    state_columns = ["actorid", *HISTORY_LAYOUT.tracked]
    year = col("year")
    exploded_year = explode(sequence(HISTORY_LAYOUT.start, HISTORY_LAYOUT.end)).alias(
        "year"
    )
    history_years = history.latest().select(*state_columns, exploded_year)
    actor_years = actors.read().select(*state_columns, year)
    first_version, last_version = (int(history.partitions[index]) for index in (0, -1))
    in_history_range = year.between(
        history.latest().agg(F.min(HISTORY_LAYOUT.start)).scalar(), last_version
    )
    in_actors_range = year.between(
        int(actors.partitions[0]), int(actors.partitions[-1])
    )
    return {
        "actor_years_in_history": Check(actor_years, history_years, in_history_range),
        "history_years_in_actors": Check(
            actor_years, history_years, in_actors_range, reverse=True
        ),
        "years_in_history_versions": Check(
            history_years.filter(year >= first_version).select(year).distinct(),
            history.read().select(HISTORY_LAYOUT.stamp),
        ),
    }


def _build_game_checks(tables: Mapping[str, TableState]) -> Checks:
    edges, vertices, facts = (
        tables.get(spec.name) for spec in (EDGES, VERTICES, GAME_FACTS)
    )
    checks = {}
    if edges and vertices:
        endpoints = [
            struct(*(col(f"{endpoint}_{name}").alias(name) for name in VERTEX_KEY))
            for endpoint in ("subject", "object")
        ]
        checks["edge_ends_in_vertices"] = Check(
            edges.read().select(inline(array(*endpoints))),
            vertices.read().select(*VERTEX_KEY),
        )
    if edges and facts:
        appearances = edges.read().filter("edge_type = 'plays_in'")
        checks["facts_in_edges"] = Check(
            facts.read().selectExpr("string(dim_player_id)", "string(dim_game_id)"),
            appearances.select("subject_identifier", "object_identifier"),
        )
    return checks
