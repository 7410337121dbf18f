"""Resumable full refresh that builds, validates and publishes all ten warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.dates import day_range
from tallyhouse.functions.names import union_all
from tallyhouse.operators.cumulative import build_cumulative_dimension
from tallyhouse.operators.datelists import activity_map_backfill, datelist_backfill
from tallyhouse.operators.history import scd2_backfill
from tallyhouse.operators.metric_arrays import metric_array_backfill
from tallyhouse.plans.activity import model as activity
from tallyhouse.plans.films import model as films
from tallyhouse.plans.games import model as games
from tallyhouse.plans.graph import model as graph
from tallyhouse.plans.traffic import model as traffic
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import materialize, release_materialized
from tallyhouse.sources import raw
from tallyhouse.sources.tables import TableSpec, Warehouse

TABLES = (
    films.ACTORS,
    films.ACTORS_HISTORY,
    games.GAME_FACTS,
    graph.VERTICES,
    graph.EDGES,
    activity.USERS_CUMULATED,
    activity.HOSTS_CUMULATED,
    activity.USER_DEVICES_CUMULATED,
    traffic.ARRAY_METRICS,
    traffic.HOST_ARRAY_METRICS,
)


@dataclass(frozen=True)
class TableBuild:
    """A table's build definition: ``rows`` computes its data from ``inputs`` over ``period``.

    The listed ``partitions`` are published even if they are empty.
    """

    spec: TableSpec
    rows: Callable[[], DataFrame]
    inputs: Sequence[raw.RawTable]
    period: Sequence = ()
    partitions: Sequence = ()


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = films.FIRST_YEAR,
    last_year: int = films.LAST_YEAR,
    first_day: date = activity.FIRST_DAY,
    last_day: date = activity.LAST_DAY,
    first_month: date = traffic.MONTH_START,
) -> DataFrame:
    """Rebuild all ten warehouse tables from the raw tables and return their stored row counts.

    Raw table schemas are validated before anything is written. Each table records its input file
    fingerprints and build period, so a restart skips completed tables. A table is rebuilt if its
    input files or period changed, or if another load has written to it since. The metric arrays
    cover every month from the one containing ``first_month`` through ``last_day``.
    """
    run_concurrently(
        spark, *(partial(table.check, spark, data_dir) for table in raw.RAW_TABLES)
    )
    input_dir = Folder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    fingerprints = {
        table.name: input_dir.fingerprint(table.file_name) for table in raw.RAW_TABLES
    }

    def get_refresh_metadata(build: TableBuild, version: int) -> dict:
        return {
            "folder": input_dir.path,
            "files": {table.name: fingerprints[table.name] for table in build.inputs},
            "period": list(map(str, build.period)),
            "version": version,
        }

    def is_stale(build: TableBuild) -> bool:
        manifest = warehouse.table(build.spec).manifest()
        return manifest.notes.get("refresh") != get_refresh_metadata(
            build, manifest.version
        )

    def build_sequentially(*builds: TableBuild) -> None:
        for build in filter(is_stale, builds):
            table = warehouse.table(build.spec)
            metadata = {
                "refresh": get_refresh_metadata(build, table.manifest().version + 1)
            }
            table.publish(
                table.draft(build.rows(), build.partitions, metadata, afresh=True)
            )

    def build_web_tables_from_shared_scan() -> None:
        array_start = min(first_month, last_day).replace(day=1)
        hits = activity.read_hits(spark, data_dir)
        daily_hits = activity.aggregate_daily_hits(
            hits, min(first_day, array_start), last_day
        )
        get_daily_hits = cache(partial(materialize, daily_hits))
        devices = raw.DEVICES.read(spark, data_dir)
        builds = _plan_web_builds(
            get_daily_hits, devices, first_day, array_start, last_day
        )
        if stale_builds := list(filter(is_stale, builds)):
            materialized_hits = get_daily_hits()
            run_concurrently(
                spark, *(partial(build_sequentially, build) for build in stale_builds)
            )
            release_materialized(materialized_hits)

    run_concurrently(
        spark,
        build_web_tables_from_shared_scan,
        partial(
            build_sequentially,
            *_plan_film_builds(warehouse, data_dir, first_year, last_year),
        ),
        *(
            partial(build_sequentially, build)
            for build in _plan_game_builds(spark, data_dir)
        ),
    )
    return union_all(
        warehouse.table(spec)
        .read()
        .agg(lit(spec.name).alias("table_name"), count("*").alias("row_count"))
        for spec in TABLES
    )


def create_views(warehouse: Warehouse) -> None:
    """Register each table, batch or streaming, as a temporary view with the same name.

    A table that has never been published gets an empty view.
    """
    for spec in TABLES:
        df = (
            warehouse.published(spec)
            if warehouse.newest(spec)
            else warehouse.table(spec).read()
        )
        df.createOrReplaceTempView(spec.name)


def _plan_film_builds(
    warehouse: Warehouse, data_dir: str, first_year: int, last_year: int
) -> list[TableBuild]:
    def build_actors() -> DataFrame:
        credits = films.read_credits(warehouse.spark, data_dir)
        return build_cumulative_dimension(
            credits, films.CAREER_MODEL, first_year, last_year
        )

    def build_history() -> DataFrame:
        states = films.to_actor_states(warehouse.table(films.ACTORS).read())
        return scd2_backfill(states, films.HISTORY_LAYOUT, last_year)

    inputs = [raw.ACTOR_FILMS]
    period = [first_year, last_year]
    return [
        TableBuild(
            films.ACTORS, build_actors, inputs, period, range(first_year, last_year + 1)
        ),
        TableBuild(films.ACTORS_HISTORY, build_history, inputs, period, [last_year]),
    ]


def _plan_game_builds(spark: SparkSession, data_dir: str) -> list[TableBuild]:
    def build_graph_table(
        build_sets: Callable[[SparkSession, str], list[DataFrame]],
    ) -> DataFrame:
        return graph.union_and_serialize(build_sets(spark, data_dir))

    details = raw.GAME_DETAILS
    headers = raw.GAMES
    teams = raw.TEAMS
    return [
        TableBuild(
            games.GAME_FACTS,
            partial(games.game_facts, spark, data_dir),
            [details, headers],
        ),
        TableBuild(
            graph.VERTICES,
            partial(build_graph_table, graph.vertex_sets),
            [details, headers, teams],
        ),
        TableBuild(
            graph.EDGES, partial(build_graph_table, graph.game_edge_sets), [details]
        ),
    ]


def _plan_web_builds(
    get_daily_hits: Callable[[], DataFrame],
    devices: DataFrame,
    start: date,
    array_start: date,
    end: date,
) -> list[TableBuild]:
    def plan_snapshots(
        spec: TableSpec, backfill: Callable, *extra_inputs: raw.RawTable, **options
    ) -> TableBuild:
        def build_rows() -> DataFrame:
            return backfill(get_daily_hits(), start=start, end=end, **options)

        return TableBuild(
            spec,
            build_rows,
            [raw.WEB_EVENTS, *extra_inputs],
            [start, end],
            day_range(start, end),
        )

    def plan_arrays(spec: TableSpec, **options) -> TableBuild:
        def build_rows() -> DataFrame:
            return metric_array_backfill(
                get_daily_hits(), start=array_start, end=end, **options
            )

        return TableBuild(spec, build_rows, [raw.WEB_EVENTS], [array_start, end])

    browser_options = {"dimension": devices, "model": activity.BROWSER_ACTIVITY_MODEL}
    return [
        plan_snapshots(
            activity.USERS_CUMULATED,
            datelist_backfill,
            model=activity.USER_DATELIST_MODEL,
        ),
        plan_snapshots(
            activity.HOSTS_CUMULATED,
            datelist_backfill,
            model=activity.HOST_DATELIST_MODEL,
        ),
        plan_snapshots(
            activity.USER_DEVICES_CUMULATED,
            activity_map_backfill,
            raw.DEVICES,
            **browser_options,
        ),
        plan_arrays(traffic.ARRAY_METRICS, model=traffic.DAILY_USER_METRICS),
        plan_arrays(traffic.HOST_ARRAY_METRICS, model=traffic.DAILY_HOST_METRICS),
    ]
