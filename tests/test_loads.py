"""Tests for warehouse state after load jobs, including reruns and resumed runs."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse.catalog import read_expected_sql
from tallyhouse.operators import cumulative
from tallyhouse.plans import activity, films, games, graph, quality, traffic
from tallyhouse.plans.activity.model import FIRST_DAY
from tallyhouse.plans.films.model import ACTORS, ACTORS_HISTORY
from tallyhouse.plans.games.facts import SAME_DAY_DUPLICATES, UNPARSEABLE_MINUTES
from tallyhouse.plans.graph.model import EDGES, VERTICES
from tallyhouse.plans.quality.conformance import QUARANTINE
from tallyhouse.plans.traffic.model import ARRAY_METRICS, HOST_ARRAY_METRICS
from tallyhouse.plans.warehouse import (
    warehouse_consistency_report,
    warehouse_full_refresh,
)
from tallyhouse.plans.warehouse.refresh import create_views
from tallyhouse.sources.raw import SchemaMismatch
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import stream_host_metric_arrays
from tests import awkward_rows
from tests.support import assert_matches_sql, jan, rows, write_raw_tables


def test_yearly_increment_matches_full_rebuild(spark, awkward, warehouse):
    backfilled = films.actors_cumulative_backfill(
        spark, awkward, warehouse.root, first_year=2018
    )
    films.actors_cumulative_year_step(spark, awkward, warehouse.root)
    stored = warehouse.table(ACTORS).read()
    rebuilt = films.actors_cumulative_backfill(
        spark, awkward, first_year=2018, last_year=2021
    )
    assert set(backfilled.inputFiles()) < set(stored.inputFiles())
    assert rows(stored.drop("actor")) == rows(rebuilt.drop("actor"))


def test_daily_load_needs_only_previous_snapshot_and_new_hits(
    spark, awkward, warehouse, tmp_path
):
    job = activity.users_cumulated_daily_load
    job(spark, awkward, warehouse.root, day=jan(30))
    timestamped_hits = [hit for hit in awkward_rows.WEB_EVENTS if hit["event_time"]]
    new_hits = [hit for hit in timestamped_hits if hit["event_time"].date() == jan(31)]
    loaded = job(
        spark, write_raw_tables(tmp_path / "raw", web_events=new_hits), warehouse.root
    )
    assert_matches_sql(loaded, read_expected_sql(job), awkward)


def test_incremental_load_preserves_previous_history(spark, awkward, warehouse):
    films.actors_history_increment(spark, awkward, warehouse.root)
    previous = warehouse.table(ACTORS_HISTORY).read([2020])
    assert_matches_sql(
        previous, read_expected_sql(films.actors_history_backfill), awkward
    )


def test_restatement_publishes_full_history_as_new_version(spark, awkward, warehouse):
    films.actors_history_restatement(spark, awkward, warehouse.root)
    table = warehouse.table(ACTORS_HISTORY)
    assert_matches_sql(
        table.read(), read_expected_sql(films.actors_history_backfill), awkward
    )
    assert rows(table.read(version=1)) != rows(table.read())
    assert films.actors_history_restatement(spark, awkward, warehouse.root).isEmpty()


def test_pair_totals_merged_by_season_match_full_rebuild(spark, awkward, warehouse):
    for season in (2019, 2018, 2022):
        merged = graph.pair_edges_season_merge(spark, awkward, warehouse.root, season)
    rebuild_sql = f"SELECT * EXCLUDE (added_games) FROM ({read_expected_sql(graph.pair_edges_season_merge)})"
    assert_matches_sql(merged.drop("added_games"), rebuild_sql, awkward)


def test_fact_load_reports_same_day_duplicates_and_unparseable_minutes(
    spark, awkward, warehouse
):
    games.game_fact_load(spark, awkward, warehouse.root)
    opening_day = date(2018, 11, 1)
    duplicates = rows(warehouse.table(SAME_DAY_DUPLICATES).read())
    assert duplicates == [(opening_day, 1, 1, 2), (opening_day, 2, 3, 2)]
    unparseable = rows(
        warehouse.table(UNPARSEABLE_MINUTES).read(), "game_id", "player_id"
    )
    assert unparseable == [(2, 1), (2, 1), (3, 3), (3, 5), (3, 6)]


def test_season_reload_preserves_other_fact_partitions(spark, awkward, warehouse):
    job = games.game_fact_load
    original_files = set(job(spark, awkward, warehouse.root).inputFiles())
    reports = (SAME_DAY_DUPLICATES, UNPARSEABLE_MINUTES)
    report_rows = [rows(warehouse.published(spec)) for spec in reports]
    for season in (2018, 1999):
        reloaded = job(spark, awkward, warehouse.root, season)
    assert [rows(warehouse.published(spec)) for spec in reports] == report_rows
    assert_matches_sql(reloaded, read_expected_sql(job), awkward)
    assert {
        "dim_season=2018" in path
        for path in original_files ^ set(reloaded.inputFiles())
    } == {True}


def test_edge_types_share_table_with_type_specific_properties(
    spark, awkward, warehouse
):
    for job in (
        graph.graph_edges_load,
        graph.graph_plays_on_edges,
        graph.graph_edges_load,
    ):
        job(spark, awkward, warehouse.root)
    stored = rows(warehouse.table(EDGES).read())
    pair_properties = ("num_games", "subject_points", "object_points")
    assert len(stored) == len(set(stored))
    assert {(edge[-2], tuple(json.loads(edge[-1]))) for edge in stored} == {
        ("plays_in", ("start_position", "pts", "team_id", "team_abbreviation")),
        (
            "plays_on",
            ("num_games", "total_points", "first_game_date", "last_game_date"),
        ),
        ("plays_against", pair_properties),
        ("shares_team", pair_properties),
    }


def test_daily_upsert_preserves_other_metrics_and_months(spark, awkward, warehouse):
    before = traffic.user_metric_array_daily_upsert(
        spark, awkward, warehouse.root, jan(3)
    )
    table = warehouse.table(ARRAY_METRICS)
    purchases = table.append(before.withColumn("metric_name", lit("purchases")))
    december_files = set(table.read([date(2022, 12, 1)]).inputFiles())
    after = traffic.user_metric_array_daily_upsert(
        spark, awkward, warehouse.root, jan(4)
    )
    assert rows(after.filter("metric_name = 'purchases'")) == rows(purchases)
    assert december_files and december_files < set(after.inputFiles())


def test_out_of_order_host_loads_match_full_month_load(spark, awkward, warehouse):
    job = traffic.host_metric_array_month_load
    for first_day, last_day in ((5, 31), (1, 3), (4, 4)):
        loaded = job(spark, awkward, warehouse.root, jan(first_day), jan(last_day))
    assert_matches_sql(loaded, read_expected_sql(job), awkward)


def test_repair_skips_days_never_loaded(spark, awkward, warehouse):
    loaded = traffic.host_metric_array_month_load(
        spark, awkward, warehouse.root, jan(1), jan(3)
    )
    assert traffic.late_hits_repair(spark, awkward, warehouse.root).isEmpty()
    assert rows(warehouse.table(HOST_ARRAY_METRICS).read()) == rows(loaded)


def test_accepted_and_quarantined_counts_reconcile_after_rerun(
    spark, awkward, warehouse
):
    for _ in range(2):
        accepted = quality.web_events_conform(spark, awkward, warehouse.root)
    reasons = rows(warehouse.table(QUARANTINE).read(), "reason")
    assert reasons == [("event_time is required",)] * 2
    assert accepted.count() + len(reasons) == len(awkward_rows.WEB_EVENTS)


def test_interrupted_refresh_resumes_unfinished_tables(
    spark, awkward, warehouse, monkeypatch
):
    original_stage = Table.stage

    def fail_after_staging_actors(table, df):
        staged = original_stage(table, df)
        if table.spec is ACTORS:
            raise InterruptedError
        return staged

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "stage", fail_after_staging_actors)
        warehouse_full_refresh(spark, awkward, warehouse.root)
    tables = [warehouse.table(spec) for spec in (ACTORS, ACTORS_HISTORY, VERTICES)]
    assert [table.exists() for table in tables] == [False, False, True]

    resumed = warehouse_full_refresh(spark, awkward, warehouse.root)
    assert_matches_sql(resumed, read_expected_sql(warehouse_full_refresh), awkward)
    assert [table.manifest().version for table in tables] == [1, 1, 1]

    warehouse_full_refresh(
        spark, awkward, warehouse.root, first_year=2019, first_day=jan(30)
    )
    assert [table.manifest().version for table in tables] == [2, 2, 1]
    assert rows(tables[0].read().select("year").distinct()) == [(2019,), (2020,)]


def test_consistency_report_detects_table_drift(spark, awkward, warehouse):
    warehouse_full_refresh(spark, awkward, warehouse.root, first_year=2019)
    history = warehouse.table(ACTORS_HISTORY)
    history.replace(history.read().filter("actorid != 'e'"))
    report = warehouse_consistency_report(spark, awkward, warehouse.root)
    failed_checks = rows(
        report.filter("unmatched_rows > 0"), "check_name", "unmatched_rows"
    )
    assert failed_checks == [
        ("actor_years_in_history", 2),
        ("edge_ends_in_vertices", 3),
    ]

    create_views(warehouse)
    missing_actors_sql = (
        "SELECT actorid FROM actors EXCEPT SELECT actorid FROM actors_history_scd"
    )
    assert rows(spark.sql(missing_actors_sql)) == [("e",)]


def test_refresh_rejects_input_schema_mismatch(spark, warehouse, tmp_path):
    data_dir = write_raw_tables(tmp_path / "raw")
    teams = pq.read_table(f"{data_dir}/teams.parquet")
    pq.write_table(teams.drop_columns("arena"), f"{data_dir}/teams.parquet")
    with pytest.raises(SchemaMismatch, match="teams: arena is missing"):
        warehouse_full_refresh(spark, data_dir, warehouse.root)
    assert not (tmp_path / "warehouse").exists()


def test_yearly_close_parallelizes_initial_backfill(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(cumulative, "ITEMS_PER_TASK", 4)
    credits = [
        {"actorid": str(n), "filmid": "f", "film_year": 2019} for n in range(200)
    ]
    data_dir = write_raw_tables(tmp_path / "raw", actor_films=credits)
    result = films.actors_yearly_close(spark, data_dir, warehouse.root)
    assert_matches_sql(result, read_expected_sql(films.actors_yearly_close), data_dir)
    assert len(warehouse.table(ACTORS).read([2020]).inputFiles()) >= 10


def test_yearly_close_scales_history_and_increment_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(films.close, "ENTRIES_PER_TASK", 20)
    credits = [
        {"actorid": str(n), "filmid": "f", "film_year": 2020} for n in range(240)
    ]
    data_dir = write_raw_tables(tmp_path / "raw", actor_films=credits)
    result = films.actors_yearly_close(spark, data_dir, warehouse.root)
    assert_matches_sql(result, read_expected_sql(films.actors_yearly_close), data_dir)
    assert len(warehouse.table(ACTORS_HISTORY).read([2020]).inputFiles()) >= 12
    assert len(warehouse.table(ACTORS).read([2022]).inputFiles()) >= 12
