"""Reports return the same rows from published tables as from raw tables."""

import pytest

from tallyhouse.catalog import read_expected_sql
from tallyhouse.plans import activity, films, games, graph, traffic
from tallyhouse.runtime.concurrency import run_concurrently
from tests.support import assert_matches_sql, jan, rows

LOADS = [
    films.actors_cumulative_backfill,
    films.actors_history_increment,
    games.game_fact_load,
    graph.graph_vertices_load,
    graph.graph_edges_load,
    activity.users_cumulated_daily_load,
    activity.user_devices_daily_merge,
    traffic.user_metric_array_backfill,
    traffic.late_hits_repair,
]
REPORTS = [
    films.actor_change_streaks,
    films.actor_class_transitions,
    films.actor_class_yearly_trend,
    games.player_absence_rate,
    graph.graph_player_neighbours,
    activity.user_activity_calendar,
    activity.user_activity_bitmask,
    activity.user_device_bitmask,
    activity.engagement_histogram,
    traffic.metric_array_daily_totals,
    traffic.host_metric_array_rollup,
    traffic.host_traffic_trend,
    traffic.host_traffic_anomalies,
]


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded"))
    run_concurrently(
        spark, *(lambda load=load: load(spark, awkward, root) for load in LOADS)
    )
    return root


@pytest.mark.parametrize("report", REPORTS)
def test_report_runs_without_raw_tables(spark, awkward, loaded, tmp_path, report):
    result = report(spark, str(tmp_path / "missing"), warehouse_dir=loaded)
    assert_matches_sql(result, read_expected_sql(report), awkward)


def test_credits_point_in_time_lookup_uses_published_history(spark, awkward, loaded):
    job = films.credits_point_in_time
    assert_matches_sql(
        job(spark, awkward, warehouse_dir=loaded), read_expected_sql(job), awkward
    )


def test_published_arrays_are_aligned(spark, awkward, loaded):
    lengths = traffic.metric_array_length_check(spark, awkward, warehouse_dir=loaded)
    assert set(rows(lengths, "array_length", "is_aligned")) == {(31, True), (2, True)}


def test_missing_snapshot_raises_instead_of_returning_empty_report(
    spark, awkward, loaded
):
    with pytest.raises(LookupError, match="users_cumulated 2023-01-05"):
        activity.user_activity_bitmask(
            spark, awkward, warehouse_dir=loaded, as_of=jan(5)
        )
