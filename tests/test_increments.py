"""Incremental loads match a full rebuild when given new input, gaps or different periods."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import read_expected_sql
from tallyhouse.operators.quality import ConstraintViolation
from tallyhouse.plans import activity, films, games, graph, traffic
from tallyhouse.plans.activity.model import FIRST_DAY, HOSTS_CUMULATED, USERS_CUMULATED
from tallyhouse.plans.films.model import ACTORS, ACTORS_HISTORY
from tallyhouse.plans.traffic.model import ARRAY_METRICS, HOST_ARRAY_METRICS
from tallyhouse.plans.warehouse import (
    activity_warehouse_sync,
    sync,
    warehouse_consistency_report,
    warehouse_full_refresh,
)
from tallyhouse.plans.warehouse.refresh import TABLES
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import stream_host_metric_arrays
from tests.support import (
    assert_matches_sql,
    jan_timestamp,
    make_hit,
    jan,
    rows,
    write_raw_tables,
)

FEBRUARY_2 = date(2023, 2, 2)


def inject_publish_failure(monkeypatch, spec):
    original_publish = Table.publish

    def publish_or_fail(table, draft):
        if table.spec is spec:
            raise InterruptedError
        return original_publish(table, draft)

    monkeypatch.setattr(Table, "publish", publish_or_fail)


def test_season_merge_rerun_picks_up_new_late_and_corrected_games(
    spark, sample, warehouse, tmp_path
):
    job = graph.pair_edges_season_merge
    game_headers = pq.read_table(f"{sample}/games.parquet").to_pylist()
    box_scores = pq.read_table(f"{sample}/game_details.parquet").to_pylist()
    # Omit a fifth of the games; others have box scores missing or assigned to a lower team ID.
    initial_box_scores = [
        (
            row | {"team_id": 0, "team_abbreviation": "OLD", "pts": 7}
            if i % 11 == 0
            else row
        )
        for i, row in enumerate(box_scores)
        if row["game_id"] % 5 and i % 40
    ]
    job(
        spark,
        write_raw_tables(
            tmp_path / "early", games=game_headers, game_details=initial_box_scores
        ),
        warehouse.root,
    )
    rebuild_sql = f"SELECT * EXCLUDE (added_games) FROM ({read_expected_sql(job)})"
    assert_matches_sql(
        job(spark, sample, warehouse.root).drop("added_games"), rebuild_sql, sample
    )


def test_snapshot_gap_is_reported_and_backfilled(spark, sample, warehouse):
    def get_failed_checks():
        report = warehouse_consistency_report(spark, sample, warehouse.root)
        return rows(report.filter("unmatched_rows > 0"), "check_name")

    traffic.user_metric_array_backfill(spark, sample, warehouse.root)
    activity.users_cumulated_backfill(spark, sample, warehouse.root, last_day=jan(27))
    assert get_failed_checks() == []
    activity.users_cumulated_daily_load(spark, sample, warehouse.root)
    assert get_failed_checks() == [("days_in_users_cumulated",)]
    activity.activity_snapshots_catch_up(spark, sample, warehouse.root)
    stored = warehouse.published(USERS_CUMULATED)
    assert_matches_sql(
        stored, read_expected_sql(activity.users_cumulated_backfill), sample
    )


def test_upsert_backfills_skipped_days(spark, sample, warehouse):
    job = traffic.user_metric_array_daily_upsert
    for day in (jan(4), jan(10), FEBRUARY_2):
        upserted = job(spark, sample, warehouse.root, day)
    assert rows(upserted) == rows(job(spark, sample, day=FEBRUARY_2))

    job = traffic.host_metric_array_month_load
    for day in (jan(4), jan(31)):
        loaded = job(spark, sample, warehouse.root, day, day)
    assert_matches_sql(loaded, read_expected_sql(job), sample)


def test_player_history_increment_needs_only_new_season(
    spark, sample, warehouse, tmp_path
):
    job = games.player_history_increment
    job(spark, sample, warehouse.root, season=2021)
    game_headers = pq.read_table(
        f"{sample}/games.parquet", filters=[("season", "=", 2022)]
    )
    season_filter = [("game_id", "in", game_headers["game_id"].to_pylist())]
    box_scores = pq.read_table(
        f"{sample}/game_details.parquet", filters=season_filter
    ).to_pylist()
    data_dir = write_raw_tables(
        tmp_path / "raw", games=game_headers.to_pylist(), game_details=box_scores
    )
    assert_matches_sql(
        job(spark, data_dir, warehouse.root), read_expected_sql(job), sample
    )


def test_repair_needs_only_days_with_late_hits(spark, warehouse, tmp_path):
    on_time_hits = [
        make_hit(1, jan_timestamp(2)),
        make_hit(1, jan_timestamp(5)),
        make_hit(2, jan_timestamp(9)),
    ]
    data_dir = write_raw_tables(tmp_path / "all", web_events=on_time_hits)
    traffic.late_hits_repair(spark, data_dir, warehouse.root)
    late_hits = [
        make_hit(user, jan_timestamp(5), loaded_at=jan_timestamp(9)) for user in (1, 3)
    ] + [make_hit(4, jan_timestamp(2), loaded_at=jan_timestamp(3))]
    data_dir = write_raw_tables(
        tmp_path / "late", web_events=[on_time_hits[1], *late_hits]
    )
    repaired = traffic.late_hits_repair(
        spark, data_dir, warehouse.root, delivered_since=jan(8)
    )
    assert rows(repaired) == [("a.example", jan(5), 1, 1, 3, 2)]
    stored = rows(warehouse.published(HOST_ARRAY_METRICS), "metric_array_hit")
    assert stored == [([0, 1, 0, 0, 3, 0, 0, 0, 1],)]


def test_interrupted_yearly_close_resumes_and_writes_sorted_files(
    spark, sample, warehouse, monkeypatch
):
    job = films.actors_yearly_close
    tables = [warehouse.table(s) for s in (ACTORS, ACTORS_HISTORY)]
    job(spark, sample, warehouse.root, last_year=2021)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_publish_failure(patch, ACTORS_HISTORY)
        job(spark, sample, warehouse.root)
    for _ in range(2):
        assert_matches_sql(
            job(spark, sample, warehouse.root), read_expected_sql(job), sample
        )
        assert [table.manifest().version for table in tables] == [3, 3]
    for table, sort_cols in zip(tables, (["actorid"], ["actorid", "start_date"])):
        for path in table.read().inputFiles():
            stored = pq.ParquetFile(path.removeprefix("file://")).read(sort_cols)
            assert stored == stored.sort_by(
                [(column, "ascending") for column in sort_cols]
            )


def test_sync_rewrites_only_changed_partitions_and_resumes_after_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    february = datetime(2023, 2, 1, 12)
    old_hits = [
        make_hit(1, datetime(2022, 12, 20)),
        make_hit(1, jan_timestamp(3)),
        make_hit(2, jan_timestamp(29)),
    ]
    new_hits = [
        make_hit(1, jan_timestamp(10)),
        make_hit(1, jan_timestamp(10), loaded_at=jan_timestamp(30)),
        make_hit(1, jan_timestamp(28)),
    ]
    new_hits += [
        make_hit(3, jan_timestamp(28), loaded_at=jan_timestamp(30)),
        make_hit(2, february),
    ]
    new_hits += [make_hit(None, jan_timestamp(31), loaded_at=february)]
    devices = [{"device_id": 1, "browser_type": "Other"}]
    full_dir = write_raw_tables(
        tmp_path / "all", web_events=old_hits + new_hits, devices=devices
    )
    incremental_dir = write_raw_tables(
        tmp_path / "new", web_events=new_hits, devices=devices
    )

    sync.sync_activity(warehouse, full_dir, jan(29), FIRST_DAY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_publish_failure(patch, ARRAY_METRICS)
        activity_warehouse_sync(spark, incremental_dir, warehouse.root)
    report = activity_warehouse_sync(spark, incremental_dir, warehouse.root)
    assert_matches_sql(report, read_expected_sql(activity_warehouse_sync), full_dir)
    activity_warehouse_sync(spark, incremental_dir, warehouse.root)
    assert {
        warehouse.table(spec).manifest().version for spec in sync.SYNCED_TABLES
    } == {3}

    def get_rewritten_partitions(spec):
        before, after = (
            warehouse.table(spec).manifest(version).folders for version in (1, 2)
        )
        return sorted(period for period in after if after[period] != before.get(period))

    assert get_rewritten_partitions(USERS_CUMULATED) == [
        "2023-01-28",
        "2023-01-29",
        "2023-01-30",
    ]
    assert get_rewritten_partitions(HOSTS_CUMULATED) == ["2023-01-30"]
    assert get_rewritten_partitions(ARRAY_METRICS) == ["2023-01-01"]


def test_sync_publishes_nothing_if_consistency_check_fails(spark, warehouse, tmp_path):
    valid_dir = write_raw_tables(
        tmp_path / "a", web_events=[make_hit(1, jan_timestamp(2))]
    )
    sync.sync_activity(warehouse, valid_dir, jan(2), jan(1))
    # The day is recomputed from input that is missing its original hit.
    incomplete_dir = write_raw_tables(
        tmp_path / "b",
        web_events=[make_hit(2, jan_timestamp(2), loaded_at=jan_timestamp(3))],
    )
    with pytest.raises(ConstraintViolation, match="user_list_days_in_arrays"):
        sync.sync_activity(warehouse, incomplete_dir, jan(3), jan(1))
    assert {
        warehouse.table(spec).manifest().version for spec in sync.SYNCED_TABLES
    } == {1}
