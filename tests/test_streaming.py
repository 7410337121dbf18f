"""Live tables are unaffected by arrival order, batch boundaries, replayed batches and restarts."""

import random
from functools import partial
from itertools import count, product

import pytest

from tallyhouse import streaming
from tallyhouse.catalog import read_expected_sql
from tallyhouse.operators.datelists import DateListModel
from tallyhouse.plans import films, games, traffic
from tallyhouse.plans.activity.model import USER_DATELIST_MODEL
from tallyhouse.plans.warehouse.refresh import create_views
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.sources.raw import RAW_TABLES, WEB_EVENTS
from tallyhouse.sources.tables import Table, TableSpec
from tallyhouse.streaming import live
from tallyhouse.streaming.datelists import read_datelist, stream_datelist
from tallyhouse.streaming.hosts import (
    DISTINCT_HITS,
    LATE_HITS,
    maintain_distinct_hits,
    maintain_hourly_traffic,
)
from tallyhouse.streaming.live import AppendOnlyTable, UpsertTable
from tallyhouse.streaming.users import (
    SESSIONS,
    maintain_masks,
    maintain_sessions,
    read_sessions,
)
from tests import awkward_rows
from tests.support import (
    assert_matches_sql,
    jan_timestamp,
    make_hit,
    jan,
    rows,
    write_file,
)

ORDER_INDEPENDENT_JOBS = [
    name for name in streaming.__all__ if name != "stream_host_live_alerts"
]


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    """Return a directory with each edge-case table shuffled and split into three files."""
    input_dir = tmp_path_factory.mktemp("shuffled")
    for table in RAW_TABLES:
        records = awkward_rows.TABLES[table.name]
        shuffled_rows = random.Random(7).sample(records, len(records))
        for i in range(3):
            write_file(
                input_dir / table.file_name / f"{i}.parquet", table, shuffled_rows[i::3]
            )
    return str(input_dir)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes hits to a new source file and runs a stream to completion."""
    file_ids = count()

    def ingest_hits(start_query, *hits):
        write_file(
            tmp_path / WEB_EVENTS.file_name / f"{next(file_ids)}.parquet",
            WEB_EVENTS,
            hits,
        )
        start_query(
            WEB_EVENTS.stream(spark, str(tmp_path)), warehouse
        ).awaitTermination()

    return ingest_hits


@pytest.mark.parametrize("first_files", [1, 3])
def test_rerun_ingests_new_files(spark, awkward, warehouse, tmp_path, first_files):
    job = streaming.stream_host_hourly_traffic
    num_files = first_files + 1
    for i in range(num_files):
        path = tmp_path / WEB_EVENTS.file_name / f"{i}.parquet"
        write_file(path, WEB_EVENTS, awkward_rows.WEB_EVENTS[i::num_files])
        if i >= first_files - 1:
            result = job(spark, str(tmp_path), warehouse.root)
    assert_matches_sql(result, read_expected_sql(job), awkward)


@pytest.mark.parametrize(
    ("maintain", "partitions_read"),
    [
        (partial(stream_datelist, model=USER_DATELIST_MODEL), set()),
        (maintain_masks, set()),
        (maintain_sessions, {"date=2023-01-20"}),
        (maintain_hourly_traffic, {"date=2023-01-20"}),
    ],
)
def test_single_row_batch_reads_only_affected_state_partitions(
    deliver, monkeypatch, maintain, partitions_read
):
    deliver(
        maintain,
        *(
            make_hit(user, jan_timestamp(day))
            for user in range(5)
            for day in (1, 10, 20)
        ),
    )
    original_read, files_read = Table.read, []

    def spy_read(table, *args):
        df = original_read(table, *args)
        files_read.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    deliver(maintain, make_hit(1, jan_timestamp(20)))
    assert {path.split("/")[-2] for path in files_read} == partitions_read


def test_compaction_skips_large_load_and_expires_superseded_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(live, "COMPACT_AFTER", 3)
    monkeypatch.setattr(live, "KEPT_VERSIONS", 1)
    counts = UpsertTable(
        warehouse, TableSpec("counts", "id bigint, n int", key=("id",))
    )
    counts.add(spark.range(50_000).selectExpr("id", "0 AS n"), 0)
    large_load_files = set(counts.table.read().inputFiles())
    for batch_id in range(1, 6):
        counts.add(spark.range(1).selectExpr("id", f"{batch_id} AS n"), batch_id)
    assert rows(counts.read().groupBy("n").count()) == [(0, 49_999), (5, 1)]
    assert large_load_files < set(counts.table.read().inputFiles())
    assert counts.table.unused_loads() == []


def test_reports_and_views_read_streaming_output(spark, awkward, shuffled, warehouse):
    job_names = (
        "stream_host_metric_arrays",
        "stream_game_fact_upsert",
        "stream_actors_history",
    )
    jobs = [getattr(streaming, name) for name in job_names]
    run_concurrently(
        spark, *(partial(job, spark, shuffled, warehouse.root, 1) for job in jobs)
    )
    reports = (
        traffic.host_traffic_trend,
        games.player_absence_rate,
        films.credits_point_in_time,
    )
    for report in reports:
        result = report(spark, awkward, warehouse_dir=warehouse.root)
        assert_matches_sql(result, read_expected_sql(report), awkward)
    create_views(warehouse)
    assert_matches_sql(
        spark.table("fct_game_details"),
        read_expected_sql(games.game_fact_load),
        awkward,
    )


def test_replay_is_idempotent(spark, awkward, warehouse):
    job = streaming.stream_host_hourly_traffic
    job(spark, awkward, warehouse.root)
    assert_matches_sql(
        job(spark, awkward, warehouse.root), read_expected_sql(job), awkward
    )
    late_hits = rows(AppendOnlyTable(warehouse, LATE_HITS).read(), "loaded_at")
    assert late_hits == [
        (jan_timestamp(5, 11, 0, 1),),
        (jan_timestamp(9),),
        (jan_timestamp(29),),
    ]


def test_late_hit_merges_two_sessions_across_compaction(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(live, "COMPACT_AFTER", 2)
    deliver(
        maintain_sessions,
        make_hit(1, jan_timestamp(1, 9)),
        make_hit(1, jan_timestamp(1, 23, 40)),
        make_hit(2, jan_timestamp(1, 9)),
    )
    deliver(maintain_sessions, make_hit(1, jan_timestamp(2, 0, 40)))
    assert read_sessions(warehouse).count() == 4
    assert UpsertTable(warehouse, SESSIONS).added_by(1).count() == 1
    deliver(maintain_sessions, make_hit(1, jan_timestamp(2, 0, 10)))
    deliver(
        maintain_sessions,
        make_hit(1, jan_timestamp(2, 0, 40)),
        make_hit(2, jan_timestamp(1, 8, 30)),
    )
    assert rows(read_sessions(warehouse)) == [
        ("1", jan_timestamp(1, 9), jan_timestamp(1, 9), 1),
        ("1", jan_timestamp(1, 23, 40), jan_timestamp(2, 0, 40), 4),
        ("2", jan_timestamp(1, 8, 30), jan_timestamp(1, 9), 2),
    ]


def test_append_only_compaction_preserves_rows_in_fewer_folders(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(live, "COMPACT_AFTER", 2)
    for user in (1, 2, 3):
        deliver(
            maintain_distinct_hits,
            make_hit(1, jan_timestamp(1)),
            make_hit(user, jan_timestamp(1)),
            make_hit(user, None),
        )
    distinct_hits = AppendOnlyTable(warehouse, DISTINCT_HITS)
    assert rows(distinct_hits.read(), "user_id", "date") == list(
        product("123", (None, jan(1)))
    )
    assert [
        len(loads) for loads in distinct_hits.table.manifest().folders.values()
    ] == [2, 2]


def test_running_stream_maintains_datelists_for_any_entity(spark, warehouse, tmp_path):
    model = DateListModel("host", "event_time", "days", newest_first=True)
    input_dir = tmp_path / WEB_EVENTS.file_name
    input_dir.mkdir()
    query = stream_datelist(
        WEB_EVENTS.stream(spark, str(tmp_path)), warehouse, model, "1 second"
    )
    try:
        for i, day in enumerate((3, 1, 3)):
            write_file(
                tmp_path / "next.parquet",
                WEB_EVENTS,
                [make_hit(None, jan_timestamp(day))],
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(read_datelist(warehouse, model)) == [
        ("a.example", [jan(3), jan(1)], jan(3))
    ]
