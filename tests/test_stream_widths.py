"""Streaming jobs split large batches into more partitions than the session is configured for."""

import pytest
from pyspark.sql.functions import input_file_name

from tallyhouse.plans.games.model import GAME_FACTS
from tallyhouse.sources.raw import GAME_DETAILS, GAMES
from tallyhouse.streaming import games, live
from tests.support import jan, rows, write_file


@pytest.fixture
def two_task_session(spark):
    """Return a two-partition session with no auto-broadcast or coalescing, as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_game_fact_partitions_scale_with_incoming_and_buffered_box_scores(
    two_task_session, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "ROWS_PER_TASK", 40)
    box_scores = [{"game_id": n // 2, "team_id": 1, "player_id": n} for n in range(400)]
    game_headers = [{"game_id": n, "game_date_est": jan(1)} for n in range(200)]
    write_file(
        tmp_path / GAME_DETAILS.file_name / "0.parquet", GAME_DETAILS, box_scores
    )
    for batch_id, batch in enumerate([[], game_headers]):
        write_file(tmp_path / GAMES.file_name / f"{batch_id}.parquet", GAMES, batch)
        facts = games.stream_game_fact_upsert(
            two_task_session, str(tmp_path), warehouse.root
        )

    assert rows(facts, "dim_game_id", "dim_player_id") == [
        (n // 2, n) for n in range(400)
    ]
    for spec in (games.BUFFERED_BOX_SCORES, GAME_FACTS):
        rows_per_file = (
            warehouse.streamed(spec).read().groupBy(input_file_name()).count()
        )
        assert max(count for _, count in rows(rows_per_file)) <= 80
    assert two_task_session.conf.get("spark.sql.shuffle.partitions") == "2"
