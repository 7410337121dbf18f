"""Physical plan tests for predicate pushdown, column pruning, shuffles and partitioning."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, spark_partition_id

from tallyhouse.operators import cumulative
from tallyhouse.operators.bitmasks import build_activity_calendar, datelist_to_bitmask
from tallyhouse.operators.datelists import datelist_backfill, datelists
from tallyhouse.operators.pairs import build_cooccurrence_pairs
from tallyhouse.plans.activity.model import USER_DATELIST_MODEL, read_hits
from tallyhouse.plans.films.model import CAREER_MODEL, build_actor_history, read_credits
from tallyhouse.plans.games.model import APPEARANCE_GRAIN, read_deduplicated_box_scores
from tallyhouse.plans.graph.model import read_appearances
from tests.support import make_df, jan, physical_plan


def get_scanned_columns(plan):
    return re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1))


def test_date_filter_is_pushed_down_to_scan(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(
        datelists(read_hits(session, sample), USER_DATELIST_MODEL, jan(4), jan(4))
    )
    assert "GreaterThanOrEqual(event_time,2023-01-04T00:00)" in plan
    assert "LessThan(event_time,2023-01-05T00:00)" in plan
    assert get_scanned_columns(plan) == ["user_id", "event_time"]


def test_actor_history_uses_two_shuffles_and_no_join(spark, sample):
    plan = physical_plan(build_actor_history(read_credits(spark, sample), 1970, 2020))
    assert plan.count("Exchange") == 2
    assert "Join" not in plan
    assert get_scanned_columns(plan) == ["actor", "actorid", "film_year", "rating"]


def test_duplicates_are_dropped_before_shuffle(spark, sample):
    plan = physical_plan(
        read_deduplicated_box_scores(
            spark, sample, APPEARANCE_GRAIN, "team_abbreviation"
        )
    )
    before_shuffle = plan.partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle and "Exchange" not in before_shuffle
    assert get_scanned_columns(plan) == [
        "game_id",
        "team_id",
        "team_abbreviation",
        "player_id",
    ]


def test_pair_self_join_reuses_exchange(spark, sample):
    pairs = build_cooccurrence_pairs(
        read_appearances(spark, sample), "game_id", "player_id"
    )
    pair_counts = pairs.groupBy("a.player_id", "b.player_id").count()
    pair_counts.collect()
    final_plan = physical_plan(pair_counts).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1


def test_bitmasks_and_calendars_need_no_shuffle(spark):
    snapshot = make_df(spark, "user string, dates array<date>", [("u", [jan(1)])])
    assert "Exchange" not in physical_plan(
        datelist_to_bitmask(snapshot, "dates", jan(31))
    )
    assert "Exchange" not in physical_plan(
        build_activity_calendar(snapshot, "user", "dates", jan(31))
    )


def test_snapshots_are_expanded_after_last_shuffle(spark, sample):
    actors = cumulative.build_cumulative_dimension(
        read_credits(spark, sample), CAREER_MODEL, 1970, 2020
    )
    users = datelist_backfill(
        read_hits(spark, sample), USER_DATELIST_MODEL, jan(1), jan(31)
    )
    for snapshots in (actors, users):
        last_stage, _, earlier_stages = physical_plan(snapshots).partition("Exchange")
        assert "slice(" in last_stage and "slice(" not in earlier_stages


def test_skewed_actor_snapshots_are_distributed_across_partitions(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(cumulative, "ITEMS_PER_TASK", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    credits = read_credits(session, sample).withColumn("actorid", lit("hot"))
    snapshots = cumulative.build_cumulative_dimension(credits, CAREER_MODEL, 2001, 2020)
    snapshot_stats = snapshots.select(
        "year", size("films"), spark_partition_id()
    ).collect()
    assert len(snapshot_stats) == 20
    assert max(snapshot_stats)[1] == credits.filter("year <= 2020").count()
    assert len({partition_id for _, _, partition_id in snapshot_stats}) > 4


def test_snapshot_partition_count_scales_with_item_count(spark, monkeypatch):
    monkeypatch.setattr(cumulative, "ITEMS_PER_TASK", 200)
    for num_actors in (1_000, 4_000):
        credits = spark.range(num_actors).selectExpr(
            "string(id) AS actorid",
            "2001 AS year",
            *(f"1 AS {name}" for name in ("actor", *CAREER_MODEL.item_cols)),
        )
        snapshots = cumulative.build_cumulative_dimension(
            credits, CAREER_MODEL, 2001, 2020
        )
        item_counts = (
            snapshots.groupBy(spark_partition_id()).agg(F.sum(size("films"))).collect()
        )
        assert sum(count for _, count in item_counts) == 20 * num_actors
        assert max(count for _, count in item_counts) < 3_000
