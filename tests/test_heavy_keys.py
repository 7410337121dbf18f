"""Skew handling (salting, slicing and block partitioning of hot keys) does not change results."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.operators import skew
from tallyhouse.operators.pairs import build_cooccurrence_pairs
from tests.job_checks import started_checks
from tests.support import make_df, physical_plan, rows

SKEW_HANDLING_JOBS = [
    "browser_overlap",
    "costar_edges",
    "graph_edges_load",
    "host_audience_overlap_approx",
    "page_transitions",
    "player_communities",
    "player_pagerank",
    "player_rolling_form",
    "player_separation",
    "player_team_history",
    "signup_funnel",
    "team_strength_ratings",
    "teammate_components",
    "teammate_triangles",
    "user_device_clusters",
    "user_sessions",
]


@pytest.fixture(scope="module")
def checks(request, tiny_tasks):
    yield from started_checks(request)


@pytest.mark.parametrize("tables", ["sample"])
@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_job_output_is_unchanged_when_skewed_keys_are_split(checks, name, tables):
    checks[name, tables].result()


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def largest_task_share(df):
    partition_sizes = [
        size for _, size in rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salted_join_distributes_hot_key_across_partitions(shuffling):
    facts = shuffling.range(4_000).withColumn("key", expr("if(id < 3900, 0, id)"))
    lookup = make_df(
        shuffling, "key bigint, name string", [(0, "hot"), (3_950, "cold")]
    )
    joined = skew.join_salted(facts, lookup, "key", "left", rows_per_salt=50)
    assert rows(joined.groupBy("name").count()) == [
        (None, 99),
        ("cold", 1),
        ("hot", 3_900),
    ]
    assert largest_task_share(joined) < 0.3


def test_large_group_pairs_are_distributed_across_partitions(shuffling):
    members = shuffling.range(300).withColumn("group", expr("id div 1000"))
    pairs = build_cooccurrence_pairs(members, "group", "id", block_size=20)
    assert (
        pairs.select("a.id", "b.id").distinct().count()
        == pairs.count()
        == 300 * 299 // 2
    )
    assert largest_task_share(pairs) < 0.3


@pytest.mark.parametrize(("keys", "is_broadcast"), [(30, True), (31, False)])
def test_finds_all_skewed_keys_and_broadcasts_only_within_limit(
    shuffling, tiny_tasks, keys, is_broadcast
):
    facts = shuffling.range(10 * keys + 9).selectExpr("id div 10 AS key")
    skewed_keys = skew.find_skewed_keys(facts, "key")
    assert rows(skewed_keys) == [(key, 2) for key in range(keys)]
    assert (
        "Broadcast" in physical_plan(skew.with_salt_count(facts, skewed_keys, "key"))
    ) == is_broadcast


def test_range_partitioning_preserves_pairs_and_colocates_repeats(shuffling):
    members = shuffling.range(640).selectExpr(
        "nullif(id div 2 - 100, 0) AS game", "id div 80 * 2 + id % 2 AS player"
    )
    range_pairs = build_cooccurrence_pairs(members, "game", "player", in_ranges=True)
    assert rows(range_pairs) == rows(
        build_cooccurrence_pairs(members, "game", "player")
    )
    assert range_pairs.select("a", "b", spark_partition_id()).distinct().count() <= 16


def test_range_partitioning_distributes_large_group_across_partitions(shuffling):
    members = shuffling.range(300).withColumn("group", expr("id div 1000"))
    pairs = build_cooccurrence_pairs(
        members, "group", "id", block_size=20, in_ranges=True
    )
    assert pairs.count() == 300 * 299 // 2
    assert largest_task_share(pairs) < 0.3
