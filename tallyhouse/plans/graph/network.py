"""Graph analytics on the player network.

Two players are teammates if they have shared a squad: the same game and team abbreviation.
Connected components, separation and PageRank use player-to-squad or player-to-game memberships and
avoid enumerating player pairs. Triangle counting and community detection require explicit pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, try_divide

from tallyhouse.operators.communities import detect_communities
from tallyhouse.operators.components import connected_components, count_triangles
from tallyhouse.operators.equilibrium import compute_membership_pagerank
from tallyhouse.operators.memberships import (
    compute_hops_from_leader,
    with_smallest_member,
)
from tallyhouse.operators.pairs import build_cooccurrence_pairs
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.plans.games.model import APPEARANCE_GRAIN
from tallyhouse.plans.graph.model import read_appearances
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.raw import GAME_DETAILS

SQUAD_KEY = ("game_id", "team_abbreviation")


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teammate graph's connected components, each labelled by its smallest player ID."""
    appearances = read_appearances(spark, data_dir, "team_abbreviation")
    edges = with_smallest_member(
        _filter_rows_with_team(appearances), "player_id", SQUAD_KEY
    )
    components = connected_components(
        _get_distinct_players(appearances),
        "player_id",
        edges.select("player_id", "smallest"),
    )
    return with_group_aggregates(
        components,
        "component",
        component_id=F.min("player_id"),
        component_size=count("*"),
    ).drop("component")


def player_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teammate hops from each player to the reachable player with the most games."""
    appearances = read_appearances(spark, data_dir, "team_abbreviation")
    game_counts = appearances.groupBy("player_id").agg(count("*").alias("games"))
    paths = compute_hops_from_leader(
        game_counts,
        _filter_rows_with_team(appearances),
        "player_id",
        SQUAD_KEY,
        seniority="games",
    )
    return paths.withColumnsRenamed({"leader": "anchor_id", "via": "via_player_id"})


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player PageRank, where each game links all players from both teams."""
    appearances = (
        GAME_DETAILS.read(spark, data_dir).select(*APPEARANCE_GRAIN).distinct()
    )
    return compute_membership_pagerank(appearances, "player_id", "game_id")


def teammate_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's triangle count and local clustering coefficient in the teammate graph.

    A ``clustering`` near 1 indicates a single squad; a low value means the player bridges squads.
    """
    appearances = read_appearances(spark, data_dir, "team_abbreviation")
    triangle_counts = count_triangles(_build_teammate_edges(appearances)).toDF(
        "player_id", "teammate_count", "triangles"
    )
    possible_triangles = col("teammate_count") * (col("teammate_count") - 1) / 2
    return (
        _get_distinct_players(appearances)
        .join(triangle_counts, "player_id", "left")
        .fillna({"teammate_count": 0, "triangles": 0})
        .withColumn("clustering", try_divide("triangles", possible_triangles))
    )


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of players who played far more games together than expected by chance."""
    appearances = read_appearances(spark, data_dir, "team_abbreviation")
    communities = detect_communities(materialize(_build_teammate_edges(appearances)))
    labelled_players = materialize(
        _get_distinct_players(appearances)
        .join(
            communities.toDF("player_id", "teammate_count", "community"),
            "player_id",
            "left",
        )
        .fillna({"teammate_count": 0})
        .withColumn("community", coalesce("community", "player_id"))
    )
    return with_group_aggregates(
        labelled_players,
        "community",
        community_id=F.min("player_id"),
        community_size=count("*"),
    ).drop("community")


def _get_distinct_players(appearances: DataFrame) -> DataFrame:
    return appearances.select("player_id").distinct()


def _filter_rows_with_team(appearances: DataFrame) -> DataFrame:
    return appearances.filter("team_abbreviation IS NOT NULL")


def _build_teammate_edges(appearances: DataFrame) -> DataFrame:
    """Build one edge per pair of teammates, weighted by the number of games played together."""
    return (
        build_cooccurrence_pairs(
            _filter_rows_with_team(appearances), SQUAD_KEY, "player_id"
        )
        .select(col("a.player_id").alias("a"), col("b.player_id").alias("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("weight"))
    )
