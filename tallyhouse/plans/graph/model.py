"""Vertex and edge table definitions, and the transformations that build them from box scores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array, when

from tallyhouse.functions.names import union_all
from tallyhouse.operators.graph import (
    EDGE_KEY,
    VERTEX_KEY,
    Vertex,
    build_cooccurrence_edges,
    edges_from_rows,
    encode_properties,
    vertices_from_deduped_rows,
    vertices_from_aggregate,
    vertices_from_rows,
)
from tallyhouse.plans.games.model import (
    APPEARANCE_GRAIN,
    home_team_won,
    read_deduplicated_box_scores,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.raw import GAME_DETAILS, GAMES, TEAMS
from tallyhouse.sources.tables import TableSpec

# The allowed vertex and edge types.
VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")
# The edge types derived from game appearances.
GAME_EDGE_TYPES = ("plays_against", "shares_team", "plays_in")

PLAYER = Vertex("player_id", "player")
TEAM = Vertex("team_id", "team")
GAME = Vertex("game_id", "game")

# Pair players by game and sum their points. Players with the same team abbreviation are teammates.
PLAYER_PAIR_COLUMNS = {
    "member": "player_id",
    "context": "game_id",
    "group": "team_abbreviation",
    "measure": "pts",
}

# Schemas of the JSON properties.
VERTEX_PROPERTIES = """pts_home int, pts_away int, winning_team bigint, player_name string,
    number_of_games bigint, total_points bigint, teams array<bigint>, abbreviation string,
    nickname string, city string, arena string, year_founded int"""
GAME_EDGE_PROPERTIES = """start_position string, pts int, team_id bigint, team_abbreviation string,
    num_games bigint, subject_points bigint, object_points bigint"""
TEAM_EDGE_PROPERTIES = """num_games bigint, total_points bigint, first_game_date date,
    last_game_date date"""

VERTICES = TableSpec(
    "vertices",
    "identifier string, type string, properties string",
    key=VERTEX_KEY,
    partition="type",
    domains={"type": VERTEX_TYPES},
)
EDGES = TableSpec(
    "edges",
    """subject_identifier string, subject_type string, object_identifier string,
    object_type string, edge_type string, properties string""",
    key=EDGE_KEY,
    partition="edge_type",
    domains={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
)


def vertex_sets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Build the game, player and team vertices. Player totals include duplicate raw rows."""
    winner = when(home_team_won(), col("home_team_id")).otherwise(
        col("visitor_team_id")
    )
    game_properties = ["pts_home", "pts_away", winner.alias("winning_team")]
    player_aggs = {
        "player_name": F.max("player_name"),
        "number_of_games": count("*"),
        "total_points": F.sum("pts"),
        "teams": sort_array(collect_set("team_id")),
    }
    team_properties = [
        "abbreviation",
        "nickname",
        "city",
        "arena",
        col("yearfounded").alias("year_founded"),
    ]
    return [
        vertices_from_rows(GAMES.read(spark, data_dir), GAME, game_properties),
        vertices_from_aggregate(
            GAME_DETAILS.read(spark, data_dir), PLAYER, player_aggs
        ),
        vertices_from_deduped_rows(TEAMS.read(spark, data_dir), TEAM, team_properties),
    ]


def read_appearances(
    spark: SparkSession, data_dir: str, *columns: str, sifted: bool = False
) -> DataFrame:
    """Return one row per game and player, materialized because graph jobs read it repeatedly."""
    return materialize(
        read_deduplicated_box_scores(
            spark, data_dir, APPEARANCE_GRAIN, *columns, sifted=sifted
        )
    )


def pair_edge_type() -> Column:
    return when(col("same_group"), "shares_team").otherwise("plays_against")


def game_edge_sets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Build player-to-game edges, and edges between all players who appeared in the same game."""
    appearance_properties = ["start_position", "pts", "team_id", "team_abbreviation"]
    appearances = read_appearances(spark, data_dir, *appearance_properties, sifted=True)
    pair_properties = [
        col("contexts").alias("num_games"),
        col("subject_total").alias("subject_points"),
        col("object_total").alias("object_points"),
    ]
    endpoints = Vertex("subject", PLAYER.type), Vertex("object", PLAYER.type)
    return [
        edges_from_rows(appearances, PLAYER, GAME, "plays_in", appearance_properties),
        edges_from_rows(
            build_cooccurrence_edges(appearances, **PLAYER_PAIR_COLUMNS),
            *endpoints,
            pair_edge_type(),
            pair_properties,
        ),
    ]


def union_and_serialize(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union vertex or edge sets, serializing each first so a row's JSON has only its own properties."""
    return union_all(map(encode_properties, dfs))
