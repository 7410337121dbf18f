"""Jobs that load and maintain the graph's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.operators.graph import decode_properties, edges_from_rows
from tallyhouse.plans.games.model import APPEARANCE_GRAIN, read_deduplicated_box_scores
from tallyhouse.plans.graph.model import (
    EDGES,
    GAME_EDGE_PROPERTIES,
    GAME_EDGE_TYPES,
    PLAYER,
    TEAM,
    TEAM_EDGE_PROPERTIES,
    VERTEX_PROPERTIES,
    VERTICES,
    game_edge_sets,
    union_and_serialize,
    vertex_sets,
)
from tallyhouse.sources.raw import GAMES
from tallyhouse.sources.tables import Warehouse

# Properties of player-to-player edges, in stored order. These edges make up most of the table.
PAIR_METRIC_COLUMNS = ("num_games", "subject_points", "object_points")


def graph_vertices_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``vertices`` with all games, players and teams; return properties as columns."""
    table = Warehouse(spark, output_dir).table(VERTICES)
    stored_vertices = table.replace(union_and_serialize(vertex_sets(spark, data_dir)))
    return decode_properties(stored_vertices, VERTEX_PROPERTIES)


def graph_edges_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the player-to-game and player-to-player ``edges``; return properties as columns."""
    table = Warehouse(spark, output_dir).table(EDGES)
    stored_edges = table.replace_partitions(
        union_and_serialize(game_edge_sets(spark, data_dir)), GAME_EDGE_TYPES
    )
    return decode_properties(stored_edges, GAME_EDGE_PROPERTIES, PAIR_METRIC_COLUMNS)


def graph_plays_on_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the player-to-team partition of ``edges``, leaving other edge types unchanged."""
    game_dates = GAMES.read(spark, data_dir).select("game_id", "game_date_est")
    player_team_stats = (
        read_deduplicated_box_scores(
            spark, data_dir, APPEARANCE_GRAIN, "team_id", "pts"
        )
        .join(game_dates, "game_id", "left")
        .groupBy("player_id", "team_id")
        .agg(
            count("*").alias("num_games"),
            F.sum("pts").alias("total_points"),
            F.min("game_date_est").alias("first_game_date"),
            F.max("game_date_est").alias("last_game_date"),
        )
    )
    properties = ["num_games", "total_points", "first_game_date", "last_game_date"]
    edges = union_and_serialize(
        [edges_from_rows(player_team_stats, PLAYER, TEAM, "plays_on", properties)]
    )
    stored_edges = (
        Warehouse(spark, output_dir)
        .table(EDGES)
        .replace_partitions(edges, ["plays_on"])
    )
    return decode_properties(stored_edges, TEAM_EDGE_PROPERTIES)
