"""Single-hop graph queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from tallyhouse.functions.names import union_all
from tallyhouse.operators.graph import (
    build_cooccurrence_edges,
    join_out_edges,
    decode_properties_to_struct,
)
from tallyhouse.plans.graph.model import (
    EDGES,
    GAME_EDGE_PROPERTIES,
    PLAYER_PAIR_COLUMNS,
    PLAYER,
    VERTEX_PROPERTIES,
    VERTICES,
    read_appearances,
    game_edge_sets,
    vertex_sets,
)
from tallyhouse.sources.tables import Warehouse


def graph_player_neighbours(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every vertex with its outgoing edges to player vertices."""
    if warehouse_dir:
        warehouse = Warehouse(spark, warehouse_dir)
        vertices = decode_properties_to_struct(
            warehouse.published(VERTICES), VERTEX_PROPERTIES
        )
        edges = decode_properties_to_struct(
            warehouse.published(EDGES), GAME_EDGE_PROPERTIES
        )
    else:
        vertices = union_all(vertex_sets(spark, data_dir))
        edges = union_all(game_edge_sets(spark, data_dir))
    return join_out_edges(vertices, edges, PLAYER.type).select(
        "identifier",
        "type",
        "vertex.player_name",
        "vertex.number_of_games",
        "vertex.total_points",
        "object_identifier",
        "edge_type",
        "edge.num_games",
        "edge.subject_points",
        "edge.object_points",
    )


def player_top_rivals(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Find each player's most frequent opponents, with both players' points in those games.

    Each task keeps only its ``top`` highest-ranked rows per player before the shuffle.
    """
    appearances = read_appearances(spark, data_dir, "team_abbreviation", "pts")
    rank_window = Window.partitionBy("subject").orderBy(desc("contexts"), "object")
    return (
        build_cooccurrence_edges(appearances, **PLAYER_PAIR_COLUMNS)
        .filter("NOT same_group")
        .select(
            col("subject").alias("player_id"),
            row_number().over(rank_window).alias("rival_rank"),
            col("object").alias("rival_id"),
            col("contexts").alias("num_games"),
            col("subject_total").alias("player_points"),
            col("object_total").alias("rival_points"),
        )
        .filter(col("rival_rank") <= top)
    )
