"""The property graph of players, teams and games, and analyses of the player network."""

from tallyhouse.plans.graph.load import (
    graph_edges_load,
    graph_plays_on_edges,
    graph_vertices_load,
)
from tallyhouse.plans.graph.merge import pair_edges_season_merge
from tallyhouse.plans.graph.network import (
    player_communities,
    player_pagerank,
    player_separation,
    teammate_components,
    teammate_triangles,
)
from tallyhouse.plans.graph.traversal import graph_player_neighbours, player_top_rivals

__all__ = [
    "graph_edges_load",
    "graph_player_neighbours",
    "graph_plays_on_edges",
    "graph_vertices_load",
    "pair_edges_season_merge",
    "player_communities",
    "player_pagerank",
    "player_separation",
    "player_top_rivals",
    "teammate_components",
    "teammate_triangles",
]
