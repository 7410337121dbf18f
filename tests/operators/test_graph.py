from itertools import combinations

import pytest
from pyspark.sql.functions import collect_list, count, sort_array, to_json

from tallyhouse.functions.names import union_all
from tallyhouse.operators.communities import detect_communities
from tallyhouse.operators.components import connected_components, count_triangles
from tallyhouse.operators.graph import (
    Vertex,
    build_cooccurrence_edges,
    decode_properties,
    edges_from_rows,
    encode_properties,
    join_out_edges,
    vertices_from_deduped_rows,
    vertices_from_aggregate,
)
from tallyhouse.operators.memberships import compute_hops_from_leader
from tallyhouse.operators.similarity import similar_sets
from tests.support import make_df, rows

BOX_SCORE_SCHEMA = "game int, player int, team string, pts int"
BOX_SCORE_ROWS = [
    (1, 1, "X", 10),
    (1, 2, "X", 5),
    (1, 3, "Y", 7),
    (2, 1, None, 20),
    (2, 3, None, None),
]
PLAYER = Vertex("player", "player")
GAME = Vertex("game", "game")


def collect_groups(labelled_df, node_col, label_col):
    members = labelled_df.groupBy(label_col).agg(
        sort_array(collect_list(node_col)).alias("members")
    )
    return sorted(group for group, in rows(members, "members"))


def test_cooccurrence_edges_are_symmetric_and_aggregate_across_team_changes(spark):
    edges = build_cooccurrence_edges(
        make_df(spark, BOX_SCORE_SCHEMA, BOX_SCORE_ROWS),
        "player",
        "game",
        "team",
        "pts",
    )
    forward = [(1, 2, 10, 5, True, 1), (1, 3, 30, 7, False, 2), (2, 3, 5, 7, False, 1)]
    backward = [
        (b, a, b_points, a_points, *rest) for a, b, a_points, b_points, *rest in forward
    ]
    assert rows(edges) == sorted(forward + backward)


def test_json_properties_preserve_nulls(spark):
    vertices = vertices_from_deduped_rows(
        make_df(spark, BOX_SCORE_SCHEMA, BOX_SCORE_ROWS), PLAYER, ["team", "pts"]
    )
    encoded_df = encode_properties(vertices.filter("identifier = '1'"))
    assert rows(encoded_df) == [("1", "player", '{"team":null,"pts":20}')]
    assert rows(decode_properties(encoded_df, "pts int, city string")) == [
        ("1", "player", 20, None)
    ]


def test_join_out_edges_distinguishes_vertex_types_with_same_identifier(spark):
    box_scores = make_df(spark, BOX_SCORE_SCHEMA, BOX_SCORE_ROWS)
    vertices = union_all(
        vertices_from_aggregate(box_scores, vertex, {"lines": count("*")})
        for vertex in (PLAYER, GAME)
    )
    edges = edges_from_rows(
        box_scores.filter("player = 1"), PLAYER, GAME, "plays_in", ["pts"]
    )
    actual = rows(
        join_out_edges(vertices, edges, "game"), "type", "vertex.lines", "edge.pts"
    )
    assert actual == [("player", 2, 10), ("player", 2, 20)]
    assert join_out_edges(vertices, edges, "player").isEmpty()


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = [(node, node + 1) for node in range(299)]
    star = [(400, leaf) for leaf in range(300, 400)]
    edges = make_df(spark, "x bigint, y bigint", [*chain, *star, *star, (401, 401)])
    components = collect_groups(
        connected_components(spark.range(402), "id", edges), "id", "component"
    )
    assert components == [list(range(300)), list(range(300, 401)), [401]]


def test_shortest_paths_on_ring_break_ties_by_smallest_neighbour(spark):
    ring = [(member % 10, link) for link in range(10) for member in (link, link + 1)]
    members = spark.range(11).selectExpr("id", "int(id IN (3, 6)) AS games")
    memberships = make_df(spark, "id bigint, link int", ring)
    paths = compute_hops_from_leader(members, memberships, "id", "link", "games")
    path_by_member = {member: tuple(path) for member, *path in rows(paths)}
    assert [path_by_member[member] for member in (3, 6, 8, 9, 10)] == [
        (3, 0, None),
        (3, 3, 5),
        (3, 5, 7),
        (3, 4, 0),
        (10, 0, None),
    ]


def test_counts_triangles_in_clique_with_leaf_node(spark):
    edges = make_df(spark, "a int, b int", [*combinations(range(4), 2), (4, 0)])
    assert rows(count_triangles(edges)) == [
        (0, 4, 3),
        (1, 3, 3),
        (2, 3, 3),
        (3, 3, 3),
        (4, 1, 0),
    ]


def test_communities_split_at_low_weight_edge_and_preserve_pairs_and_stars(spark):
    cliques = [
        (a, b, 5)
        for start in (0, 5)
        for a, b in combinations(range(start, start + 5), 2)
    ]
    star = [(12, leaf, 5) for leaf in (13, 14, 15)]
    edges = make_df(
        spark, "a int, b int, weight bigint", [*cliques, (4, 5, 1), (10, 11, 5), *star]
    )
    assert collect_groups(detect_communities(edges), "node", "community") == [
        [0, 1, 2, 3, 4],
        [5, 6, 7, 8, 9],
        [10, 11],
        [12, 13, 14, 15],
    ]


def test_similar_sets_at_threshold_and_above_sketch_size(spark):
    sets = {
        "part": range(3),
        "whole": range(15),
        "just too large": range(2, 70),
        "big": range(1_000, 21_000),
        "big too": range(11_000, 31_000),
    }
    values = [
        (name, element) for name, elements in sets.items() for element in elements
    ]
    memberships = make_df(spark, "name string, element int", values)
    estimated, exact = rows(similar_sets(memberships, "name", "element", 0.2))
    assert estimated == (
        "big",
        "big too",
        20_000,
        20_000,
        pytest.approx(1 / 3, abs=0.03),
    )
    assert exact == ("part", "whole", 3, 15, 0.2)


def test_integer_property_encoding_matches_to_json(spark):
    values = [
        ({"a": a, "b": b},) for a, b in [(0, None), (None, -7), (2**63 - 1, 1)]
    ] + [(None,)]
    struct_df = make_df(spark, "properties struct<a:bigint,b:int>", values)
    expected = struct_df.select(to_json("properties", {"ignoreNullFields": "false"}))
    assert rows(encode_properties(struct_df)) == rows(expected)


def test_property_decoding_fast_path_matches_json_parser(spark):
    # Synthetic inputs, including malformed JSON and an integer that overflows bigint.
    payloads = [
        '{"a":1,"b":-20}',
        '{"a":null,"b":0}',
        '{"b":1,"a":2}',
        '{"c":"x,y:}"}',
        '{"a":1,"b"',
    ]
    payloads += [
        '{"a":9223372036854775807,"b":null}',
        '{"a":1,"b":99999999999999999999}',
        None,
    ]
    encoded_df = make_df(
        spark, "id int, properties string", enumerate(payloads)
    ).repartition(2)
    schema = "c string, a bigint, b bigint"
    expected = decode_properties(encoded_df, schema)
    assert rows(decode_properties(encoded_df, schema, ["a", "b"])) == rows(expected)
