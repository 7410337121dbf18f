"""Connected components and triangle counting for undirected graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.pairs import mirror_pairs
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.runtime.scratch import (
    materialize,
    materialize_and_measure,
    release_materialized,
)


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column to ``nodes`` with the id of the component's representative node.

    ``edges`` has two columns of node ids. In each iteration, every node points to its neighbour
    with the smallest hash and merges into the lower-hash of the next two nodes along the pointers.
    The graph is then contracted (based on the randomised contraction of Bögeholz, Brand and Todor,
    2020). A star collapses in one iteration and a chain shrinks to a third, so the iteration count
    is logarithmic and each is cheaper than the last. Both sides of each join are materialized so
    that adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    mappings = []
    edges, edge_count = _build_simple_graph(edges)
    while edge_count:
        mapping = _choose_merges(edges, seed=len(mappings))
        previous_edges = edges
        mappings.append(mapping)
        contracted = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges, edge_count = _build_simple_graph(contracted.select("new_a", "new_b"))
        release_materialized(previous_edges)

    if not mappings:
        return nodes.withColumn("component", col(node_col))
    # Compose the mappings in reverse order, starting with the smallest.
    final_mapping = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        final_mapping = mapping.join(
            final_mapping.toDF("joined", "final"), "joined", "left"
        ).select("node", coalesce("final", "joined"))
    labelled = nodes.join(final_mapping.toDF(node_col, "component"), node_col, "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", node_col))
    )
    release_materialized(*mappings)
    return labelled


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and number of ``triangles`` for each ``node``.

    ``edges`` must contain each edge once, as ``a`` and ``b``. Edges are oriented from the
    lower-degree endpoint to the higher. This finds each triangle once and bounds the out-degree by
    ``sqrt(2 * edges)``, keeping adjacency lists short even for high-degree nodes.
    """
    edges = materialize(edges.select("a", "b"))
    degrees = materialize(
        edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("degree"))
    )
    is_forward = expr("a_degree < b_degree OR (a_degree = b_degree AND a < b)")
    adjacency = materialize(
        edges.join(degrees.toDF("a", "a_degree"), "a")
        .join(degrees.toDF("b", "b_degree"), "b")
        .groupBy(when(is_forward, col("a")).otherwise(col("b")).alias("first"))
        .agg(
            collect_list(when(is_forward, col("b")).otherwise(col("a"))).alias(
                "targets"
            )
        )
    )
    triangle_nodes = (
        adjacency.repartition(get_shuffle_partitions(adjacency), "first")
        .withColumn("second", explode("targets"))
        .join(adjacency.toDF("second", "further"), "second")
        .select(
            "first", "second", array_intersect("targets", "further").alias("thirds")
        )
        .select("first", "second", explode("thirds").alias("third"))
        .select(explode(array("first", "second", "third")).alias("node"))
    )
    triangle_counts = triangle_nodes.groupBy("node").agg(count("*").alias("triangles"))
    return degrees.join(triangle_counts, "node", "left").fillna({"triangles": 0})


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Materialize a merge target (``joined``) for each ``node``, at most two hops away."""

    def seeded_hash(column: str) -> Column:
        return xxhash64(column, lit(seed))

    neighbours = mirror_pairs(edges, ("a", "b")).toDF("node", "next")
    pointers = materialize(
        neighbours.groupBy("node").agg(
            min_by("next", seeded_hash("next")).alias("next")
        )
    )
    merge_target = when(
        seeded_hash("next") <= seeded_hash("after"), col("next")
    ).otherwise(col("after"))
    two_hop_paths = pointers.join(pointers.toDF("next", "after"), "next")
    merges = materialize(two_hop_paths.select("node", merge_target.alias("joined")))
    release_materialized(pointers)
    return merges


def _build_simple_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the materialized edges and their count."""
    endpoint_cols = edges.columns
    normalized = edges.select(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    ).filter("a < b")
    materialized, metrics = materialize_and_measure(
        normalized.distinct(), edges=count("*")
    )
    return materialized, metrics["edges"]
