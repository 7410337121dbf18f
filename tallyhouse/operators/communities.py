"""Community detection on a weighted graph by modularity optimization.

The first phase moves all nodes simultaneously to their best neighbouring community, as in the
Louvain method (Blondel et al., 2008). The second phase merges small communities into larger ones,
contracting the graph after each iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.pairs import mirror_pairs
from tallyhouse.operators.skew import repeated_join, with_group_aggregates
from tallyhouse.runtime.scratch import (
    materialize,
    materialize_and_measure,
    release_materialized,
)

# Much smaller than any meaningful difference in edge weight, so it only breaks ties.
_TIE_BREAK_SCALE = 1e-6
# Modularity gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-9


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and ``community`` of each ``node``.

    ``edges`` must be materialized and contain each edge once, as ``a``, ``b`` and ``weight``. Each
    phase runs until modularity stops improving. Labels propagate only along edges, so disconnected
    nodes never share a community.
    """
    directed_edges = mirror_pairs(edges.select("a", "b", "weight"), ("a", "b"))
    nodes, metrics = materialize_and_measure(
        directed_edges.groupBy(col("a").alias("node")).agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        ),
        total=F.sum("strength"),
    )
    total_strength = float(metrics["total"] or 1)
    assignments = _move_nodes(directed_edges, nodes, total_strength).select(
        "node", "community", "volume"
    )
    merged = assignments.join(
        _merge_communities(edges, assignments, total_strength), "community"
    )
    return nodes.join(merged, "node").selectExpr("node", "degree", "final AS community")


def _move_nodes(edges: DataFrame, nodes: DataFrame, total_strength: float) -> DataFrame:
    """Run the local moving phase and return the best community assignments found.

    Simultaneous moves can reduce modularity, so the last iteration is not always the best.
    """
    strengths = nodes.selectExpr("node AS b", "strength")
    # A zero-weight self-loop keeps each node's current community among its candidates.
    self_loops = strengths.withColumns({"a": col("b"), "weight": lit(0)})
    neighbours = materialize(edges.join(strengths, "b").unionByName(self_loops))

    labels = nodes.withColumn("community", col("node"))
    best_assignments, best_gain = None, None
    with repeated_join(neighbours, "a") as join_neighbours:
        while True:
            assignments, metrics = materialize_and_measure(
                _propose_moves(labels, join_neighbours, total_strength),
                gain=F.sum("fit") / total_strength,
                promised=expr("sum(proposed_fit - fit)") * 2 / total_strength,
            )
            if best_assignments is not None and metrics["gain"] < best_gain + _MIN_GAIN:
                release_materialized(assignments)
                return best_assignments
            release_materialized(best_assignments)
            if (metrics["promised"] or 0) < _MIN_GAIN:
                return assignments
            best_assignments, best_gain = assignments, metrics["gain"]
            labels = assignments.withColumn("community", col("proposed"))


def _propose_moves(
    labels: DataFrame,
    join_neighbours: Callable[[DataFrame], DataFrame],
    total_strength: float,
) -> DataFrame:
    """Compute each node's ``fit`` in its current community and its best ``proposed`` community.

    ``fit`` is the node's edge weight into a community minus the weight expected by chance.
    A community's ``volume`` is the sum of its node strengths.
    """
    with_volume = with_group_aggregates(
        labels.select("node", "strength", "community"),
        "community",
        volume=F.sum("strength"),
    )
    volume_without_node = col("volume") - when(col("own"), col("strength")).otherwise(0)
    move_score = col("fit") + _TIE_BREAK_SCALE * when(col("own"), 1).otherwise(
        _hash_to_unit_interval("community")
    )
    return (
        join_neighbours(with_volume.selectExpr("node AS a", "community", "volume"))
        .groupBy("b", "strength", "community", "volume")
        .agg(F.sum("weight").alias("weight"), expr("max(a = b)").alias("own"))
        .withColumn(
            "fit",
            col("weight") - col("strength") / total_strength * volume_without_node,
        )
        .groupBy(col("b").alias("node"), "strength")
        .agg(
            *(
                max_by(name, "own").alias(name)
                for name in ("community", "volume", "fit")
            ),
            max_by("community", move_score).alias("proposed"),
            F.max("fit").alias("proposed_fit"),
        )
    )


def _merge_communities(
    edges: DataFrame, assignments: DataFrame, total_strength: float
) -> DataFrame:
    """Map each ``community`` to its ``final`` label by merging while modularity improves."""
    labels = assignments.selectExpr("community", "community AS final").distinct()
    community_edges = edges.withColumns({"a_volume": lit(0), "b_volume": lit(0)})
    merges = assignments
    gain = col("weight") - col("a_volume") / total_strength * col("b_volume")
    while True:
        to_release = community_edges, merges
        contracted = _contract_graph(community_edges, merges)
        community_edges, metrics = materialize_and_measure(
            contracted, open=count_if(gain > 0)
        )
        release_materialized(*to_release)
        if not metrics["open"]:
            release_materialized(community_edges)
            return labels
        merges = materialize(
            _find_star_merges(community_edges.withColumn("gain", gain), total_strength)
        )
        to_release = labels
        joined = labels.join(merges.toDF("final", "merged", "volume"), "final", "left")
        labels = materialize(
            joined.selectExpr("community", "coalesce(merged, final) AS final")
        )
        release_materialized(to_release)


def _find_star_merges(edges: DataFrame, total_strength: float) -> DataFrame:
    """Return many-to-one community merges as (old label, new label, new volume) rows.

    A community merges into its best neighbour if that neighbour is larger and is not itself a merge
    candidate. Candidates with the same target are accepted in order while the marginal gain stays
    positive, so every iteration increases modularity.
    """
    positive_gain_edges = edges.filter("gain > 0").withColumn(
        "lot", _hash_to_unit_interval("a", "b")
    )
    best_neighbours = (
        mirror_pairs(positive_gain_edges, ("a", "b"), ("a_volume", "b_volume"))
        .groupBy("a", "a_volume")
        .agg(F.max(struct("gain", "lot", "b", "b_volume")).alias("best"))
        .select("a", "a_volume", "best.*")
    )
    candidates = best_neighbours.filter(
        "a_volume < b_volume OR (a_volume = b_volume AND a < b)"
    )
    priority_window = Window.partitionBy("b").orderBy(
        desc(col("gain") / col("a_volume")), "a"
    )
    preceding_volume = F.sum("a_volume").over(priority_window) - col("a_volume")
    return (
        candidates.join(candidates.selectExpr("a AS b"), "b", "left_anti")
        .withColumn("ahead", preceding_volume)
        .filter(col("gain") > col("a_volume") / total_strength * col("ahead"))
        .withColumn(
            "volume", col("b_volume") + F.sum("a_volume").over(Window.partitionBy("b"))
        )
        .selectExpr(
            "explode(if(ahead = 0, array(a, b), array(a))) AS old", "b", "volume"
        )
    )


def _contract_graph(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges`` (old label, new label, new volume) and aggregate inter-community edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(merges.toDF(endpoint, "merged", "volume"), endpoint, "left")
        label = coalesce("merged", endpoint)
        volume = coalesce("volume", f"{endpoint}_volume")
        endpoint_struct = struct(label.alias("label"), volume.alias("volume"))
        edges = edges.withColumn(f"{endpoint}_end", endpoint_struct).drop(
            "merged", "volume"
        )
    return (
        edges.filter("a_end != b_end")
        .groupBy(
            least("a_end", "b_end").alias("a"), greatest("a_end", "b_end").alias("b")
        )
        .agg(F.sum("weight").alias("weight"))
        .select("a.*", "b.*", "weight")
        .toDF("a", "a_volume", "b", "b_volume", "weight")
    )


def _hash_to_unit_interval(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom number between 0 and 1."""
    return (pmod(xxhash64(*columns), lit(2**40)) + 0.5) / 2**40
