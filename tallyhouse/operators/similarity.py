"""Jaccard set similarity join that avoids comparing all pairs.

Two similar sets must share one of their rarer elements (prefix filtering; Xiao et al., 2008). Only
those elements are used as join keys, so very frequent elements generate almost no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from tallyhouse.operators.skew import join_salted, with_group_aggregates
from tallyhouse.runtime.scratch import materialize

# A theta sketch of 2 ** 14 entries is exact up to that size. Beyond it, a similarity estimated from
# two sketches has a standard error below 0.004.
_SKETCH_BITS = 14
_ROWS_PER_SALT = 1_000


def similar_sets(
    memberships: DataFrame,
    set_id: str,
    element: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least ``threshold``.

    Sets with fewer than ``min_size`` elements are ignored. Returns ``set_a`` and ``set_b`` (where
    ``set_a < set_b``), their exact sizes and the ``similarity``. Candidate generation has no false
    negatives; candidates are then scored using sketches of bounded size.
    """
    set_elements = memberships.select(
        col(set_id).alias("id"), col(element).alias("element")
    )
    set_elements = materialize(set_elements.dropna().distinct())
    set_elements = materialize(
        with_group_aggregates(set_elements, "element", popularity=count("*"))
    )
    sketches = set_elements.groupBy("id").agg(
        theta_sketch_agg(col("element").cast("string"), _SKETCH_BITS).alias("sketch")
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    total_size = col("size_a") + col("size_b")
    return (
        _generate_candidate_pairs(set_elements, threshold, min_size)
        .join(sketches.toDF("set_a", "sketch_a"), "set_a")
        .join(sketches.toDF("set_b", "sketch_b"), "set_b")
        .withColumn("common", least(intersection_size, "size_a", "size_b"))
        .withColumn("similarity", col("common") / (total_size - col("common")))
        .filter(col("similarity") >= threshold)
        .select("set_a", "set_b", "size_a", "size_b", "similarity")
    )


def _generate_candidate_pairs(
    set_elements: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return the pairs whose prefixes overlap enough that they could still reach ``threshold``."""
    prefixes = _compute_prefixes(set_elements, threshold, min_size)
    shared_elements = materialize(
        set_elements.filter("popularity > 1").join(prefixes, "id")
    )

    def build_postings(side: str) -> DataFrame:
        prefix_elements = shared_elements.filter(
            col("popularity") <= col(side)["popularity"]
        )
        set_metadata = struct("size", "id", col(side).alias("prefix"))
        return prefix_elements.select("element", set_metadata.alias(side))

    smaller = col("smaller")
    larger = col("larger")
    # Any shared elements missed by the join must come after the prefix that ends first.
    max_suffix_overlap = least(smaller["prefix"], larger["prefix"])["left_out"]
    min_overlap = _ceil_with_tolerance(
        threshold / (1 + threshold) * (smaller["size"] + larger["size"])
    )
    pair = [
        struct(member["id"].alias("id"), member["size"].alias("size"))
        for member in (smaller, larger)
    ]
    return (
        join_salted(
            build_postings("larger"),
            build_postings("smaller"),
            "element",
            "inner",
            _ROWS_PER_SALT,
        )
        .filter((smaller < larger) & (smaller["id"] != larger["id"]))
        .filter(smaller["size"] >= _ceil_with_tolerance(threshold * larger["size"]))
        .groupBy("smaller", "larger")
        .count()
        .filter(col("count") + max_suffix_overlap >= min_overlap)
        .select(least(*pair).alias("a"), greatest(*pair).alias("b"))
        .selectExpr(
            "a.id AS set_a", "b.id AS set_b", "a.size AS size_a", "b.size AS size_b"
        )
    )


def _compute_prefixes(
    set_elements: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Compute each set's size and its prefixes as the ``smaller`` and ``larger`` side of a pair.

    A prefix is described by the maximum element frequency to join on (``popularity``) and the
    number of excluded elements (``left_out``). It is derived from a histogram, so no set is sorted.
    """

    def build_prefix(min_overlap_ratio: float) -> Column:
        in_prefix = col("rarer") <= col("size") - _ceil_with_tolerance(
            min_overlap_ratio * col("size")
        )
        return struct(
            F.max(when(in_prefix, col("popularity"))).alias("popularity"),
            F.sum(when(in_prefix, 0).otherwise(col("count"))).alias("left_out"),
        )

    set_window = Window.partitionBy("id")
    return materialize(
        set_elements.groupBy("id", "popularity")
        .count()
        .withColumn(
            "rarer",
            F.sum("count").over(set_window.orderBy("popularity")) - col("count"),
        )
        .withColumn("size", F.sum("count").over(set_window))
        .filter(col("size") >= min_size)
        .groupBy("id", "size")
        .agg(
            build_prefix(2 * threshold / (1 + threshold)).alias("smaller"),
            build_prefix(threshold).alias("larger"),
        )
    )


def _ceil_with_tolerance(bound: Column) -> Column:
    """Round ``bound`` up to an integer, allowing for floating-point error."""
    return ceil(bound * (1 - 1e-12))
