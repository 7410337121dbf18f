"""Propagate values between group members without generating member pairs.

A group of n members implies n * (n - 1) edges. Propagating from member to group to member processes
only 2 * n rows, and both steps use partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyhouse.functions.names import ColumnNames, as_list, union_all
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import repeated_join, with_group_aggregates
from tallyhouse.runtime.scratch import materialize_and_measure


@contextmanager
def group_exchange(
    memberships: DataFrame,
    member: str,
    group: ColumnNames,
    combine: Callable[[str], Column],
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that propagates each member's ``value`` to its group peers and itself.

    ``combine`` aggregates the values within each group, and then across each member's groups.
    ``memberships`` must be materialized and have one row per member and group.
    """
    group = as_list(group)
    edges = memberships.select(member, *group)
    value_agg = combine("value").alias("value")
    with repeated_join(edges, member) as join_on_member, repeated_join(
        edges, group
    ) as join_on_group:

        def propagate(values: DataFrame) -> DataFrame:
            group_values = (
                join_on_member(values.select(member, "value"))
                .groupBy(*group)
                .agg(value_agg)
            )
            return join_on_group(group_values).groupBy(member).agg(value_agg)

        yield propagate


def with_smallest_member(
    memberships: DataFrame, member: str, group: ColumnNames
) -> DataFrame:
    """Add each group's ``smallest`` member. Edges to it give the same connectivity as all pairs."""
    return with_group_aggregates(memberships, group, smallest=F.min(member))


def compute_hops_from_leader(
    members: DataFrame,
    memberships: DataFrame,
    member: str,
    group: ColumnNames,
    seniority: str,
) -> DataFrame:
    """Run a parallel breadth-first search from the most senior member of each connected component.

    Returns each member's ``leader`` (ties go to the smallest member), the ``hops`` to it, and
    ``via``, its smallest neighbour one hop closer. Leaders are computed first. Each iteration then
    processes only newly visited members, so every member is written once.
    """
    edges = with_smallest_member(memberships, member, group).select(member, "smallest")
    most_senior = F.min(struct(-col(seniority), member))[member].alias(member)
    leaders = (
        connected_components(members, member, edges)
        .groupBy("component")
        .agg(most_senior)
    )
    null_member = lit(None).cast(members.schema[member].dataType)
    discovered = leaders.select(
        member, col(member).alias("leader"), null_member.alias("via")
    )

    message = struct("leader", col(member).alias("via"))
    frontiers = []
    with group_exchange(memberships, member, group, F.min) as propagate:
        while True:
            frontier = discovered.select(
                member, "leader", lit(len(frontiers)).alias("hops"), "via"
            )
            frontier, stats = materialize_and_measure(frontier, members=count("*"))
            frontiers.append(frontier)
            if not stats["members"]:
                return union_all(frontiers)
            # Neighbours are at most one level apart, so only the last two frontiers need excluding.
            candidates = propagate(frontier.withColumn("value", message)).select(
                member, "value.*"
            )
            discovered = candidates.join(union_all(frontiers[-2:]), member, "left_anti")
