"""Iterative graph scoring: PageRank and opponent-adjusted ratings.

Both are sparse, symmetric, diagonally dominant linear systems. The conjugate gradient method solves
them in about a quarter of the iterations that fixed-point iteration needs. Each iteration is one
distributed join and aggregation, and the residual gives an error bound for the convergence check.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from tallyhouse.functions.names import ColumnNames, get_columns_except
from tallyhouse.operators.memberships import group_exchange
from tallyhouse.operators.skew import repeated_join
from tallyhouse.runtime.scratch import (
    materialize,
    materialize_and_measure,
    release_materialized,
)

_MAX_ITERATIONS = 2_000


class ConvergenceError(RuntimeError):
    """Raised when the requested tolerance is beyond floating-point precision for the input."""


def compute_membership_pagerank(
    memberships: DataFrame,
    member_col: str,
    group_cols: ColumnNames,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute PageRank over members, weighting each edge by the number of shared groups.

    Returns ``total_weight`` and a ``score`` whose relative error is at most ``tolerance``. Scores
    average 1 across non-isolated members. ``memberships`` must have one row per member and group.
    """
    edges = materialize(memberships)
    teleport = round(1 - damping, 12)
    with group_exchange(edges, member_col, group_cols, F.sum) as sum_over_groups:

        def with_neighbour_sum(values: DataFrame) -> DataFrame:
            group_sums = sum_over_groups(values).withColumnRenamed("value", "shared")
            sum_excluding_self = col("shared") - col("groups") * col("value")
            return (
                values.join(group_sums, member_col)
                .withColumn("neighbours", sum_excluding_self)
                .drop("shared")
            )

        ones = edges.groupBy(member_col).agg(
            count("*").alias("groups"), lit(1).alias("value")
        )
        members = materialize(
            with_neighbour_sum(ones).select(
                member_col, "groups", col("neighbours").alias("diagonal")
            )
        )
        # Solve for score / total_weight, which makes the system symmetric. Keeping every residual
        # within tolerance * teleport bounds the relative error of every score.
        start = members.filter("diagonal > 0").withColumns(
            {"estimate": lit(0.0), "residual": lit(teleport)}
        )
        error = F.max(F.abs("residual")) / teleport / tolerance
        solution = _solve_linear_system(start, with_neighbour_sum, damping, error)
    connected = solution.select(member_col, "diagonal", expr("estimate * diagonal"))
    isolated = members.filter("diagonal = 0").select(
        member_col, "diagonal", lit(teleport)
    )
    return connected.union(isolated).toDF(member_col, "total_weight", "score")


def compute_opponent_adjusted_ratings(
    results: DataFrame,
    team_col: str,
    opponent_col: str,
    margin_col: str,
    within: Sequence[str],
    prior: float,
    prior_games: float,
    tolerance: float = 5e-5,
) -> DataFrame:
    """Compute each team's rating as the mean of margin plus opponent rating over its games.

    ``results`` must have one row per game and team; the ``within`` columns identify separate
    competitions. Regularizing with ``prior_games`` virtual draws against an opponent rated
    ``prior`` makes the solution unique. Returns ``num_games``, ``total_margin`` and a ``rating``
    whose relative error is at most ``tolerance``.
    """
    keys = [team_col, *within]
    matchups = materialize(
        results.groupBy(*keys, opponent_col).agg(
            count("*").alias("games"), F.sum(margin_col).alias("margin")
        )
    )
    start = matchups.groupBy(*keys).agg(
        F.sum("games").alias("num_games"),
        F.sum("margin").alias("total_margin"),
        (F.sum("games") + prior_games).alias("diagonal"),
        lit(float(prior)).alias("estimate"),
        F.sum("margin").cast("double").alias("residual"),
    )
    with repeated_join(matchups.drop("margin"), keys) as join_opponents:

        def with_neighbour_sum(values: DataFrame) -> DataFrame:
            neighbour_sums = (
                join_opponents(values.select(*keys, "value"))
                .groupBy(col(opponent_col).alias(team_col), *within)
                .agg(expr("sum(games * value)").alias("neighbours"))
            )
            return values.join(neighbour_sums, keys)

        # Each rating's error is bounded by the maximum absolute residual divided by prior_games.
        abs_tolerance = tolerance * greatest(F.min(F.abs("estimate")), lit(1e-3))
        error = F.max(F.abs("residual")) / prior_games / abs_tolerance
        solution = _solve_linear_system(start, with_neighbour_sum, 1.0, error)
    return solution.select(
        *keys, "num_games", "total_margin", col("estimate").alias("rating")
    )


def _solve_linear_system(
    start: DataFrame,
    with_neighbour_sum: Callable[[DataFrame], DataFrame],
    coupling: float,
    error: Column,
) -> DataFrame:
    """Solve ``diagonal * x - coupling * (sum of neighbours' x) = constant`` iteratively.

    ``start`` holds the initial ``estimate`` of x and its ``residual``. ``with_neighbour_sum`` adds
    the ``neighbours`` column, the weighted sum of the neighbours' ``value``. Iteration stops when
    the aggregate ``error`` is at most 1.

    Uses the single-reduction form of preconditioned conjugate gradients (Chronopoulos and Gear,
    1989): both inner products of an iteration are observed while its state is materialized.
    """
    preconditioned_residual = expr("residual / diagonal")
    matvec = expr("diagonal * value") - coupling * col("neighbours")
    metric_exprs = {
        "progress": expr("sum(residual * value)"),
        "curvature": expr("sum(image * value)"),
        "error": error,
    }
    static_cols = get_columns_except(start, ["estimate", "residual"])
    state = start.withColumns({"direction": lit(0.0), "direction_image": lit(0.0)})
    step_size = 1.0
    previous_residual_dot = None
    previous_state = None
    for _ in range(_MAX_ITERATIONS):
        with_sums = with_neighbour_sum(
            state.withColumn("value", preconditioned_residual)
        )
        state, metrics = materialize_and_measure(
            with_sums.withColumn("image", matvec), **metric_exprs
        )
        release_materialized(previous_state)
        previous_state = state
        if metrics["error"] is None or metrics["error"] <= 1:
            return state
        residual_dot = metrics["progress"]
        momentum = (
            residual_dot / previous_residual_dot if previous_residual_dot else 0.0
        )
        step_size = residual_dot / (
            metrics["curvature"] - momentum * residual_dot / step_size
        )
        previous_residual_dot = residual_dot
        direction = f"(value + {momentum!r}D * direction)"
        direction_matvec = f"(image + {momentum!r}D * direction_image)"
        state = state.selectExpr(
            *static_cols,
            f"estimate + {step_size!r}D * {direction} AS estimate",
            f"residual - {step_size!r}D * {direction_matvec} AS residual",
            f"{direction} AS direction",
            f"{direction_matvec} AS direction_image",
        )
    raise ConvergenceError(
        f"the scores are still moving after {_MAX_ITERATIONS} passes"
    )
