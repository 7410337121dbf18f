"""Cumulative dimensions: one row per entity and period containing its history to date.

Facts are first aggregated to one row per entity and period, so window partition size is bounded
by the number of periods, regardless of how many facts an entity has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    inline,
    isnotnull,
    last,
    lead,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.arrays import array_mean, concat_non_null
from tallyhouse.functions.dates import explode_range
from tallyhouse.functions.names import ColumnNames, as_list, get_columns_except
from tallyhouse.functions.text import classify_by_thresholds
from tallyhouse.operators.skew import estimate_task_count

# Entities with more items than this across all their snapshots are split across tasks by period.
ITEMS_PER_TASK = 200_000
# Each task processes about this many blocks of ITEMS_PER_TASK items, which balances the load.
BLOCKS_PER_TASK = 10


@dataclass(frozen=True)
class CumulativeModel:
    """Configuration for building a cumulative dimension from facts.

    The ``item_cols`` of all facts to date are collected into the ``items`` array. Their mean
    ``score`` is mapped to a ``quality_class`` using ``thresholds``. ``name`` is the display name
    column.
    """

    key: str
    name: str
    period: str
    items: str
    item_cols: Sequence[str]
    score: str
    thresholds: Mapping[str, float]
    default_class: str
    default_name: str = "-"


def build_period_spine(
    df: DataFrame, key: ColumnNames, period: str, start: int, end: int
) -> DataFrame:
    """Build one row per entity and period through ``end``.

    Each entity begins at ``start`` or the period of its first fact, whichever is later.
    """
    first_periods = (
        df.filter(col(period) <= end)
        .groupBy(*as_list(key))
        .agg(F.min(period).alias(period))
    )
    return first_periods.withColumn(
        period, explode_range(greatest(period, lit(start)), lit(end))
    )


def flag_active(
    snapshots: DataFrame, facts: DataFrame, key: ColumnNames, period: str
) -> DataFrame:
    """Add ``is_active``, which is true when the entity has a fact in that period."""
    join_keys = [*as_list(key), period]
    active = facts.select(*join_keys).distinct().withColumn("is_active", lit(True))
    return snapshots.join(active, join_keys, "left").fillna({"is_active": False})


def classify_by_average(
    df: DataFrame,
    array_col: str,
    field: str,
    thresholds: Mapping[str, float],
    default: str,
) -> DataFrame:
    """Add ``quality_class`` from the mean of the non-null ``field`` values in a struct array."""
    with_mean = df.withColumn("_mean", array_mean(col(array_col)[field]))
    label = classify_by_thresholds(col("_mean"), thresholds, default)
    return with_mean.withColumn("quality_class", label).drop("_mean")


def cumulative_collect(
    df: DataFrame,
    key: ColumnNames,
    period: str,
    item_cols: Sequence[str],
    start: int,
    end: int,
    items: str = "items",
) -> DataFrame:
    """Return the period spine with a cumulative item array and the ``last_active`` period.

    Items are ordered by period and then by their fields. Duplicates and items from before
    ``start`` are included.
    """
    period_items = (
        df.filter(col(period) <= end)
        .groupBy(*as_list(key), period)
        .agg(_collect_sorted_items(item_cols).alias(items))
    )
    num_tasks = _estimate_snapshot_tasks(df, period, start, end)
    return _forward_fill(period_items, key, period, start, end, items, num_tasks)


def compute_period_totals(
    df: DataFrame, model: CumulativeModel, end: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate facts to a name, score sum and score count per entity and period."""
    return (
        df.filter(col(model.period) <= end)
        .groupBy(model.key, model.period)
        .agg(
            F.max(model.name).alias(model.name),
            F.sum(col(model.score).cast("double")).alias("score_sum"),
            count(model.score).alias("score_count"),
            *extra_aggs,
        )
    )


def aggregate_entity_totals(totals: DataFrame, model: CumulativeModel) -> DataFrame:
    """Roll up the output of ``compute_period_totals`` to one row per entity.

    The result holds all the history needed to compute later states.
    """
    period_and_name = when(isnotnull(model.name), struct(model.period, model.name))
    return totals.groupBy(model.key).agg(
        F.max(model.period).alias(model.period),
        F.max(period_and_name)[model.name].alias(model.name),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_count").alias("score_count"),
    )


def states_from_totals(
    totals: DataFrame,
    model: CumulativeModel,
    start: int,
    end: int,
    num_tasks: int | None = None,
) -> DataFrame:
    """Accumulate the output of ``compute_period_totals`` into a state per entity and period.

    Items are also accumulated if present. ``num_tasks`` sets how many tasks build the item arrays.
    """
    running_window = _cumulative_window(model.key, model.period)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_name = last(model.name, ignorenulls=True).over(full_window)
    name = coalesce(latest_name, lit(model.default_name))
    running_mean = try_divide(
        F.sum("score_sum").over(running_window),
        F.sum("score_count").over(running_window),
    )
    label = classify_by_thresholds(col("_mean"), model.thresholds, model.default_class)
    classified = (
        totals.withColumns({"_mean": running_mean, model.name: name})
        .withColumn("quality_class", label)
        .drop("score_sum", "score_count", "_mean")
    )
    items = model.items if model.items in totals.columns else None
    return (
        _forward_fill(classified, model.key, model.period, start, end, items, num_tasks)
        .withColumn("is_active", col(model.period) == col("last_active"))
        .drop("last_active")
    )


def build_cumulative_states(
    df: DataFrame, model: CumulativeModel, start: int, end: int
) -> DataFrame:
    """Build the dimension's name, ``quality_class`` and ``is_active`` without the item arrays."""
    return states_from_totals(compute_period_totals(df, model, end), model, start, end)


def build_cumulative_dimension(
    df: DataFrame, model: CumulativeModel, start: int, end: int
) -> DataFrame:
    """Build all snapshots from ``start`` through ``end`` in a single query with no joins.

    All of an entity's items are stored in one row. If that makes rows too large, use
    ``build_cumulative_states``.
    """
    # Collecting items does not reduce their size, so shuffle once by entity for all aggregations.
    facts = df.repartition(model.key)
    totals = compute_period_totals(
        facts, model, end, _collect_sorted_items(model.item_cols).alias(model.items)
    )
    num_tasks = _estimate_snapshot_tasks(df, model.period, start, end)
    return states_from_totals(totals, model, start, end, num_tasks)


def build_next_snapshot(
    previous: DataFrame, facts: DataFrame, model: CumulativeModel, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` from the previous snapshot and that period's facts."""
    new_items = (
        facts.filter(col(model.period) == period)
        .groupBy(model.key)
        .agg(
            F.max(model.name).alias("_name"),
            _collect_sorted_items(model.item_cols).alias("_added"),
        )
    )
    merged = previous.join(new_items, model.key, "full").select(
        model.key,
        lit(period).alias(model.period),
        coalesce("_name", model.name, lit(model.default_name)).alias(model.name),
        concat_non_null(col(model.items), col("_added")).alias(model.items),
        isnotnull("_added").alias("is_active"),
    )
    return classify_by_average(
        merged, model.items, model.score, model.thresholds, model.default_class
    )


def _estimate_snapshot_tasks(
    facts: DataFrame, period: str, start: int, end: int
) -> int:
    """Estimate the task count from the total items across all snapshots. Triggers a Spark job.

    Spark would size tasks by shuffle bytes, which count each item once instead of per snapshot.
    """
    snapshots_per_item = end + 1 - greatest(period, lit(start))
    total_items = (
        facts.filter(col(period) <= end).agg(F.sum(snapshots_per_item)).first()[0]
    )
    return estimate_task_count(
        facts, total_items or 0, BLOCKS_PER_TASK * ITEMS_PER_TASK
    )


def _forward_fill(
    active: DataFrame,
    key: ColumnNames,
    period: str,
    start: int,
    end: int,
    items: str | None,
    num_tasks: int | None,
) -> DataFrame:
    """Forward-fill each row until the entity's next active period, accumulating ``items``."""
    next_period = lead(period).over(Window.partitionBy(*as_list(key)).orderBy(period))
    intervals = active.withColumns(
        {"last_active": col(period), "_until": coalesce(next_period - 1, lit(end))}
    )
    exploded_periods = explode_range(greatest(period, lit(start)), col("_until"))
    if not items:
        return intervals.withColumn(period, exploded_periods).drop("_until")

    # Shuffle each entity as one row holding each item once, then slice out the per-period arrays.
    with_counts = intervals.withColumn(
        "_listed", F.sum(size(items)).over(_cumulative_window(key, period))
    )
    interval_structs = collect_list(
        struct(*get_columns_except(with_counts, [*as_list(key), items]))
    )
    all_items = flatten(sort_array(collect_list(struct(period, items)))[items])
    num_periods = max(end - start + 1, 1)
    num_blocks = least(
        ceil(size(items) * (num_periods / ITEMS_PER_TASK)), lit(num_periods)
    )
    repartition_args = [num_tasks] if num_tasks else []
    return (
        with_counts.groupBy(*as_list(key))
        .agg(interval_structs.alias("_spells"), all_items.alias(items))
        .withColumn("_blocks", num_blocks)
        .withColumn("_block", explode_range(lit(0), col("_blocks") - 1))
        .repartition(*repartition_args, *as_list(key), "_block")
        .select(*as_list(key), items, "_blocks", "_block", inline("_spells"))
        .withColumn(period, exploded_periods)
        .filter(pmod(period, "_blocks") == col("_block"))
        .withColumn(items, F.slice(items, 1, col("_listed").cast("int")))
        .drop("_blocks", "_block", "_until", "_listed")
    )


def _collect_sorted_items(item_cols: Sequence[str]) -> Column:
    return sort_array(collect_list(struct(*item_cols)))


def _cumulative_window(key: ColumnNames, period: str) -> WindowSpec:
    window = Window.partitionBy(*as_list(key)).orderBy(period)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
