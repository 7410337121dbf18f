"""Ordered per-key computations that avoid sorting a skewed key in a single task.

Skewed keys are windowed within time slices, and state from earlier slices is propagated through
one summary row per slice. Every other key is processed as a single slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from tallyhouse.functions.arrays import array_mean, concat_non_null, take_last
from tallyhouse.functions.names import ColumnNames, as_list
from tallyhouse.operators.skew import slice_skewed_keys, with_prior_slice_aggregates
from tallyhouse.runtime.scratch import materialize

_START = Window.unboundedPreceding
_HERE = Window.currentRow
_END = Window.unboundedFollowing


def lag_one_period(value_column: str, key: ColumnNames, period_column: str) -> Column:
    """Return the value from the immediately preceding period, or null if that period is missing.

    Expects one row per key and period.
    """
    window = Window.partitionBy(*as_list(key)).orderBy(period_column)
    is_consecutive = lag(period_column).over(window) == col(period_column) - 1
    return when(is_consecutive, lag(value_column).over(window))


def rank_descending(
    df: DataFrame, group_by: ColumnNames, value_column: str, rank_column: str
) -> DataFrame:
    """Rank the rows of each group by the integer ``value_column``, in descending order.

    The rank is 1 plus the number of rows in the group with a greater value. Only the histogram of
    each group's values is sorted, not its rows.
    """
    join_keys = [*as_list(group_by), value_column]
    preceding_window = (
        Window.partitionBy(*as_list(group_by))
        .orderBy(desc(value_column))
        .rowsBetween(_START, -1)
    )
    rank = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    return df.join(
        df.groupBy(*join_keys).count().select(*join_keys, rank.alias(rank_column)),
        join_keys,
    )


def with_running_stats(
    df: DataFrame,
    key: ColumnNames,
    time_slice: Column,
    order_by: Sequence[str],
    value_column: str,
    recent: int,
) -> DataFrame:
    """Add each row's ``position``, ``running_total``, ``earlier_max`` and ``recent_mean``.

    The moving average covers the last ``recent`` rows. ``value_column`` must be non-null,
    ``order_by`` unique within a key, and ``time_slice`` non-decreasing in that order.
    """
    slice_window = Window.partitionBy(*as_list(key), "_slice").orderBy(*order_by)
    lagged_values = [
        lag(value_column, offset).over(slice_window)
        for offset in reversed(range(recent))
    ]
    slice_stats = slice_skewed_keys(materialize(df), key, time_slice).withColumns(
        {
            "_position": row_number().over(slice_window),
            "_total": F.sum(value_column).over(slice_window.rowsBetween(_START, _HERE)),
            "_max": F.max(value_column).over(slice_window.rowsBetween(_START, -1)),
            "_recent": array(*lagged_values),
        }
    )
    slice_aggregates = {
        "rows": count("*"),
        "total": F.sum(value_column),
        "max": F.max(value_column),
        "tail": array_compact(max_by("_recent", "_position")),
    }

    def aggregate_prior_slices(summary_window: WindowSpec) -> dict[str, Column]:
        preceding_window = summary_window.rowsBetween(_START, -1)
        return {
            "_rows_before": F.sum("rows").over(preceding_window),
            "_total_before": F.sum("total").over(preceding_window),
            "_max_before": F.max("max").over(preceding_window),
            "_tail_before": flatten(
                collect_list("tail").over(summary_window.rowsBetween(-recent, -1))
            ),
        }

    recent_values = array_compact(concat_non_null(col("_tail_before"), col("_recent")))
    return (
        with_prior_slice_aggregates(
            slice_stats, key, slice_aggregates, aggregate_prior_slices
        )
        .fillna({"_rows_before": 0, "_total_before": 0})
        .withColumn("_recent", take_last(recent_values, recent))
        .select(
            *df.columns,
            (col("_rows_before") + col("_position")).alias("position"),
            (col("_total_before") + col("_total")).alias("running_total"),
            greatest("_max_before", "_max").alias("earlier_max"),
            array_mean(col("_recent")).alias("recent_mean"),
        )
    )


def collapse_into_spells(
    df: DataFrame,
    key: ColumnNames,
    time_slice: Column,
    order_by: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Collapse each key's runs of equal values into numbered spells (gaps and islands).

    Returns ``spell``, ``value_column``, the ``first`` and ``last`` value of the leading sort
    column, ``rows`` and ``is_last``. ``order_by`` and ``time_slice`` have the same requirements as
    in ``with_running_stats``.
    """
    key = as_list(key)
    slice_window = Window.partitionBy(*key, "_slice").orderBy(*order_by)
    is_unchanged = lag(value_column).over(slice_window).eqNullSafe(col(value_column))
    partial_spells = (
        slice_skewed_keys(materialize(df), key, time_slice)
        .withColumn(
            "_opens",
            ((row_number().over(slice_window) == 1) | ~is_unchanged).cast("int"),
        )
        .withColumn(
            "_piece", F.sum("_opens").over(slice_window.rowsBetween(_START, _HERE))
        )
        .groupBy(*key, "_slice", "_piece", value_column)
        .agg(
            F.min(order_by[0]).alias("first"),
            F.max(order_by[0]).alias("last"),
            count("*").alias("rows"),
        )
        .withColumn("_pieces", F.max("_piece").over(Window.partitionBy(*key, "_slice")))
    )
    slice_aggregates = {
        "pieces": count("*"),
        "opening": min_by(value_column, "_piece"),
        "closing": max_by(value_column, "_piece"),
    }

    def compute_spell_numbering(summary_window: WindowSpec) -> dict[str, Column]:
        continues_spell = lag("closing").over(summary_window).eqNullSafe(col("opening"))
        new_spells = col("pieces") - (
            (row_number().over(summary_window) > 1) & continues_spell
        ).cast("int")
        return {
            "_offset": F.sum(new_spells).over(summary_window.rowsBetween(_START, _HERE))
            - col("pieces"),
            "_spells": F.sum(new_spells).over(summary_window.rowsBetween(_START, _END)),
        }

    return (
        with_prior_slice_aggregates(
            partial_spells, key, slice_aggregates, compute_spell_numbering
        )
        .withColumn("spell", coalesce("_offset", lit(0)) + col("_piece"))
        .groupBy(*key, "spell", value_column)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
            (col("spell") == F.max(coalesce("_spells", "_pieces"))).alias("is_last"),
        )
    )
