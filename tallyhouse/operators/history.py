"""Type 2 slowly changing dimensions over integer periods.

Snapshots have one row per entity and period, which bounds the rows per window and join key.
Intervals are inclusive at both ends. Comparisons are null-safe, and a missing period closes an
interval.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)


@dataclass(frozen=True)
class Scd2Layout:
    """Column layout of an SCD2 history table.

    A change in ``tracked`` starts a new interval; ``carry`` columns take their latest value within
    the interval. ``stamp`` holds the period as of which the history was built.
    """

    key: Sequence[str]
    period: str
    tracked: Sequence[str]
    carry: Sequence[str] = ()
    start: str = "start_date"
    end: str = "end_date"
    stamp: str = "current_year"

    @property
    def values(self) -> list[str]:
        return [*self.carry, *self.tracked]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.values, self.start, self.end, self.stamp]

    def in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(self.period)

    def so_far(self) -> WindowSpec:
        return self.in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_change_streaks(snapshots: DataFrame, layout: Scd2Layout) -> DataFrame:
    """Add ``previous_<tracked>``, a 0/1 ``change_indicator`` and its running sum.

    The sum, ``streak_identifier``, starts at 0 and is shared by all rows in the same streak.
    """
    window = layout.in_order()
    previous_cols = {
        f"previous_{name}": lag(name).over(window) for name in layout.tracked
    }
    is_changed = lag(layout.period).over(window).isNotNull() & ~_is_same_streak(
        layout, -1
    )
    return snapshots.withColumns(
        {**previous_cols, "change_indicator": is_changed.cast("int")}
    ).withColumn("streak_identifier", F.sum("change_indicator").over(layout.so_far()))


def scd2_backfill(snapshots: DataFrame, layout: Scd2Layout, as_of: int) -> DataFrame:
    """Collapse snapshots through ``as_of`` to one row per streak; A, B, A yields three rows."""
    streak_start = F.max(when(col("_opens"), col(layout.period))).over(layout.so_far())
    return (
        snapshots.filter(col(layout.period) <= as_of)
        .withColumns(
            {
                "_opens": ~_is_same_streak(layout, -1),
                "_closes": ~_is_same_streak(layout, 1),
            }
        )
        .filter("_opens OR _closes")
        .withColumn(layout.start, streak_start)
        .filter("_closes")
        .withColumns({layout.end: col(layout.period), layout.stamp: lit(as_of)})
        .select(*layout.columns)
    )


def scd2_increment(
    history: DataFrame,
    snapshots: DataFrame,
    layout: Scd2Layout,
    as_of: int,
    restamp: bool = True,
    keep_missing: bool = True,
) -> DataFrame:
    """Merge the ``as_of`` snapshot into an SCD2 history without shuffling closed rows.

    An unchanged entity has its open row extended. A changed or new entity gets a row covering only
    ``as_of``. The open row of an entity missing from the snapshot is closed, or dropped if
    ``keep_missing`` is false. Previously closed rows keep their stamp if ``restamp`` is false. Any
    existing history for ``as_of`` is replaced, so reruns are idempotent.
    """
    start = col(layout.start)
    end = col(layout.end)
    closed_df = history.filter(end < as_of - 1)
    if restamp:
        closed_df = closed_df.withColumn(layout.stamp, lit(as_of))

    def pack_interval(
        df: DataFrame, name: str, valid_from: Column, valid_to: int
    ) -> DataFrame:
        interval = struct(
            *layout.values,
            valid_from.alias(layout.start),
            lit(valid_to).alias(layout.end),
        )
        return df.select(*layout.key, interval.alias(name))

    open_df = history.filter((start < as_of) & (end >= as_of - 1))
    current_df = snapshots.filter(col(layout.period) == as_of)
    joined_df = pack_interval(open_df, "_old", start, as_of - 1).join(
        pack_interval(current_df, "_new", lit(as_of), as_of), list(layout.key), "full"
    )
    old, new = col("_old"), col("_new")
    if not keep_missing:
        joined_df = joined_df.filter(new.isNotNull())
    is_unchanged = _select_struct_fields(old, layout.tracked) == _select_struct_fields(
        new, layout.tracked
    )
    intervals = (
        when(old.isNull(), array(new))
        .when(new.isNull(), array(old))
        .when(is_unchanged, array(new.withField(layout.start, old[layout.start])))
        .otherwise(array(old, new))
    )
    merged_df = joined_df.select(
        *layout.key, inline(intervals), lit(as_of).alias(layout.stamp)
    )
    return closed_df.select(*layout.columns).unionByName(merged_df)


def diff_history(old_df: DataFrame, new_df: DataFrame, layout: Scd2Layout) -> DataFrame:
    """Return the intervals ``inserted``, ``deleted`` or ``updated`` between two history versions.

    The output has the key, the start, ``change``, and the tracked values and end as ``old_*`` and
    ``new_*``.
    """
    join_keys = [*layout.key, layout.start]
    compare_cols = [*layout.tracked, layout.end]
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    diff_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in compare_cols
    ]
    return (
        old_df.select(*join_keys, struct(*compare_cols).alias("old"))
        .join(
            new_df.select(*join_keys, struct(*compare_cols).alias("new")),
            join_keys,
            "full",
        )
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*join_keys, change_type.alias("change"), *diff_cols)
    )


def lookup_as_of(
    facts: DataFrame, history: DataFrame, layout: Scd2Layout, period: Column
) -> DataFrame:
    """Enrich each fact with the tracked values and bounds of the interval containing ``period``.

    Intervals are exploded to one row per period. This allows an equi-join with at most one match
    per fact, and reduces skew by distributing a hot key across its periods.
    """
    exploded_history = history.select(
        *layout.key,
        explode(sequence(layout.start, layout.end)).alias("_period"),
        *layout.tracked,
        layout.start,
        layout.end,
    )
    return (
        facts.withColumn("_period", period)
        .join(exploded_history, [*layout.key, "_period"], "left")
        .drop("_period")
    )


def _is_same_streak(layout: Scd2Layout, offset: int) -> Column:
    """Check whether the row at ``offset`` is that many periods away with equal tracked values."""
    window = layout.in_order()
    is_same = (
        lead(layout.period, offset).over(window).eqNullSafe(col(layout.period) + offset)
    )
    for name in layout.tracked:
        is_same &= lead(name, offset).over(window).eqNullSafe(col(name))
    return is_same


def _select_struct_fields(struct_col: Column, names: Sequence[str]) -> Column:
    return struct(*(struct_col[name].alias(name) for name in names))
