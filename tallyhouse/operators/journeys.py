"""Sessions, transitions and funnels over event logs.

A single account, such as a crawler, may be continuously active and heavily skew the log, so no
operator here sorts an account's raw events in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lag,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.functions.dates import truncate_to_interval
from tallyhouse.functions.names import ColumnNames, alias_columns, as_list
from tallyhouse.operators.skew import find_skewed_keys, join_salted
from tallyhouse.runtime.scratch import materialize


def build_activity_spans(
    events: DataFrame, key: ColumnNames, timestamp: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and time bucket (``slot``) of width ``gap``.

    Events in the same bucket always share a session, and the time range bounds the spans per key.
    """
    return events.groupBy(
        *as_list(key), truncate_to_interval(timestamp, gap).alias("slot")
    ).agg(
        F.min(timestamp).alias("session_start"),
        F.max(timestamp).alias("session_end"),
        count("*").alias("hits"),
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge spans or sessions that are at most ``gap`` apart, also computing ``extra_aggs``."""
    return _aggregate_spans(
        _with_session_number(spans, key, gap), [key, "session_number"], *extra_aggs
    )


def sessionize(
    events: DataFrame,
    key: str,
    timestamp: str,
    gap: timedelta,
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Split each key's events into sessions wherever inactivity exceeds ``gap``.

    Returns ``session_number``, ``session_start``, ``session_end`` and ``hits``. ``distinct_cols``
    maps additional output columns to the input columns whose distinct non-null values they count.

    A non-skewed key is processed in one task. For a skewed key, that task only assigns session
    numbers to time buckets, and distinct values are counted by a distributed aggregation.
    """
    spans = materialize(
        build_activity_spans(events, [key, *distinct_cols.values()], timestamp, gap)
    )
    skewed_keys = find_skewed_keys(spans, key)
    session_key = [key, "session_number"]

    def sessionize_unskewed(df: DataFrame) -> DataFrame:
        set_sizes = {
            name: size(collect_set(source)).cast("long")
            for name, source in distinct_cols.items()
        }
        return _aggregate_spans(
            _with_session_number(df, key, gap), session_key, *alias_columns(set_sizes)
        )

    if skewed_keys is None:
        return sessionize_unskewed(spans)
    skewed_spans = spans.join(skewed_keys, key, "left_semi")
    buckets = _with_session_number(
        _aggregate_spans(skewed_spans, [key, "slot"]), key, gap
    ).select(*session_key, "slot")
    distinct_counts = {
        name: count_distinct(source) for name, source in distinct_cols.items()
    }
    return sessionize_unskewed(spans.join(skewed_keys, key, "left_anti")).unionByName(
        _aggregate_spans(
            skewed_spans.join(buckets, [key, "slot"]),
            session_key,
            *alias_columns(distinct_counts),
        )
    )


def compute_transitions(
    events: DataFrame, key: str, timestamp: str, state: str, gap: timedelta
) -> DataFrame:
    """Return transitions between a key's consecutive distinct events at most ``gap`` apart.

    Events are ordered by time and then by state. Returns ``key``, ``from_state`` and ``to_state``.
    The window is partitioned by key and time bucket. Each bucket's last event is carried over to
    the next bucket to capture transitions across the boundary.
    """
    bucket_width = 2 * gap
    deduped_df = events.select(key, timestamp, state).distinct()
    bucketed_df = deduped_df.withColumn(
        "_slot", truncate_to_interval(timestamp, bucket_width)
    )
    carryover_df = (
        bucketed_df.filter(col(timestamp) >= col("_slot") + (bucket_width - gap))
        .groupBy(key, "_slot")
        .agg(F.max(struct(timestamp, state)).alias("_last"))
        .select(key, "_last.*", (col("_slot") + bucket_width).alias("_slot"))
    )
    # A carried-over event sorts first in its new bucket, so it can start a transition but not end one.
    bucket_window = Window.partitionBy(key, "_slot").orderBy(timestamp, state)
    return (
        bucketed_df.unionByName(carryover_df)
        .select(
            key,
            lag(state).over(bucket_window).alias("from_state"),
            col(state).alias("to_state"),
            (col(timestamp) <= lag(timestamp).over(bucket_window) + gap).alias(
                "_close"
            ),
        )
        .filter("_close")
        .drop("_close")
    )


def compute_funnel_depth(
    events: DataFrame,
    key: ColumnNames,
    timestamp: str,
    state: str,
    steps: Sequence[str],
) -> DataFrame:
    """Count the ``steps`` completed in order, for each key that completed the first step.

    A step is completed at its earliest event strictly after the previous step. Returns ``depth``.
    """
    if len(steps) < 2:
        raise ValueError("a funnel needs at least two steps")
    key = as_list(key)
    event_time = col(timestamp)
    reached_at = col("_reached")
    first_step, *middle_steps, last_step = steps
    events = materialize(
        events.filter(col(state).isin(*steps)).select(*key, state, timestamp)
    )
    # The first step needs only its earliest event and the last its latest, so neither needs a join.
    progress = (
        events.filter(col(state).isin(first_step, last_step))
        .groupBy(*key)
        .agg(
            lit(1).alias("depth"),
            F.min(when(col(state) == first_step, event_time)).alias("_reached"),
            F.max(when(col(state) == last_step, event_time)).alias("_finish"),
        )
        .filter(reached_at.isNotNull())
    )
    for step in middle_steps:
        candidates = (
            events.filter(col(state) == step).select(*key, timestamp).distinct()
        )
        completions = (
            join_salted(candidates, progress.select(*key, "_reached"), key)
            .filter(event_time > reached_at)
            .groupBy(*key)
            .agg(F.min(timestamp).alias("_reached"))
        )
        progress = (
            progress.drop("_reached")
            .join(completions, key, "left")
            .withColumn("depth", col("depth") + reached_at.isNotNull().cast("int"))
        )
    last_step_completed = when(col("_finish") > reached_at, 1).otherwise(0)
    return progress.select(*key, (col("depth") + last_step_completed).alias("depth"))


def _with_session_number(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    window = Window.partitionBy(key).orderBy("session_start", "session_end")
    expires_at = (
        F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    is_new_session = when(col("session_start") <= expires_at, 0).otherwise(1)
    session_number = F.sum("_opens").over(window).cast("int")
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("session_number", session_number)
        .drop("_opens")
    )


def _aggregate_spans(
    spans: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return spans.groupBy(*by).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("hits").alias("hits"),
        *extra_aggs,
    )
