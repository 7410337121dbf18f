"""Detect volume spikes and silences by comparing each source with its own recent baseline.

Time is measured on an activity clock, where a tick's duration is its number of active sources.
The clock therefore slows on quiet nights, stops when no data arrives, and does not advance for an
isolated tick, such as one created by a stray row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

TICK_INTERVAL = timedelta(minutes=5)
TICKS_PER_HOUR = timedelta(hours=1) // TICK_INTERVAL
TICKS_PER_DAY = timedelta(days=1) // TICK_INTERVAL

# The short window reacts quickly on large sources; the long one has enough data for small sources.
SPIKE_WINDOWS = (TICKS_PER_HOUR, 12 * TICKS_PER_HOUR)


@dataclass(frozen=True)
class AlertRule:
    """Anomaly detection settings that apply to sources of any volume.

    A source that behaves as in its last ``baseline_days`` raises at most about
    ``false_alarms_per_day`` alerts of each kind. A spike must be significant even against
    ``spike_factor`` times the baseline rate. Silences are tracked for up to ``baseline_days``.
    """

    false_alarms_per_day: float = 0.001
    spike_factor: float = 2.0
    baseline_days: int = 7

    @property
    def memory_days(self) -> int:
        """The maximum lookback in days. Older counts cannot affect an alert."""
        return 2 * self.baseline_days + 2


def detect_volume_alerts(counts: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Detect spikes and silences in stored ``hits`` per ``source`` and ``tick``.

    Each alert has a ``source``, ``kind``, the ``tick`` at which it fires, and ``observed_hits`` and
    ``expected_hits`` starting at tick ``since``. Spikes fire at onset, and each silence fires once.
    """
    counts = counts.withColumn("day", floor(col("tick") / TICKS_PER_DAY))
    clock = _build_activity_clock(counts)
    with_clock = counts.join(clock.drop("day"), "tick")
    with_baselines = with_clock.join(
        _compute_baselines(with_clock, rule), ["source", "day"], "left"
    )
    return _detect_spikes(with_baselines, rule).unionByName(
        _detect_silences(with_baselines, clock, rule)
    )


def _build_activity_clock(counts: DataFrame) -> DataFrame:
    """Compute the cumulative activity at each tick's ``start`` and ``end``.

    There is one row per tick, so the date range bounds the size of the unpartitioned window.
    """
    tick_window = Window.orderBy("tick")
    has_recent_tick = col("tick") - lag("tick").over(tick_window) <= TICKS_PER_HOUR

    def sum_activity(lag_ticks: int) -> Column:
        cumulative_window = tick_window.rangeBetween(
            Window.unboundedPreceding, -lag_ticks
        )
        return zeroifnull(F.sum("length").over(cumulative_window))

    return (
        counts.groupBy("tick", "day")
        .count()
        .withColumn("length", when(has_recent_tick, col("count")).otherwise(0))
        .select(
            "tick",
            "day",
            sum_activity(1).alias("start"),
            sum_activity(0).alias("end"),
            *(
                (sum_activity(0) - sum_activity(ticks)).alias(f"last_{ticks}")
                for ticks in SPIKE_WINDOWS
            ),
        )
    )


def _compute_baselines(counts: DataFrame, rule: AlertRule) -> DataFrame:
    """Compute ``usual_hits`` and ``usual_time`` over the preceding days, per source and day.

    Hits cluster into visits, so counts are overdispersed. ``burst`` is the variance-to-mean ratio
    of the hourly counts, which approximates the hits per visit.
    """
    baseline_window = (
        Window.partitionBy("source")
        .orderBy("day")
        .rangeBetween(-rule.baseline_days, -1)
    )
    hits, sum_squares = (
        F.sum(name).over(baseline_window) for name in ("hits", "squares")
    )
    hours = col("hour") - F.min("hour").over(baseline_window)
    return (
        counts.groupBy(
            "source", "day", floor(col("tick") / TICKS_PER_HOUR).alias("hour")
        )
        .agg(F.sum("hits").cast("double").alias("hits"), F.min("start").alias("start"))
        .groupBy("source", "day")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(F.pow("hits", 2)).alias("squares"),
            F.min("hour").alias("hour"),
            F.min("start").alias("start"),
        )
        .select(
            "source",
            "day",
            hits.alias("usual_hits"),
            (col("start") - F.min("start").over(baseline_window)).alias("usual_time"),
            greatest(sum_squares / hits - hits / hours, lit(1.0)).alias("burst"),
            hours.alias("hours"),
        )
        .filter("hours >= 24 AND usual_time > 0")
    )


def _detect_spikes(counts: DataFrame, rule: AlertRule) -> DataFrame:
    tick = col("tick")
    baseline_hits = col("usual_hits")
    source_window = Window.partitionBy("source").orderBy("tick")

    def sum_hits(lag_ticks: int) -> Column:
        cumulative_window = source_window.rangeBetween(
            Window.unboundedPreceding, -lag_ticks
        )
        return zeroifnull(F.sum("hits").over(cumulative_window))

    def detect_spike(ticks: int) -> Column:
        """Return an alert struct if the last ``ticks`` ticks contain a spike, otherwise null.

        The score is the negative log tail probability, assuming geometric visit lengths. This tail
        is much heavier than a Poisson tail, so a single heavy visitor does not trigger an alert.
        """
        observed = col(f"hits_{ticks}")
        expected = baseline_hits * col(f"last_{ticks}") / col("usual_time")
        allowed = rule.spike_factor * expected
        dispersion = col("burst") * (1 + allowed / baseline_hits)
        score = 2 * F.pow(sqrt(observed) - sqrt(allowed), 2) / dispersion
        tests_per_day = len(SPIKE_WINDOWS) * TICKS_PER_DAY / ticks
        threshold = math.log(tests_per_day / rule.false_alarms_per_day)
        alert = struct(
            (tick - ticks + 1).alias("since"),
            observed.alias("observed_hits"),
            expected.alias("expected_hits"),
        )
        return when((allowed > 0) & (observed > allowed) & (score >= threshold), alert)

    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    rolling_hits = {
        f"hits_{ticks}": sum_hits(0) - sum_hits(ticks) for ticks in SPIKE_WINDOWS
    }
    return (
        counts.withColumns(rolling_hits)
        .withColumn("spike", coalesce(*map(detect_spike, SPIKE_WINDOWS)))
        .filter("spike IS NOT NULL")
        .withColumn("pause", tick - F.max(tick).over(preceding_window))
        .filter(isnull("pause") | (col("pause") > max(SPIKE_WINDOWS)))
        .select("source", lit("spike").alias("kind"), "tick", "spike.*")
    )


def _detect_silences(counts: DataFrame, clock: DataFrame, rule: AlertRule) -> DataFrame:
    """Detect improbably long gaps in each source's activity.

    Given n visits in time t, a gap of at least w has probability (t / (t + w)) ** (n - 1).
    """
    source_window = Window.partitionBy("source").orderBy("tick")
    visits = col("usual_hits") / col("burst")
    gaps_per_false_alarm = visits * 24 / col("hours") / rule.false_alarms_per_day
    max_gap_ratio = when(visits > 1, F.pow(gaps_per_false_alarm, 1 / (visits - 1)) - 1)
    horizon = col("tick") + rule.baseline_days * TICKS_PER_DAY
    gaps = counts.select(
        "source",
        (col("tick") + 1).alias("since"),
        least(lead("tick").over(source_window), horizon).alias("until"),
        col("end").alias("began"),
        lead("start").over(source_window).alias("ended"),
        (col("end") + col("usual_time") * max_gap_ratio).alias("due"),
        (col("usual_hits") / col("usual_time")).alias("rate"),
    )
    gap_day = explode(
        sequence(*(floor(col(x) / TICKS_PER_DAY) for x in ("since", "until")))
    )
    return (
        gaps.filter("coalesce(ended, due) >= due")
        .withColumn("day", gap_day)
        .join(clock.filter("end > start"), "day")
        .filter(f"start >= due AND tick BETWEEN since + {TICKS_PER_HOUR} AND until")
        .groupBy("source", lit("silence").alias("kind"), "since")
        .agg(
            F.min("tick").alias("tick"),
            lit(0).cast("long").alias("observed_hits"),
            expr("min(rate * (start - began))").alias("expected_hits"),
        )
    )
