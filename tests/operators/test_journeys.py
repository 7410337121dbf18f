from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, floor, row_number, sqrt

from tallyhouse.operators.journeys import (
    compute_funnel_depth,
    sessionize,
    compute_transitions,
)
from tallyhouse.operators.sequences import (
    rank_descending,
    with_running_stats,
    collapse_into_spells,
)
from tests.support import jan_timestamp, make_df, rows

pytestmark = pytest.mark.usefixtures("tiny_tasks")

SESSION_GAP = timedelta(minutes=30)
EVENT_SCHEMA = "user string, time timestamp_ntz, page string"


def test_session_spans_days_until_gap_is_exceeded(spark):
    crawler_events = [
        ("crawler", jan_timestamp(1) + step * SESSION_GAP, f"/{step % 7}")
        for step in range(97)
    ]
    event_after_gap = ("crawler", jan_timestamp(3, 12, 30, 1), None)
    events = make_df(
        spark,
        EVENT_SCHEMA,
        [
            *crawler_events,
            event_after_gap,
            ("u", jan_timestamp(1), "/"),
            ("u", jan_timestamp(1), "/"),
        ],
    )
    assert rows(sessionize(events, "user", "time", SESSION_GAP, {"pages": "page"})) == [
        ("crawler", 1, jan_timestamp(1), jan_timestamp(3), 97, 7),
        ("crawler", 2, event_after_gap[1], event_after_gap[1], 1, 0),
        ("u", 1, jan_timestamp(1), jan_timestamp(1), 2, 1),
    ]


def test_transitions_cross_hour_boundaries_and_ignore_duplicates(spark):
    times = {
        "a": jan_timestamp(1, 9, 30),
        "b": jan_timestamp(1, 9, 30),
        "c": jan_timestamp(1, 10),
        "d": jan_timestamp(1, 10, 30, 1),
    }
    events = make_df(
        spark, EVENT_SCHEMA, [("u", time, page) for page, time in times.items()] * 2
    )
    transitions = compute_transitions(events, "user", "time", "page", SESSION_GAP)
    assert rows(transitions) == [("u", "a", "b"), ("u", "b", "c")]


def test_funnel_steps_count_only_in_order(spark):
    depths = {"abcd": 4, "dcba": 1, "bacbd": 2, "babdc": 3, "acbcxd": 4}
    values = [
        (path, jan_timestamp(1, hour), page)
        for path in depths
        for hour, page in enumerate(path)
    ]
    events = make_df(
        spark, EVENT_SCHEMA, [*values, ("never started", jan_timestamp(1), "b")]
    )
    assert (
        dict(rows(compute_funnel_depth(events, "user", "time", "page", "abcd")))
        == depths
    )


@pytest.fixture
def series(spark):
    """Return a skewed series with one hot key and a few small ones, to split into uneven slices."""
    return spark.range(90).selectExpr(
        "if(id % 4 = 0, id % 3, 9) AS key",
        "id",
        "int(pmod(hash(id div 3), 3)) AS value",
    )


def test_running_stats_match_single_window_per_key(series):
    key_window = Window.partitionBy("key").orderBy("id")
    expected = series.select(
        "*",
        row_number().over(key_window),
        F.sum("value").over(key_window),
        F.max("value").over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        avg("value").over(key_window.rowsBetween(-4, 0)),
    )
    actual = with_running_stats(
        series, "key", floor(sqrt("id") * 2), ["id"], "value", recent=5
    )
    assert rows(actual) == rows(expected)


def test_spells_span_slice_boundaries(series):
    spells = rows(
        collapse_into_spells(series, "key", floor(sqrt("id")), ["id"], "value").filter(
            "key = 9"
        )
    )
    values = [value for _, value in rows(series.filter("key = 9"), "id", "value")]
    assert [
        value for _, _, value, _, _, size, _ in spells for _ in range(size)
    ] == values
    assert all(
        previous[2] != current[2] for previous, current in zip(spells, spells[1:])
    )
    spell_numbers = range(1, len(spells) + 1)
    assert [(spell[1], spell[-1]) for spell in spells] == [
        (n, n == len(spells)) for n in spell_numbers
    ]


def test_histogram_rank_matches_window_rank(series):
    expected = series.withColumn(
        "rank", expr("rank() OVER (PARTITION BY key ORDER BY -value)")
    )
    actual = rank_descending(series, "key", "value", "rank")
    assert rows(actual, *expected.columns) == rows(expected)
