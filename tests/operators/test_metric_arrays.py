from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.metric_arrays import (
    MetricModel,
    array_length_histogram,
    metric_array_backfill,
    update_metric_arrays,
    metric_array_to_daily,
    sum_metric_arrays,
)
from tallyhouse.runtime.scratch import materialize
from tests.support import jan_timestamp, make_df, jan, rows

MODEL = MetricModel("user", "time", {"hits": "count(*)"})
EVENT_SCHEMA = "user string, time timestamp_ntz"
TIMESTAMPS_AROUND_LEAP_DAY = st.datetimes(datetime(2023, 12, 1), datetime(2024, 3, 9))


@pytest.fixture
def events(spark):
    values = (
        [("u", jan_timestamp(1))] * 2
        + [("u", jan_timestamp(3))]
        + [("v", jan_timestamp(3))] * 5
    )
    return make_df(
        spark,
        EVENT_SCHEMA,
        [*values, (None, jan_timestamp(2)), ("u", None), ("u", jan_timestamp(5))],
    )


@pytest.mark.parametrize(
    ("pad", "late_starter", "summed", "lengths"),
    [
        (True, [0, 0, 5, 0], [2, 0, 6, 0], [(4, 2)]),
        (False, [5, 0], [7, 0, 1, 0], [(2, 1), (4, 1)]),
    ],
)
def test_array_positions_align_only_with_padding(
    events, pad, late_starter, summed, lengths
):
    arrays = metric_array_backfill(events, replace(MODEL, pad=pad), jan(1), jan(4))
    assert rows(arrays, "user", "metric_array") == [
        ("u", [2, 0, 1, 0]),
        ("v", late_starter),
    ]
    assert rows(sum_metric_arrays(arrays, "month_start", "metric_array")) == [
        (jan(1), summed, 2)
    ]
    assert rows(array_length_histogram(arrays, "metric_array")) == lengths


def test_sums_arrays_of_any_length(spark):
    arrays = make_df(spark, "id int, days array<int>", [(1, [1] * 366), (1, [None, 2])])
    assert rows(sum_metric_arrays(arrays, "id", "days")) == [(1, [1, 3] + [1] * 364, 2)]


def test_index_beyond_all_arrays_yields_null_daily_value(events):
    arrays = metric_array_backfill(events, MODEL, jan(1), jan(2))
    summed_df = sum_metric_arrays(arrays, "month_start", "metric_array", width=3)
    daily_df = metric_array_to_daily(summed_df, "month_start", "summed_array")
    assert rows(daily_df, "date", "value") == [(jan(1), 2), (jan(2), 0), (jan(3), None)]


@pytest.mark.parametrize(
    ("options", "days"),
    [
        ({}, (1, 4, 3, 3)),
        ({"layout": "wide"}, (3, 1, 4)),
        ({"pad": False}, (1, 2, 3, 4)),
    ],
)
def test_incremental_updates_match_backfill(events, options, days):
    model = replace(MODEL, **options).with_metrics(moments="count(DISTINCT time)")
    backfill_df = metric_array_backfill(events, model, jan(1), jan(4))
    incremental_df = backfill_df.filter("false")
    for day in days:
        incremental_df = materialize(
            update_metric_arrays(incremental_df, events, model, [jan(day)])
        )
    assert rows(incremental_df) == rows(backfill_df)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from("uvw"), TIMESTAMPS_AROUND_LEAP_DAY), min_size=30)
)
def test_summed_and_exploded_arrays_match_daily_counts(spark, hits):
    arrays = metric_array_backfill(
        make_df(spark, EVENT_SCHEMA, hits), MODEL, None, date(2024, 3, 9)
    )
    summed_df = sum_metric_arrays(arrays, "month_start", "metric_array")
    daily_df = metric_array_to_daily(summed_df, "month_start", "summed_array").filter(
        "value > 0"
    )
    assert dict(rows(daily_df, "date", "value")) == Counter(
        time.date() for _, time in hits
    )
