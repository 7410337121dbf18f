from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.operators.bitmasks import (
    build_activity_calendar,
    activity_map_to_bitmask,
    datelist_to_bitmask,
)
from tallyhouse.operators.datelists import (
    ActivityMapModel,
    DateListModel,
    activity_map_backfill,
    build_daily_activity_map,
    activity_map_step,
    datelist_backfill,
    datelist_step,
)
from tests.support import jan_timestamp, make_df, jan, rows

DATELIST_MODEL = DateListModel("user", "time", "dates")
ACTIVITY_MAP_MODEL = ActivityMapModel("user", "time", "device", "browser", "activity")
NEW_YEARS_EVE = date(2022, 12, 31)


@pytest.fixture
def events(spark):
    valid_rows = [
        ("u", 1, time)
        for time in (
            jan_timestamp(1),
            jan_timestamp(2),
            jan_timestamp(2, 23),
            jan_timestamp(4),
        )
    ] + [("u", 2, jan_timestamp(4))]
    excluded_rows = [
        (None, 1, jan_timestamp(3)),
        ("u", 1, None),
        ("v", 1, jan_timestamp(9)),
    ]
    return make_df(
        spark, "user string, device int, time timestamp_ntz", valid_rows + excluded_rows
    )


@pytest.fixture
def devices(spark):
    return make_df(
        spark, "device int, browser string", [(1, "Fern"), (1, "Fern"), (2, "Moss")]
    )


def test_datelists_begin_at_range_start_and_carry_forward_on_inactive_days(events):
    assert rows(
        datelist_backfill(events, DATELIST_MODEL, jan(2), jan(5)), "date", "dates"
    ) == [
        (jan(2), [jan(2)]),
        (jan(3), [jan(2)]),
        (jan(4), [jan(2), jan(4)]),
        (jan(5), [jan(2), jan(4)]),
    ]


@pytest.mark.parametrize("newest_first", [False, True])
def test_incremental_datelist_is_idempotent_and_matches_backfill(
    spark, events, newest_first
):
    model = replace(DATELIST_MODEL, newest_first=newest_first)
    snapshot = make_df(spark, "user string, dates array<date>", [])
    for day in (2, 3, 4, 4, 5):
        snapshot = datelist_step(snapshot, events, model, jan(day))
    expected = [("u", sorted([jan(2), jan(4)], reverse=newest_first), jan(5))]
    assert rows(snapshot) == expected
    assert (
        rows(datelist_backfill(events, model, jan(2), jan(5), emit_from=jan(5)))
        == expected
    )


def test_daily_events_aggregate_to_one_map_per_entity(events, devices):
    daily_df = build_daily_activity_map(events, devices, ACTIVITY_MAP_MODEL, jan(4))
    assert rows(daily_df) == [("u", {"Fern": [jan(4)], "Moss": [jan(4)]}, jan(4))]


@pytest.mark.parametrize(
    ("merge", "fern"), [("union", [jan(2), jan(4)]), ("keep_first", [jan(2)])]
)
def test_incremental_activity_map_is_idempotent_and_matches_backfill(
    spark, events, devices, merge, fern
):
    model = replace(ACTIVITY_MAP_MODEL, merge=merge)
    snapshot = make_df(spark, "user string, activity map<string,array<date>>", [])
    for day in (2, 3, 4, 4, 5):
        snapshot = activity_map_step(snapshot, events, devices, model, jan(day))
    expected = [("u", {"Fern": fern, "Moss": [jan(4)]}, jan(5))]
    assert rows(snapshot) == expected
    assert (
        rows(activity_map_backfill(events, devices, model, jan(2), jan(5), jan(5)))
        == expected
    )


@pytest.mark.parametrize(
    ("dates", "without_today", "with_today"),
    [
        ([jan(31)], 0, 0x80000000),
        ([jan(30), jan(30)], 0x80000000, 0x40000000),
        ([jan(1)], 0x00000004, 0x00000002),
        ([jan(1), jan(29), jan(31)], 0x40000004, 0xA0000002),
        ([NEW_YEARS_EVE, date(2023, 2, 1)], 0, 0),
    ],
)
def test_bitmask_matches_calendar_weights_truncated_to_32_bits(
    spark, dates, without_today, with_today
):
    snapshot = make_df(spark, "user string, dates array<date>", [("u", dates)])
    for include_today, mask in ((False, without_today), (True, with_today)):
        encoded_df = datelist_to_bitmask(
            snapshot, "dates", jan(31), include_today=include_today
        )
        assert rows(encoded_df.drop("user", "dates")) == [
            (mask, f"{mask:032b}", mask > 0)
        ]
    weights = rows(
        build_activity_calendar(snapshot, "user", "dates", jan(31)), "weight"
    )
    assert len(weights) == 31
    assert sum(weight for weight, in weights) & 0xFFFFFFFF == without_today


def test_builds_one_bitmask_per_category_in_window(spark):
    activity = {
        "Fern": [jan(30)],
        "Moss": [jan(30)],
        "New": [jan(31)],
        "Old": [NEW_YEARS_EVE],
    }
    snapshot = make_df(
        spark, "user string, activity map<string,array<date>>", [("u", activity)]
    )
    masks = activity_map_to_bitmask(snapshot, "user", "activity", "browser", jan(31))
    assert dict(rows(masks, "browser", "datelist_int")) == {
        "Fern": 2**31,
        "Moss": 2**31,
        "New": 0,
    }


def test_rejects_window_wider_than_bitmask(spark):
    with pytest.raises(ValueError, match="32 days"):
        datelist_to_bitmask(
            make_df(spark, "dates array<date>", []), "dates", jan(31), days=33
        )
