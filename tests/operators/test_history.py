import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.operators.history import (
    Scd2Layout,
    with_change_streaks,
    diff_history,
    lookup_as_of,
    scd2_backfill,
    scd2_increment,
)
from tests.support import make_df, rows

LAYOUT = Scd2Layout(key=("id",), period="year", tracked=("state",))
SNAPSHOT_SCHEMA = "id string, year int, state string"
HISTORY_SCHEMA = (
    "id string, state string, start_date int, end_date int, current_year int"
)


def test_nulls_and_gaps_start_new_intervals(spark):
    yearly_states = [
        (1, "A"),
        (2, None),
        (3, None),
        (4, "A"),
        (6, "A"),
        (7, "A"),
        (8, "A"),
    ]
    snapshots = make_df(
        spark, SNAPSHOT_SCHEMA, [("x", *year_state) for year_state in yearly_states]
    )
    streaks_df = with_change_streaks(snapshots, LAYOUT)
    streaks = rows(streaks_df, "year", "change_indicator", "streak_identifier")
    assert streaks == [
        (1, 0, 0),
        (2, 1, 1),
        (3, 0, 1),
        (4, 1, 2),
        (6, 1, 3),
        (7, 0, 3),
        (8, 0, 3),
    ]
    assert rows(
        scd2_backfill(snapshots, LAYOUT, as_of=7), "start_date", "end_date", "state"
    ) == [
        (1, 1, "A"),
        (2, 3, None),
        (4, 4, "A"),
        (6, 7, "A"),
    ]


def test_carried_column_takes_latest_value_without_new_interval(spark):
    layout = Scd2Layout(key=("id",), period="year", tracked=("state",), carry=("name",))
    snapshots = make_df(
        spark,
        f"{SNAPSHOT_SCHEMA}, name string",
        [("x", 1, "A", "Z"), ("x", 2, "A", "B")],
    )
    assert rows(scd2_backfill(snapshots, layout, 2)) == [("x", "B", "A", 1, 2, 2)]


@pytest.fixture
def increment(spark):
    open_intervals = [
        (name, "A", 2018, 2020, 2020) for name in ("same", "changed", "missing")
    ]
    history = make_df(
        spark, HISTORY_SCHEMA, [*open_intervals, ("closed", "A", 2015, 2017, 2020)]
    )
    snapshot = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [("same", 2021, "A"), ("changed", 2021, None), ("new", 2021, "A")],
    )
    return lambda **options: rows(
        scd2_increment(history, snapshot, LAYOUT, 2021, **options)
    )


def test_increment_extends_splits_inserts_and_retains_intervals(increment):
    assert increment() == [
        ("changed", None, 2021, 2021, 2021),
        ("changed", "A", 2018, 2020, 2021),
        ("closed", "A", 2015, 2017, 2021),
        ("missing", "A", 2018, 2020, 2021),
        ("new", "A", 2021, 2021, 2021),
        ("same", "A", 2018, 2021, 2021),
    ]


def test_increment_can_preserve_current_year_on_closed_rows_and_drop_missing_entities(
    increment,
):
    current_year_by_id = {
        row[0]: row[-1] for row in increment(restamp=False, keep_missing=False)
    }
    assert current_year_by_id == {
        "changed": 2021,
        "closed": 2020,
        "new": 2021,
        "same": 2021,
    }


def test_diff_history_labels_updates_inserts_and_deletes(spark):
    old_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [("x", None, 1, 1, 9), ("x", "A", 2, 4, 9), ("x", "B", 5, 9, 9)],
    )
    new_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [("x", None, 1, 1, 9), ("x", "A", 2, 3, 9), ("x", "B", 4, 9, 9)],
    )
    changes = rows(diff_history(old_df, new_df, LAYOUT), "start_date", "change")
    assert changes == [(2, "updated"), (4, "inserted"), (5, "deleted")]


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("abcdef"), st.integers(1, 6)),
        st.sampled_from(["A", "B", None]),
        min_size=20,
    )
)
def test_incremental_history_matches_backfill_and_reconstructs_snapshots(spark, states):
    snapshots = make_df(
        spark, SNAPSHOT_SCHEMA, [(*key, state) for key, state in states.items()]
    )
    history = scd2_backfill(snapshots, LAYOUT, 4)
    for year in (5, 6, 6):
        history = make_df(
            spark,
            HISTORY_SCHEMA,
            rows(scd2_increment(history, snapshots, LAYOUT, year)),
        )
    assert rows(history) == rows(scd2_backfill(snapshots, LAYOUT, 6))
    as_of_df = lookup_as_of(snapshots.drop("state"), history, LAYOUT, col("year"))
    assert rows(as_of_df, *snapshots.columns) == rows(snapshots)
    assert sum(end - start + 1 for _, _, start, end, _ in rows(history)) == len(states)
