from tallyhouse.operators.cumulative import (
    CumulativeModel,
    classify_by_average,
    cumulative_collect,
    build_cumulative_dimension,
    build_next_snapshot,
    flag_active,
    build_period_spine,
)
from tests.support import make_df, rows

THRESHOLDS = {"star": 8, "good": 7, "average": 6}
MODEL = CumulativeModel(
    "id", "name", "year", "items", ("score",), "score", THRESHOLDS, "bad"
)
SCHEMA = "id string, name string, year int, score float"
CAREER_ROWS = [("a", "Old", 2000, 9.0), ("a", "New", 2002, 7.0), ("a", None, 2003, 2.0)]
EDGE_CASE_ROWS = [
    ("early", None, 1990, None),
    ("late", "L", 2006, 5.0),
    ("undated", "U", None, 5.0),
]


def test_spine_starts_at_later_of_range_start_and_first_period(spark):
    facts = make_df(spark, SCHEMA, CAREER_ROWS + EDGE_CASE_ROWS)
    spine = build_period_spine(facts, "id", "year", 1999, 2001)
    assert rows(flag_active(spine, facts, "id", "year")) == [
        ("a", 2000, True),
        ("a", 2001, False),
        ("early", 1999, False),
        ("early", 2000, False),
        ("early", 2001, False),
    ]


def test_cumulative_collect_keeps_duplicates_and_items_before_start(spark):
    values = [
        ("a", "A", 2001, 1.0),
        ("a", "A", 2001, None),
        *[("a", "A", 1990, 5.0)] * 2,
    ]
    facts = make_df(spark, SCHEMA, values)
    cumulative_df = cumulative_collect(facts, "id", "year", ["score"], 2000, 2001)
    assert rows(cumulative_df, "year", "items.score", "last_active") == [
        (2000, [5.0, 5.0], 1990),
        (2001, [5.0, 5.0, None, 1.0], 2001),
    ]


def test_thresholds_are_exclusive_and_floats_widen_without_rounding(spark):
    score_lists = [[8.0], [7.9, 8.1], [6.0], [6.5, None], [None], []]
    values = [
        (i, [{"score": score} for score in scores])
        for i, scores in enumerate(score_lists)
    ]
    arrays = make_df(spark, "place int, items array<struct<score:float>>", values)
    classified_df = classify_by_average(arrays, "items", "score", THRESHOLDS, "bad")
    labels = [label for _, label in rows(classified_df, "place", "quality_class")]
    assert labels == ["good", "star", "bad", "average", "bad", "bad"]


def test_dimension_classifies_by_cumulative_average_and_uses_latest_name(spark):
    dimension = build_cumulative_dimension(
        make_df(spark, SCHEMA, CAREER_ROWS), MODEL, 2000, 2004
    )
    assert rows(
        dimension, "year", "name", "items.score", "quality_class", "is_active"
    ) == [
        (2000, "New", [9.0], "star", True),
        (2001, "New", [9.0], "star", False),
        (2002, "New", [9.0, 7.0], "good", True),
        (2003, "New", [9.0, 7.0, 2.0], "bad", True),
        (2004, "New", [9.0, 7.0, 2.0], "bad", False),
    ]


def test_incremental_snapshots_match_backfill(spark):
    facts = make_df(spark, SCHEMA, CAREER_ROWS + EDGE_CASE_ROWS)
    snapshot = build_cumulative_dimension(facts, MODEL, 1999, 1999)
    for year in range(2000, 2004):
        snapshot = build_next_snapshot(snapshot, facts, MODEL, year)
    assert rows(snapshot) == rows(
        build_cumulative_dimension(facts, MODEL, 2003, 2003), *snapshot.columns
    )
    assert rows(snapshot, "id", "name") == [("a", "New"), ("early", "-")]
