"""Boundary value tests for column expressions. The malformed strings are synthetic."""

from pyspark.sql.functions import col, lit

from tallyhouse.functions import arrays, bits, text
from tallyhouse.functions.dates import explode_range
from tests.support import make_df, rows


def apply_to_values(spark, function, data_type, values):
    indexed_df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in rows(indexed_df.withColumn("value", function(col("value"))))
    ]


def test_clock_minutes(spark):
    valid = {"34:30": 34.5, "12": 12.0, " 34.000000:15 ": 34.25, "0:90": 1.5}
    invalid = [
        None,
        "",
        "x",
        "12:",
        ":30",
        "-1",
        "1e2",
        "1:2:3",
        "12\n",
        "\t12",
        "١٢",
        "1.",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_values(spark, text.clock_minutes, "string", expected) == list(
        expected.values()
    )


def test_contains_code_is_case_sensitive_and_never_null(spark):
    comments = ["DNP - rest", "dnp", None]
    actual = apply_to_values(
        spark, lambda comment: text.contains_code(comment, "DNP"), "string", comments
    )
    assert actual == [True, False, False]


def test_url_page_truncates_at_first_question_mark(spark):
    assert apply_to_values(spark, text.url_page, "string", ["/a/?b?c", "?", "/A"]) == [
        "/a/",
        "",
        "/A",
    ]


def test_array_mean_skips_nulls(spark):
    values = [[1.0, None, 2.0], [None], [], None]
    assert apply_to_values(spark, arrays.array_mean, "array<float>", values) == [
        1.5,
        None,
        None,
        None,
    ]


def test_consecutive_runs(spark):
    actual = apply_to_values(
        spark, arrays.consecutive_runs, "array<int>", [[1, 2, 3, 5, 9, 10], [4], []]
    )
    assert actual == [
        [(1, 3, 3, None), (5, 5, 1, 1), (9, 10, 2, 3)],
        [(4, 4, 1, None)],
        [],
    ]


def test_bitmask_round_trips_through_text(spark):
    masks = [0, 5, 0x80000000, 0xFFFFFFFF]
    bit_strings = apply_to_values(spark, bits.mask_to_text, "bigint", masks)
    assert bit_strings == [f"{mask:032b}" for mask in masks]
    assert apply_to_values(spark, bits.text_to_mask, "string", bit_strings) == masks


def test_shift_mask_reaches_zero_without_wrapping(spark):
    def shift_by(days):
        return bits.shift_mask(lit(0x80000000), days)

    assert apply_to_values(spark, shift_by, "int", [0, 31, 32, 64]) == [
        0x80000000,
        1,
        0,
        0,
    ]


def test_inverted_range_yields_no_rows(spark):
    ranges = make_df(spark, "first int, last int", [(1, 2), (5, 3), (None, 3)])
    assert rows(ranges.select(explode_range(col("first"), col("last")))) == [(1,), (2,)]
