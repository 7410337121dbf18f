"""Row-local array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    get,
    lit,
    reverse,
    sort_array,
    struct,
    try_divide,
    zip_with,
)


def concat_non_null(left: Column, right: Column) -> Column:
    """Concatenate two arrays, skipping a null input where ``concat`` would return null."""
    return coalesce(concat(left, right), left, right)


def sorted_union(left: Column, right: Column, descending: bool = False) -> Column:
    """Return the sorted set union of two arrays, either of which may be null."""
    return sort_array(array_distinct(concat_non_null(left, right)), asc=not descending)


def array_mean(values: Column) -> Column:
    """Return the mean of the non-null elements as a double, or null if there are none."""
    non_null_values = array_compact(values)
    total = aggregate(
        non_null_values, lit(0.0), lambda acc, value: acc + value.cast("double")
    )
    return try_divide(total, array_size(non_null_values))


def take_last(values: Column, count: int) -> Column:
    """Return the last ``count`` elements in order, or the whole array if it is shorter."""
    return reverse(F.slice(reverse(values), 1, count))


def consecutive_runs(numbers: Column) -> Column:
    """Split ascending distinct integers into maximal consecutive runs (gaps and islands).

    Returns an array of ``(first, last, length, gap)``, where ``gap`` counts the values missing
    between the previous run and this one and is null for the first run.
    """
    run_starts = F.filter(
        numbers, lambda value, i: ~get(numbers, i - 1).eqNullSafe(value - 1)
    )
    run_ends = F.filter(
        numbers, lambda value, i: ~get(numbers, i + 1).eqNullSafe(value + 1)
    )

    def build_run(first: Column, last: Column) -> Column:
        previous_end = get(numbers, array_position(numbers, first).cast("int") - 2)
        return struct(
            first.alias("first"),
            last.alias("last"),
            (last - first + 1).alias("length"),
            (first - previous_end - 1).alias("gap"),
        )

    return zip_with(run_starts, run_ends, build_run)
