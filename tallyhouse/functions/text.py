"""String parsing and formatting expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    split_part,
    substring_index,
    trim,
    when,
)

NULL_TEXT = "<null>"

_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_DURATION_PATTERN = rf"\A{_NUMBER_PATTERN}(?::{_NUMBER_PATTERN})?\z"


def clock_minutes(text: Column) -> Column:
    """Parse ``34`` or ``34:07`` as fractional minutes; return null for any other format."""
    duration = trim(text)
    minutes, seconds = (split_part(duration, lit(":"), lit(part)) for part in (1, 2))
    fraction = when(seconds != "", seconds.try_cast("double") / 60).otherwise(0.0)
    return when(
        duration.rlike(_DURATION_PATTERN), minutes.try_cast("double") + fraction
    )


def contains_code(text: Column, code: str) -> Column:
    """Check whether ``text`` contains ``code`` (case-sensitive); false for null input."""
    return coalesce(text.contains(code), lit(False))


def url_page(url: Column | str) -> Column:
    """Strip the query string from a URL."""
    return substring_index(url, "?", 1)


def format_composite_key(columns: Sequence[str]) -> Column:
    """Format a composite key as a readable string, such as ``2021-03-04|<null>``."""
    parts = [coalesce(col(name).cast("string"), lit(NULL_TEXT)) for name in columns]
    return concat_ws("|", *parts)


def classify_by_thresholds(
    value: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the label of the highest threshold ``value`` strictly exceeds, else ``default``."""
    label = lit(default)
    for name, threshold in sorted(thresholds.items(), key=lambda entry: entry[1]):
        label = when(value > threshold, name).otherwise(label)
    return label
