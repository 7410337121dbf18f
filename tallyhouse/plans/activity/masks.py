"""Per-user 32-bit bitmasks encoding a month of activity, and the reports derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from tallyhouse.functions.bits import count_active_days, mask_to_text, match_day_pattern
from tallyhouse.operators.bitmasks import (
    build_activity_calendar,
    activity_map_to_bitmask,
    build_activity_mask,
    datelist_to_bitmask,
)
from tallyhouse.operators.datelists import activity_maps, datelists
from tallyhouse.plans.activity.model import (
    BROWSER_ACTIVITY_MODEL,
    FIRST_DAY,
    LAST_DAY,
    USER_DATELIST_MODEL,
    USER_DEVICES_CUMULATED,
    USERS_CUMULATED,
    read_user_hits,
)
from tallyhouse.sources.raw import DEVICES
from tallyhouse.sources.tables import Warehouse

# Lookback window for snapshots computed from raw hits instead of read from a warehouse.
LOOKBACK = LAST_DAY - FIRST_DAY

# One bit per day, from yesterday backwards. The weekend pattern assumes as_of is a Tuesday.
DAY_PATTERNS = {
    "custom": "01100000000000100001010000110000",
    "last_week": "11111110000000000000000000000000",
    "weekends": "01100000110000011000001100000100",
}


def user_activity_calendar(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = LAST_DAY,
) -> DataFrame:
    """Expand each user's date list to the 31 days ending on ``as_of``, with their bit weights."""
    snapshot = _get_user_snapshot(spark, data_dir, warehouse_dir, as_of)
    calendar = build_activity_calendar(
        snapshot, "user_id", USER_DATELIST_MODEL.dates, as_of
    )
    return calendar.withColumnRenamed("weight", "placeholder_int_value")


def user_activity_bitmask(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = LAST_DAY,
) -> DataFrame:
    """Build per-user bitmasks of the 30 days before ``as_of``, with and without ``as_of``."""
    snapshot = _get_user_snapshot(spark, data_dir, warehouse_dir, as_of)
    mask_with_today = build_activity_mask(
        col(USER_DATELIST_MODEL.dates), as_of, include_today=True
    )
    return (
        datelist_to_bitmask(snapshot, USER_DATELIST_MODEL.dates, as_of)
        .withColumn("datelist_int_with_today", mask_with_today)
        .drop(USER_DATELIST_MODEL.dates)
    )


def user_device_bitmask(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = LAST_DAY,
) -> DataFrame:
    """Encode the 30 days before ``as_of`` as a bitmask per user and recently used browser."""
    if warehouse_dir:
        browser_maps = Warehouse(spark, warehouse_dir).published(
            USER_DEVICES_CUMULATED, as_of
        )
    else:
        hits = read_user_hits(spark, data_dir)
        devices = DEVICES.read(spark, data_dir)
        browser_maps = activity_maps(
            hits, devices, BROWSER_ACTIVITY_MODEL, as_of - LOOKBACK, as_of
        )
    masks = activity_map_to_bitmask(
        browser_maps, "user_id", BROWSER_ACTIVITY_MODEL.activity, "browser_type", as_of
    )
    return masks.sortWithinPartitions("user_id", "browser_type")


def user_activity_pattern_match(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = LAST_DAY,
    patterns: Mapping[str, str] = DAY_PATTERNS,
) -> DataFrame:
    """Return the users who were active on at least one day of a named 32-bit pattern.

    Each match reports the overlapping days, whether the user was active on every day of the
    pattern, and whether they were active only on days of the pattern.
    """
    if not patterns:
        raise ValueError("name at least one pattern")
    mask = col("datelist_int")
    matched_mask = col("matched_int")
    match_structs = [
        struct(
            lit(name).alias("pattern_name"),
            lit(pattern).alias("pattern"),
            match_day_pattern(mask, pattern).alias("matched_int"),
        )
        for name, pattern in patterns.items()
    ]
    return (
        user_activity_bitmask(spark, data_dir, warehouse_dir, as_of)
        .select("user_id", mask, inline(array(*match_structs)))
        .filter(matched_mask != 0)
        .select(
            "user_id",
            "pattern_name",
            mask_to_text(matched_mask).alias("matched_bits"),
            matched_mask,
            bit_count(matched_mask).alias("matched_days"),
            (mask_to_text(matched_mask) == col("pattern")).alias("on_all_days"),
            (matched_mask == mask).alias("on_no_other_day"),
        )
    )


def engagement_histogram(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = LAST_DAY,
) -> DataFrame:
    """Count users by active days in the last 30 and last 7 days, using only their bitmasks."""
    masks = user_activity_bitmask(spark, data_dir, warehouse_dir, as_of)
    mask = col("datelist_int")
    histogram = masks.groupBy(
        bit_count(mask).alias("days_active_30"),
        count_active_days(mask, 7).alias("days_active_7"),
    ).agg(
        count("*").alias("user_count"),
        count_if(count_active_days(mask, 7, skip=7) > 0).alias("active_week_before"),
    )
    # There are at most 31 * 8 bins, so it is safe to collect them into one row with their total.
    bins = collect_list(struct(*histogram.columns))
    return (
        histogram.agg(bins.alias("cells"), F.sum("user_count").alias("all_users"))
        .select(inline("cells"), "all_users")
        .withColumn("share", col("user_count") / col("all_users"))
        .drop("all_users")
    )


def _get_user_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, as_of: date
) -> DataFrame:
    if warehouse_dir:
        return (
            Warehouse(spark, warehouse_dir)
            .published(USERS_CUMULATED, as_of)
            .drop("date")
        )
    return datelists(
        read_user_hits(spark, data_dir), USER_DATELIST_MODEL, as_of - LOOKBACK, as_of
    )
