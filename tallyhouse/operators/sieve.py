"""Bloom filter pre-filtering to isolate the few rows that need a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tallyhouse.functions.names import ColumnNames, as_list

# Maximum Bloom filter size in 64-bit words, regardless of the number of hashes inserted.
FILTER_WORDS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``_hash`` in ``hashes``.

    ``df`` is joined to a broadcast Bloom filter of bounded size, so it is not shuffled. A saturated
    filter only adds false positives to the first DataFrame.
    """
    word_index = expr(f"shiftright(_hash, 18) & {FILTER_WORDS - 1}").alias("_word")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = hashes.groupBy(word_index).agg(
        expr(f"bit_or({bitmask_sql})").alias("_set")
    )
    joined_df = df.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = expr(f"(({bitmask_sql}) & ~coalesce(_set, 0L)) = 0")
    return joined_df.filter(is_candidate).select(df.columns), joined_df.filter(
        ~is_candidate
    ).select(df.columns)


def split_duplicate_candidates(
    materialized_df: DataFrame, keys: ColumnNames
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with possibly duplicated keys and those with unique keys.

    Only the key hashes are shuffled.
    """
    hashed_df = materialized_df.withColumn("_hash", xxhash64(*as_list(keys)))
    candidate_df, unique_df = split_by_bloom_filter(
        hashed_df, hashed_df.groupBy("_hash").count().filter("count > 1")
    )
    return candidate_df.drop("_hash"), unique_df.drop("_hash")
