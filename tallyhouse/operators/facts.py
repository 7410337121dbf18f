"""Deduplication, upserts and fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, when

from tallyhouse.functions.names import (
    ColumnNames,
    alias_columns,
    as_list,
    get_columns_except,
)
from tallyhouse.operators.quality import enforce_constraints
from tallyhouse.operators.sieve import split_duplicate_candidates


def dedupe(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, which should break all ties.

    Spark keeps only the top row per key in each task before the shuffle, so a heavily duplicated
    key does not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(keys)).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_max_row_per_key(
    df: DataFrame, keys: ColumnNames, first: Sequence[str] = (), sifted: bool = False
) -> DataFrame:
    """Keep the maximum row per key, comparing ``first`` and then other columns in schema order.

    Nulls sort lowest. The result depends only on the values, so it is deterministic.
    With ``sifted``, only rows with potentially duplicate keys are shuffled, at the cost of two
    extra scans. This is worthwhile for a materialized table with wide rows and few duplicates.
    """
    sort_cols = [*first, *get_columns_except(df, [*as_list(keys), *first])]
    if not sort_cols:
        return df.distinct()
    order_by = [desc(name) for name in sort_cols]
    if not sifted:
        return dedupe(df, keys, order_by)
    duplicate_candidates, unique_rows = split_duplicate_candidates(df, keys)
    return dedupe(duplicate_candidates, keys, order_by).unionByName(unique_rows)


def dedupe_with_counts(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Keep the maximum row per key, with total (``copies``) and distinct (``variants``) counts."""
    keys = as_list(keys)
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*keys)
        .agg(
            F.max(struct(*get_columns_except(df, keys))).alias("_row"),
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
        )
        .select(*keys, "_row.*", "copies", "variants")
    )


def build_fact(
    details: DataFrame,
    headers: DataFrame,
    join_keys: ColumnNames,
    grain: ColumnNames,
    columns: Mapping[str, Column],
    sifted: bool = False,
) -> DataFrame:
    """Build a fact table with one row per ``grain`` and the given dimensions and measures.

    ``headers`` must be unique on ``join_keys``. Details are deduplicated before the join, and those
    with no matching header are dropped. See ``keep_max_row_per_key`` for the deduplication rule
    and the ``sifted`` option.
    """
    deduped = keep_max_row_per_key(details, grain, sifted=sifted)
    return deduped.join(headers, as_list(join_keys)).select(*alias_columns(columns))


def compute_flag_rate(
    df: DataFrame, group_cols: ColumnNames, flag: Column | str
) -> DataFrame:
    """Count total ``rows`` and ``flagged`` rows per group, sorted by descending flag ``rate``."""
    return (
        df.groupBy(*as_list(group_cols))
        .agg(count("*").alias("rows"), count_if(flag).alias("flagged"))
        .withColumn("rate", col("flagged") / col("rows"))
        .orderBy(desc("rate"), *as_list(group_cols))
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: ColumnNames,
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Insert rows with new keys, update ``update_cols`` for matched keys and keep all other rows.

    By default all columns are updated, and nulls overwrite existing values. Adds an ``action``
    column set to ``inserted``, ``updated`` or ``kept``. Updates with duplicate or null keys are
    rejected eagerly, because the result would be ambiguous.
    """
    keys = as_list(keys)
    enforce_constraints(updates, "the update", keys)
    value_cols = get_columns_except(target, keys)
    overwrite_cols = value_cols if update_cols is None else update_cols
    old_row, new_row = col("_old"), col("_new")

    def merge_column(name: str) -> Column:
        use_new_value = (
            new_row.isNotNull() if name in overwrite_cols else old_row.isNull()
        )
        return when(use_new_value, new_row[name]).otherwise(old_row[name]).alias(name)

    action = (
        when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "kept")
        .otherwise("updated")
    )
    return (
        target.select(*keys, struct(*value_cols).alias("_old"))
        .join(updates.select(*keys, struct(*value_cols).alias("_new")), keys, "full")
        .select(*keys, *map(merge_column, value_cols), action.alias("action"))
    )
