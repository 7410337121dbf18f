"""Join and window operators for skewed keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. It cannot help when one side is aggregated on the join key or is cached, and it never
splits a window partition. These operators cover those cases.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.names import ColumnNames, alias_columns, as_list
from tallyhouse.runtime.scratch import materialize_and_measure

# A key with more rows than this is considered skewed.
ROWS_PER_SALT = 200_000

# Maximum number of skewed keys to broadcast. Longer lists use a shuffle join, which AQE can split
# because both sides are materialized.
MAX_BROADCAST_KEYS = 10_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, total_work: int, work_per_task: int) -> int:
    """Estimate a task count from ``work_per_task``, using smaller tasks if cores would be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_work / work_per_task),
        min(cores, math.ceil(16 * total_work / work_per_task)),
        1,
    )


def find_skewed_keys(
    rows: DataFrame, keys: ColumnNames, rows_per_salt: int | None = None
) -> DataFrame | None:
    """Return the keys with more than ``rows_per_salt`` rows and their salt counts (``_salts``).

    Rows are counted eagerly. Returns None if no key is skewed.
    """
    skewed_keys = (
        rows.groupBy(*as_list(keys))
        .agg(
            ceil(count("*") / (rows_per_salt or ROWS_PER_SALT))
            .cast("int")
            .alias("_salts")
        )
        .filter("_salts > 1")
    )
    materialized_df, metrics = materialize_and_measure(skewed_keys, keys=count("*"))
    if not metrics["keys"]:
        return None
    return (
        broadcast(materialized_df)
        if metrics["keys"] <= MAX_BROADCAST_KEYS
        else materialized_df
    )


def with_salt_count(
    df: DataFrame, skewed_keys: DataFrame | None, keys: ColumnNames
) -> DataFrame:
    """Add ``_salts`` from the result of ``find_skewed_keys``, defaulting to 1 for other keys."""
    if skewed_keys is None:
        return df.withColumn("_salts", lit(1))
    return df.join(skewed_keys, as_list(keys), "left").fillna({"_salts": 1})


def hash_salt(*columns: str) -> Column:
    """Hash ``columns`` to a salt in ``[0, _salts)`` that is deterministic across task retries."""
    return pmod(xxhash64(*columns), col("_salts")).cast("int")


def explode_salts() -> Column:
    """Generate one row for each salt in ``[0, _salts)``."""
    return explode(sequence(lit(0), col("_salts") - 1))


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: ColumnNames,
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the skewed keys of ``rows`` to spread them over tasks.

    Only the ``lookup_df`` rows for those keys are replicated. ``rows`` should not contain exact
    duplicates, since they hash to the same salt.
    """
    keys = as_list(keys)
    skewed_keys = find_skewed_keys(rows, keys, rows_per_salt)
    if skewed_keys is None:
        return rows.join(lookup_df, keys, how)
    salted_df = _with_salt(rows, skewed_keys, keys, hash_salt(*rows.columns))
    replicated_df = _with_salt(lookup_df, skewed_keys, keys, explode_salts())
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    stored: DataFrame, keys: ColumnNames, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row using a salted join. Rows with null keys are dropped."""
    return join_salted(
        stored, stored.groupBy(*as_list(keys)).agg(*alias_columns(aggregates)), keys
    )


@contextmanager
def repeated_join(
    stored: DataFrame, keys: ColumnNames
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare a materialized DataFrame for repeated inner joins in an iterative job.

    The rows are salted, partitioned, sorted and cached once. The yielded function joins a lookup
    to them and shuffles only the lookup. Lost cache blocks are recomputed from ``stored``.
    """
    keys = as_list(keys)
    if stored.count() <= ROWS_PER_SALT:
        yield lambda lookup_df: stored.join(lookup_df, keys)
        return
    skewed_keys = find_skewed_keys(stored, keys)
    join_keys = keys if skewed_keys is None else [*keys, "_salt"]

    def salt_if_skewed(df: DataFrame, salt: Column) -> DataFrame:
        return df if skewed_keys is None else _with_salt(df, skewed_keys, keys, salt)

    salted_df = salt_if_skewed(stored, hash_salt(*stored.columns))
    cached_df = (
        salted_df.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
    )
    try:
        yield lambda lookup_df: cached_df.join(
            salt_if_skewed(lookup_df, explode_salts()), join_keys
        ).drop("_salt")
    finally:
        cached_df.unpersist()


def slice_skewed_keys(
    stored: DataFrame, key: ColumnNames, time_slice: Column
) -> DataFrame:
    """Add ``_slice``, set to ``time_slice`` for skewed keys and null for all others."""
    annotated_df = with_salt_count(stored, find_skewed_keys(stored, key), key)
    return annotated_df.withColumn("_slice", when(col("_salts") > 1, time_slice)).drop(
        "_salts"
    )


def with_prior_slice_aggregates(
    sliced_df: DataFrame,
    key: ColumnNames,
    slice_aggregates: Mapping[str, Column],
    carry: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add aggregates of a key's earlier slices to each ``_slice``, so windows can run per slice.

    ``slice_aggregates`` reduces each slice to one summary row. ``carry`` receives a time-ordered
    window over a key's summaries, bounded in size by the number of time periods, and returns the
    columns to add. Those columns are null for keys that are not sliced.
    """
    join_keys = [*as_list(key), "_slice"]
    summary_window = Window.partitionBy(*as_list(key)).orderBy("_slice")
    summaries = (
        sliced_df.filter("_slice IS NOT NULL")
        .groupBy(*join_keys)
        .agg(*alias_columns(slice_aggregates))
    )
    return sliced_df.join(
        summaries.select(*join_keys, *alias_columns(carry(summary_window))),
        join_keys,
        "left",
    )


def _with_salt(
    df: DataFrame, skewed_keys: DataFrame, keys: list[str], salt: Column
) -> DataFrame:
    return (
        with_salt_count(df, skewed_keys, keys).withColumn("_salt", salt).drop("_salts")
    )
