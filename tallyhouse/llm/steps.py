"""Helpers for multi-step jobs: materialization, size-aware broadcasts and prefix sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.runtime.scratch import (
    materialize_and_measure,
    release_materialized,
    tracked_steps,
)

# Row limit for broadcasting a lookup table, assuming only a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

# Salting a key with fewer rows than this costs more than it saves.
MIN_ROWS_PER_SALT = 256

STEP_SETTINGS = {
    # Later steps read the materialized output, so shuffle files can be deleted immediately. Local
    # disk usage is then bounded by the largest step rather than the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: sending one to Python holds several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STEP_SETTINGS`` within the block and restore the previous values on exit."""
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    try:
        for name, value in STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` to shared scratch storage, computing a ``rows`` count and ``metrics``."""
    with step_settings(df.sparkSession):
        return materialize_and_measure(df, rows=count("*"), **metrics)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and return a DataFrame that reads it back.

    Besides truncating lineage, this enables adaptive execution's skew join optimization, which
    does not apply while one side is still an aggregate on the join key.
    """
    return materialize_with_metrics(df)[0]


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and release its intermediate steps."""

    @wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        with tracked_steps() as intermediates:
            result = build(*args, **kwargs)
        materialized = materialize(result)
        release_materialized(*intermediates)
        return materialized

    return wrapper


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, adding a broadcast hint if it is small enough."""
    lookup, metrics = materialize_with_metrics(df)
    return broadcast(lookup) if metrics["rows"] <= MAX_BROADCAST_ROWS else lookup


def compute_rows_per_task(df: DataFrame) -> int:
    """Return the rows per task in an even shuffle of ``df``, used as the hot key threshold."""
    return max(MIN_ROWS_PER_SALT, df.count() // get_shuffle_partitions(df))


def lot(*columns: Column | str, seed: int = 0) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def take_bounded_sample(df: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Sample the ``size`` rows with the smallest key hashes, for fitting a model.

    Rows that are very unlikely to be selected are filtered out first to keep the sort small.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(lot(*key) < fraction).orderBy(lot(*key)).limit(size)


def materialize_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Materialize ``df`` with a ``slice`` id for similarly sized, ascending ``order_by`` ranges."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def with_prefix_sum(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per group of non-null ``keys``.

    Rows are ordered by ``slice``, which has bounded cardinality, and then by ``order_by``. Slices
    are summed in parallel, and only their totals are combined in a single task.
    """
    slice_keys = [*keys, "slice"]

    def build_prefix_window(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    totals = sliced.groupBy(*slice_keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *slice_keys,
        F.sum("total").over(build_prefix_window(keys, ["slice"])).alias("before"),
    )
    local_sum = zeroifnull(F.sum(value).over(build_prefix_window(slice_keys, order_by)))
    with_offsets = sliced.join(offsets, slice_keys)
    return with_offsets.withColumn("before", zeroifnull("before") + local_sum).drop(
        "slice"
    )
