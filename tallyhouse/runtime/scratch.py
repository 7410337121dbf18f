"""Materialize intermediate results in the cluster's shared checkpoint directory.

Iterative jobs use this to truncate lineage, so losing an executor causes a re-read, not a restart.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyhouse.functions.names import alias_columns
from tallyhouse.runtime.files import Folder

# Directories for intermediate results, keyed by (application ID, scratch root).
_SCRATCH_FOLDERS: dict[tuple[str, str], Folder] = {}
# File location of each DataFrame returned by ``materialize``.
_MATERIALIZED_LOCATIONS: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    WeakKeyDictionary()
)
_TRACKED_DATAFRAMES: ContextVar[list[DataFrame]] = ContextVar("tracked_steps")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_temp_dir = Folder(spark, f"file:{tempfile.gettempdir()}")
    sc.setCheckpointDir(local_temp_dir.create_temporary("tallyhouse"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and return a DataFrame that reads it back.

    Unlike ``checkpoint()``, the file scan supports column pruning and reports its actual size, so
    size estimates do not compound across iterations. The files are kept until they are released
    or the application exits.
    """
    folder = _get_scratch_folder(df.sparkSession)
    name = folder.claim("step")
    df.write.parquet(f"{folder.path}/{name}")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{folder.path}/{name}"
    )
    _MATERIALIZED_LOCATIONS[materialized_df] = folder, name
    _TRACKED_DATAFRAMES.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame | None) -> None:
    """Delete the files backing the given ``materialize`` results, which must no longer be in use.

    Any other argument is ignored, so loops do not need to special-case their first iteration.
    """
    for df in dfs:
        if df is not None and df in _MATERIALIZED_LOCATIONS:
            folder, name = _MATERIALIZED_LOCATIONS.pop(df)
            folder.remove_claimed(name)


@contextmanager
def tracked_steps() -> Iterator[list[DataFrame]]:
    """Yield a list that tracks the DataFrames this thread materializes inside the block.

    Pass them to ``release_materialized`` to clean up.
    """
    token = _TRACKED_DATAFRAMES.set([])
    try:
        yield _TRACKED_DATAFRAMES.get()
    finally:
        _TRACKED_DATAFRAMES.reset(token)


def materialize_and_measure(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the aggregates in ``measures`` in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *alias_columns(measures))),
        observation.get,
    )


@contextmanager
def temporary(
    df: DataFrame, **measures: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like ``materialize_and_measure``, but delete the files when the block exits.

    Useful for streaming jobs, which never exit. The metrics include the row count as ``rows``.
    """
    materialized_df, metrics = materialize_and_measure(df, rows=count("*"), **measures)
    try:
        yield materialized_df, metrics
    finally:
        release_materialized(materialized_df)


def _get_scratch_folder(spark: SparkSession) -> Folder:
    cache_key = (spark.sparkContext.applicationId, get_scratch_root(spark))
    if cache_key not in _SCRATCH_FOLDERS:
        path = Folder(spark, f"{cache_key[1]}/tallyhouse").create_temporary("steps")
        _SCRATCH_FOLDERS[cache_key] = Folder(spark, path)
    return _SCRATCH_FOLDERS[cache_key]
