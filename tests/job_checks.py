"""Run jobs and compare their results with reference SQL or a brute-force implementation."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallyhouse.catalog import read_expected_sql, get_jobs
from tests import brute_force
from tests.support import assert_matches_sql, physical_plan

# Physical plan nodes that indicate a Cartesian product or Python UDF execution.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check_job(
    spark: SparkSession, name: str, data_dir: str, is_empty: bool = False
) -> None:
    job = get_jobs()[name]
    result = job(spark, data_dir)
    plan = physical_plan(result)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]
    if sql := read_expected_sql(job):
        assert_matches_sql(result, sql, data_dir)
    elif is_empty:
        assert result.isEmpty()
    else:
        getattr(brute_force, name)(result.toArrow().to_pandas(), data_dir)


def started_checks(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit ``check_job`` for the module's selected tests, keyed by ``name`` and ``tables``.

    Jobs on small inputs are mostly idle, so running them concurrently makes the suite much faster.
    """
    spark = request.getfixturevalue("spark")
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, tables): pool.submit(
            check_job, spark, name, request.getfixturevalue(tables), tables == "empty"
        )
        for name, tables in selected
    }
    pool.shutdown(cancel_futures=True)
