"""Job registry and the reference SQL that defines each job's expected output."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse import streaming
from tallyhouse.plans import activity, films, games, graph, quality, traffic, warehouse

JobFunction = Callable[..., DataFrame]

JOB_MODULES = (films, games, graph, activity, traffic, quality, warehouse, streaming)


def get_jobs() -> dict[str, JobFunction]:
    return {
        name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
    }


def read_expected_sql(job: JobFunction) -> str | None:
    """Read the DuckDB query over the raw tables that matches the job with default parameters.

    The query is stored in ``sql/<job>.sql`` next to the job's module. Returns None if there is no
    such file, as is the case for approximate results and trained models.
    """
    package = job.__module__.rpartition(".")[0]
    path = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
