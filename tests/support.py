"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.raw import RAW_TABLES, RawTable


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def jan(day: int) -> date:
    return date(2023, 1, day)


def jan_timestamp(
    day: int, hour: int = 12, minute: int = 0, microsecond: int = 0
) -> datetime:
    return datetime(2023, 1, day, hour, minute, 0, microsecond)


def make_df(spark: SparkSession, schema_ddl: str, values: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def make_hit(
    user: int | None, time: datetime | None, **overrides: Any
) -> dict[str, Any]:
    """Build a raw page hit, by default with a fixed host and device and no ingestion delay."""
    defaults = {
        "device_id": 1,
        "host": "a.example",
        "url": "/",
        "loaded_at": time or jan_timestamp(1),
    }
    return {"user_id": user, "event_time": time, **defaults, **overrides}


def write_file(
    path: Path, table: RawTable, records: Iterable[Mapping[str, Any]]
) -> None:
    """Write records to Parquet with the table's declared schema; omitted columns are null."""
    schema = to_arrow_schema(table.schema)
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_records = [
        {
            k: Decimal(v) if k in decimal_cols and v is not None else v
            for k, v in record.items()
        }
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_records, schema), path)


def write_raw_tables(folder: Path, **records: Iterable[Mapping[str, Any]]) -> str:
    """Write all six raw tables, empty unless records are given, and return their directory."""
    for table in RAW_TABLES:
        write_file(folder / table.file_name, table, records.get(table.name, ()))
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in RAW_TABLES:
            conn.read_parquet(f"{data_dir}/{table.file_name}").create_view(table.name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the DuckDB query (any row order, float tolerance 1e-9)."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert left.type == right.type or pa.types.is_nested(left.type), (left, right)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for left, right in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        assert left == right or all(map(_is_close, left, right)), (left, right)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            str(value) if isinstance(value, list | dict | tuple) else value,
        )
        for value in row
    )


def _is_close(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
