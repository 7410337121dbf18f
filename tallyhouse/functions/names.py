"""Helpers for working with columns by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

ColumnNames = str | Sequence[str]


def as_list(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def get_columns_except(df: DataFrame, names: ColumnNames) -> list[str]:
    """Return the columns of ``df`` that are not in ``names``, in schema order."""
    excluded = as_list(names)
    return [name for name in df.columns if name not in excluded]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns and struct fields with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
