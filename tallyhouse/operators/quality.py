"""Data quality checks that enforce database-style constraints on Parquet data."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.names import ColumnNames, as_list, union_all
from tallyhouse.functions.text import NULL_TEXT

Domains = Mapping[str, Sequence[Any]]

# Maximum number of example violations included in an error message.
_MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows violate a key, not-null or domain constraint."""


class _Rule(NamedTuple):
    column: str
    kind: str
    broken: Column


def find_key_violations(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``has_null``."""
    keys = as_list(keys)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .withColumn("has_null", _any(isnull(name) for name in keys))
        .filter("row_count > 1 OR has_null")
    )


def find_domain_violations(
    df: DataFrame, domains: Domains | None = None, not_null: Sequence[str] = ()
) -> DataFrame:
    """Count out-of-domain values and nulls in required columns in a single scan.

    Returns ``column_name``, ``rule`` (``domain`` or ``required``), ``bad_value`` and ``row_count``.
    Nulls do not violate domain constraints.
    """
    rules = _build_rules(domains or {}, not_null)
    if not rules:
        raise ValueError("name at least one domain or required column")
    rule_results = [
        struct(
            rule.broken.alias("broken"),
            lit(rule.column).alias("column_name"),
            lit(rule.kind).alias("rule"),
            coalesce(col(rule.column).cast("string"), lit(NULL_TEXT)).alias(
                "bad_value"
            ),
        )
        for rule in rules
    ]
    return (
        df.filter(_any(rule.broken for rule in rules))
        .select(inline(array(*rule_results)))
        .filter("broken")
        .groupBy("column_name", "rule", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def find_orphan_keys(
    df: DataFrame, column: str, target_df: DataFrame, target_column: str
) -> DataFrame:
    """Return the non-null values of ``column`` missing from the target, with ``row_count``.

    Rows are aggregated before the join, so frequent values do not skew it.
    """
    key_counts = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("row_count"))
    )
    target_keys = target_df.select(col(target_column).alias(column)).distinct()
    return key_counts.join(target_keys, column, "left_anti")


def unmatched_rows(
    df: DataFrame, other: DataFrame, scope: Column | None = None, reverse: bool = False
) -> DataFrame:
    """Count the rows of ``df`` that have no match in ``other``.

    Returns one row with ``checked_rows`` and ``unmatched_rows``. Columns are matched by position,
    and identical rows are pre-aggregated before the shuffle. Only rows matching ``scope``, a
    predicate on the columns of ``df``, are checked. ``reverse`` checks the rows of ``other``
    instead; within one query, both directions reuse the same scans and shuffle.
    """
    positional_names = [f"_{i}" for i in range(len(df.columns))]
    checked_count = col("_second" if reverse else "_first")
    return (
        df.toDF(*positional_names)
        .withColumn("_is_first", lit(True))
        .union(other.withColumn("_is_first", lit(False)))
        .groupBy(*positional_names)
        .agg(count_if("_is_first"), count_if(~col("_is_first")))
        .toDF(*df.columns, "_first", "_second")
        .select(
            # Reference both counts first, in a fixed order, so both directions get matching plans.
            (least("_first", "_second") == 0).alias("_unmatched"),
            (checked_count if scope is None else when(scope, checked_count)).alias(
                "_rows"
            ),
        )
        .selectExpr(
            "coalesce(sum(_rows), 0) AS checked_rows",
            "coalesce(sum(_rows) FILTER (WHERE _unmatched), 0) AS unmatched_rows",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls, and blank and padded strings for each column in a single scan."""

    def build_profile(name: str, data_type: str) -> Column:
        trimmed = trim(name)
        is_blank = trimmed == ""
        is_padded = (trimmed != "") & (trimmed != col(name))
        is_string = data_type == "string"
        null_long = lit(None).cast("long")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            (count_if(is_blank) if is_string else null_long).alias("blank_count"),
            (count_if(is_padded) if is_string else null_long).alias("padded_count"),
        )

    profiles = array(*(build_profile(*column) for column in df.dtypes))
    return df.agg(profiles.alias("_profiles")).select(inline("_profiles"))


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Select the schema's columns by name and cast them to their declared types.

    Defaults apply only to columns missing from ``df``, never to nulls in existing columns. A
    missing column without a default raises ``ValueError``.
    """
    defaults, existing_columns = defaults or {}, set(df.columns)
    missing_columns = [name for name in schema.names if name not in existing_columns]
    if missing_defaults := [name for name in missing_columns if name not in defaults]:
        raise ValueError(f"no value and no default for {', '.join(missing_defaults)}")
    if missing_columns:
        df = df.withColumns({name: lit(defaults.get(name)) for name in missing_columns})
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def split_conforming(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Any] | None = None,
    not_null: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into conformed rows and rejected source rows with a ``reason``.

    A row is rejected for a null in a required column or a value that cannot be cast to its type.
    """
    present_fields = [field for field in schema if field.name in df.columns]
    violations = {
        f"{f.name} is required": isnull(f.name)
        for f in present_fields
        if f.name in not_null
    }
    for field in present_fields:
        target_type = field.dataType.simpleString()
        if target_type not in ("string", df.schema[field.name].dataType.simpleString()):
            cast_failed = (
                isnotnull(field.name) & col(field.name).try_cast(target_type).isNull()
            )
            violations[f"{field.name} is not a valid {target_type}"] = cast_failed
    is_rejected = _any(violations.values())
    reason = concat_ws(
        "; ", *(when(condition, message) for message, condition in violations.items())
    )
    return (
        conform_to_schema(df.filter(~is_rejected), schema, defaults),
        df.filter(is_rejected).withColumn("reason", reason),
    )


def enforce_constraints(
    df: DataFrame,
    name: str,
    key: Sequence[str] = (),
    required: Sequence[str] = (),
    domains: Domains | None = None,
    key_scope: Sequence[str] = (),
) -> None:
    """Raise ``ConstraintViolation`` unless every row meets the constraints.

    ``key`` must be non-null and unique within each ``key_scope`` group. Valid data takes a single
    pass that shuffles only a hash of the key. Rows with a flagged hash are then checked by their
    actual values, so a hash collision never fails a load.
    """
    required = list(dict.fromkeys([*key, *required]))
    rules = _build_rules(domains or {}, required)
    if not rules:
        return
    if key:
        unique_key = list(dict.fromkeys([*key, *key_scope]))
        hashed_df = df.withColumn("_hash", xxhash64(*unique_key))
        flagged_hashes = (
            hashed_df.groupBy("_hash")
            .agg(
                (count("*") + count_if(_any(rule.broken for rule in rules))).alias(
                    "_marks"
                )
            )
            .filter("_marks > 1")
        )
        if flagged_hashes.isEmpty():
            return
        df = hashed_df.join(flagged_hashes, "_hash", "left_semi")
        _raise_on_violations(
            find_key_violations(df, unique_key).filter("row_count > 1"),
            f"{name} repeats its key",
        )
    _raise_on_violations(
        find_domain_violations(df, domains, required), f"{name} has invalid values"
    )


def enforce_foreign_keys(
    df: DataFrame, name: str, targets: Mapping[str, DataFrame]
) -> None:
    """Raise ``ConstraintViolation`` if a foreign key value is missing from its target table.

    ``targets`` maps each foreign key column to a DataFrame with a column of the same name.
    """
    orphan_dfs = [
        find_orphan_keys(df, column, target_df, column).select(
            lit(column).alias("column"), col(column).cast("string").alias("value")
        )
        for column, target_df in targets.items()
    ]
    _raise_on_violations(union_all(orphan_dfs), f"{name} points to missing rows")


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def _build_rules(domains: Domains, not_null: Sequence[str]) -> list[_Rule]:
    return [
        *(
            _Rule(name, "domain", ~col(name).isin(*values))
            for name, values in domains.items()
        ),
        *(_Rule(name, "required", isnull(name)) for name in not_null),
    ]


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
