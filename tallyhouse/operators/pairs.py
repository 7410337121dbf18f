"""Co-occurrence pair generation for jobs that produce pairwise results.

Jobs that only need to propagate values between group members use ``memberships`` instead,
which avoids generating pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    struct,
)
from pyspark.sql.types import IntegralType

from tallyhouse.functions.names import ColumnNames, as_list, get_columns_except
from tallyhouse.operators.skew import (
    explode_salts,
    find_skewed_keys,
    hash_salt,
    get_shuffle_partitions,
    with_salt_count,
)

BLOCK_SIZE = 500


def build_cooccurrence_pairs(
    members: DataFrame,
    context: ColumnNames,
    member: str,
    block_size: int | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Return each member pair once per context, as structs ``a`` (the smaller member) and ``b``.

    ``members`` must be materialized and have one row per context and member. A context with more
    than ``block_size`` members is split into blocks, and each pair of blocks gets its own join key,
    so the work is distributed across the cluster and no task holds the whole context.

    With ``in_ranges``, integer context ids are range-partitioned with roughly equal member counts.
    When ids increase over time, adjacent contexts share members, so most of a pair's co-occurrences
    can be partially aggregated before the shuffle. The resulting pairs are the same either way.
    """
    context = as_list(context)
    join_keys, value_cols = [*context, "_low", "_high"], get_columns_except(
        members, context
    )
    skewed_keys = find_skewed_keys(members, context, block_size or BLOCK_SIZE)
    salted_df = (
        with_salt_count(members, skewed_keys, context)
        .withColumn("_block", hash_salt(member))
        .withColumn("_other", explode_salts())
        .withColumns(
            {"_low": least("_block", "_other"), "_high": greatest("_block", "_other")}
        )
        .select(*join_keys, "_block", *value_cols)
    )
    # The join fans out, so its partitions must not be coalesced based on input size.
    num_partitions = get_shuffle_partitions(members)
    if in_ranges and isinstance(members.schema[context[0]].dataType, IntegralType):
        partition_key = _assign_quantile_bucket(
            members, context[0], num_partitions
        ) + F.hash("_low", "_high").cast("long")
        assigned_df = salted_df.select(
            pmod(partition_key, lit(num_partitions)).cast("int").alias("_task"), "*"
        )
        join_keys, salted_df = ["_task", *join_keys], assigned_df.repartitionById(
            num_partitions, "_task"
        )
    else:
        salted_df = salted_df.repartition(num_partitions, *join_keys)

    def prefix_columns(prefix: str) -> DataFrame:
        return salted_df.toDF(
            *join_keys, f"_{prefix}_block", *(f"{prefix}_{name}" for name in value_cols)
        )

    def build_struct(prefix: str) -> Column:
        return struct(
            *(col(f"{prefix}_{name}").alias(name) for name in value_cols)
        ).alias(prefix)

    return (
        prefix_columns("a")
        .join(prefix_columns("b").hint("merge"), join_keys)
        .filter("_low = _high OR _a_block != _b_block")
        .filter(col(f"a_{member}") < col(f"b_{member}"))
        .select(*context, build_struct("a"), build_struct("b"))
    )


def mirror_pairs(pairs: DataFrame, *swap_cols: tuple[str, str]) -> DataFrame:
    """Return each row plus a copy with the values of each column pair in ``swap_cols`` swapped."""
    names = [name for col_pair in swap_cols for name in col_pair]
    swapped_names = [name for col_pair in swap_cols for name in reversed(col_pair)]
    swapped_struct = struct(
        *(col(source).alias(name) for source, name in zip(swapped_names, names))
    )
    return pairs.select(
        inline(array(struct(*names), swapped_struct)), *get_columns_except(pairs, names)
    )


def _assign_quantile_bucket(
    materialized_df: DataFrame, column: str, ranges: int
) -> Column:
    """Map ``column`` to one of ``ranges`` approximate quantile buckets. Scans it eagerly."""
    quantiles = [i / ranges for i in range(1, ranges + 1)]
    boundaries = (
        materialized_df.agg(percentile_approx(column, quantiles, 50 * ranges)).first()[
            0
        ]
        or []
    )

    def build_binary_search(low: int, high: int) -> str:
        if low >= high:
            return str(low)
        mid = (low + high) // 2
        lower_sql = build_binary_search(low, mid)
        upper_sql = build_binary_search(mid + 1, high)
        return f"if(`{column}` <= {boundaries[mid]}L, {lower_sql}, {upper_sql})"

    return expr(build_binary_search(0, len(boundaries) - 1))
