"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into blocks, which are sorted to give equal blocks the same integer id (``name``).
Adjacent ids are then paired and assigned new ids in the same way until each document has one id.
Two texts share a final id only if they are byte-identical: hashes only partition the sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    expr,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
)

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.steps import compute_rows_per_task, materialize_with_metrics
from tallyhouse.operators import skew


def group_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept.

    Returns one row per document with ``doc_id``, its group's ``keep_id`` and ``group_size``, and a
    ``kept`` flag. ``block_bytes`` trades row size against the number of passes, and does not
    affect the result.

    Null and empty texts form one group. Rows are deduplicated by id, keeping the greatest text.
    Rows with a null id and all other columns are ignored.
    """
    texts = select_texts(docs)
    rows_per_task = compute_rows_per_task(texts)
    content_ids = _compute_content_ids(texts, block_bytes, rows_per_task)
    key_columns = ["level", "name"]
    groups = content_ids.groupBy(*key_columns).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return skew.join_salted(
        content_ids, groups, key_columns, rows_per_salt=rows_per_task
    ).selectExpr("doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept")


def _compute_content_ids(
    texts: DataFrame, block_bytes: int, rows_per_task: int
) -> DataFrame:
    """Return each document's final id (``name``) and the pairing ``level`` that produced it."""
    level_results = []
    blocks = _blocks(texts, block_bytes)
    skewed_buckets = skew.find_skewed_keys(blocks, "bucket", rows_per_task)
    while True:
        pairs, metrics = materialize_with_metrics(
            _pair_adjacent_ids(_assign_value_ids(blocks, skewed_buckets)),
            open=count_if("more"),
        )
        content_id = col("value.left").alias("name")
        level = lit(len(level_results)).alias("level")
        level_results.append(
            pairs.filter("NOT more").select("doc_id", level, content_id)
        )
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, level_results)
        blocks = pairs.filter("more").withColumn("bucket", _bucket())
        # A pair is never more frequent than its elements, so skew cannot reappear in later passes.
        skewed_buckets = (
            None
            if skewed_buckets is None
            else skew.find_skewed_keys(blocks, "bucket", rows_per_task)
        )


def _blocks(texts: DataFrame, size: int) -> DataFrame:
    """Split each text into ``width`` blocks of (``position``, ``value``); empty text has one."""
    num_blocks = greatest(ceil(octet_length("bytes") / size), lit(1)).cast("int")
    blocks = transform(
        sequence(lit(0), col("width") - 1),
        lambda i: substring("bytes", i * size + 1, size),
    )
    return (
        texts.select("doc_id", col("text").cast("binary").alias("bytes"))
        .withColumn("width", num_blocks)
        .select("doc_id", "width", posexplode(blocks).alias("position", "value"))
        .withColumn("bucket", _bucket())
    )


def _bucket() -> Column:
    return F.hash("value").cast("bigint")


def _assign_value_ids(blocks: DataFrame, skewed_buckets: DataFrame | None) -> DataFrame:
    """Assign each value an id from its 32-bit hash bucket and its dense rank within that bucket.

    Values in ``skewed_buckets`` are deduplicated before sorting, and their ids are attached to
    the original rows with a salted join.
    """
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = shiftleft("bucket", 32) + rank
    columns = ["doc_id", "width", "position", "name"]
    if skewed_buckets is None:
        return blocks.withColumn("name", value_id).select(columns)
    unskewed_blocks = blocks.join(skewed_buckets, "bucket", "left_anti").withColumn(
        "name", value_id
    )
    skewed_blocks = blocks.join(skewed_buckets, "bucket")
    id_lookup = (
        skewed_blocks.select("bucket", "value", "_salts")
        .distinct()
        .withColumn("name", value_id)
    )
    skewed_blocks = skewed_blocks.withColumn(
        "salt", skew.hash_salt("doc_id", "position")
    ).join(
        id_lookup.select("value", "name", skew.explode_salts().alias("salt")),
        ["value", "salt"],
    )
    return unskewed_blocks.select(columns).unionByName(skewed_blocks.select(columns))


def _pair_adjacent_ids(named: DataFrame) -> DataFrame:
    """Pair adjacent ids, halving each document's block count.

    ``more`` flags documents that need another pass because they had more than one id.
    """
    pair = struct(
        expr("max(IF(position % 2 = 0, name, NULL))").alias("left"),
        expr("max(IF(position % 2 = 1, name, NULL))").alias("right"),
    )
    return (
        named.groupBy("doc_id", "width", expr("position DIV 2").alias("pair"))
        .agg(pair.alias("value"))
        .selectExpr(
            "doc_id",
            "(width + 1) DIV 2 AS width",
            "pair AS position",
            "value",
            "width > 1 AS more",
        )
    )
