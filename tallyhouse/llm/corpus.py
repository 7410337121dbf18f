"""Helpers for reading, deduplicating and filtering a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, desc, row_number, struct, to_json

from tallyhouse.llm.steps import (
    MAX_BROADCAST_ROWS,
    materialize_with_metrics,
    materialize_lookup,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    Duplicates are found by scanning only the id column. If the duplicate ids are few enough to
    broadcast, only their rows are shuffled, so one duplicate does not shuffle the whole corpus.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids, metrics = materialize_with_metrics(
        docs.groupBy("doc_id").count().filter("count > 1")
    )
    if not metrics["rows"]:
        return docs
    if metrics["rows"] > MAX_BROADCAST_ROWS:
        return _keep_max_row_per_id(docs)
    broadcast_ids = broadcast(duplicate_ids)
    join_condition = docs["doc_id"] == broadcast_ids["doc_id"]
    unique_docs, duplicate_docs = (
        docs.join(broadcast_ids, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.union(_keep_max_row_per_id(duplicate_docs))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the deduplicated documents; null text becomes empty."""
    return deduplicate_documents(docs).selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and drop the ids in ``excluded_docs``, preserving all columns."""
    excluded_ids = materialize_lookup(excluded_docs.select("doc_id"))
    docs = deduplicate_documents(docs)
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def _keep_max_row_per_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each ``doc_id``.

    Spark keeps only each task's top row per id before the shuffle, so no id can cause skew.
    """
    window = Window.partitionBy("row.doc_id").orderBy(desc("row.text"), to_json("row"))
    row_structs = docs.select(struct("*").alias("row"))
    return (
        row_structs.withColumn("n", row_number().over(window))
        .filter("n = 1")
        .select("row.*")
    )
