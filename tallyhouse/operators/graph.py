"""Property graphs stored as two tables: vertices and directed edges.

Builders return ``properties`` as a typed struct. It is serialized to JSON only for storage, where
rows of different types share a table. Identifiers are strings and unique only within a type.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType, LongType, StructType

from tallyhouse.functions.names import alias_columns
from tallyhouse.operators.facts import keep_max_row_per_key
from tallyhouse.operators.pairs import mirror_pairs, build_cooccurrence_pairs

VERTEX_KEY = ("identifier", "type")
EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)

Properties = Sequence[Column | str]

# Matches a JSON null or an integer that is guaranteed to fit in a bigint.
_BIGINT_PATTERN = "(?:null|0|-?[1-9][0-9]{0,17})"


class Vertex(NamedTuple):
    """The identifier column and type of a vertex."""

    column: str
    type: str

    def key(self, prefix: str = "") -> list[Column]:
        return [
            col(self.column).cast("string").alias(f"{prefix}identifier"),
            lit(self.type).alias(f"{prefix}type"),
        ]


def vertices_from_rows(
    df: DataFrame, vertex: Vertex, properties: Properties
) -> DataFrame:
    """Build one vertex per input row."""
    return df.select(*vertex.key(), struct(*properties).alias("properties"))


def vertices_from_aggregate(
    df: DataFrame, vertex: Vertex, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Build one vertex per id, with properties aggregated over all of its rows."""
    aggregated_df = df.groupBy(vertex.column).agg(*alias_columns(aggregates))
    return vertices_from_rows(aggregated_df, vertex, list(aggregates))


def vertices_from_deduped_rows(
    df: DataFrame, vertex: Vertex, properties: Properties
) -> DataFrame:
    """Build one vertex per id, taking all properties from the maximum row for that id."""
    return vertices_from_rows(
        keep_max_row_per_key(df, vertex.column), vertex, properties
    )


def edges_from_rows(
    df: DataFrame,
    subject: Vertex,
    target: Vertex,
    edge_type: Column | str,
    properties: Properties,
) -> DataFrame:
    """Build one edge per input row, with a literal or computed edge type."""
    return df.select(
        *subject.key("subject_"),
        *target.key("object_"),
        lit(edge_type).alias("edge_type"),
        struct(*properties).alias("properties"),
    )


def compute_cooccurrence_totals(
    df: DataFrame, member: str, context: str, group: str, measure: str
) -> DataFrame:
    """Count co-occurrences per unordered member pair, within a ``group`` and across groups.

    ``df`` must have one row per context and member. Returns ``subject``, ``object``,
    ``same_group``, ``contexts``, and each side's sum of ``measure`` as ``subject_total`` and
    ``object_total``. A null group never matches any group, including another null.
    """
    a, b = col("a"), col("b")
    return (
        build_cooccurrence_pairs(
            df.select(context, member, group, measure), context, member, in_ranges=True
        )
        .groupBy(
            a[member].alias("subject"),
            b[member].alias("object"),
            coalesce(a[group] == b[group], lit(False)).alias("same_group"),
        )
        .agg(
            F.count("*").alias("contexts"),
            F.sum(a[measure]).alias("subject_total"),
            F.sum(b[measure]).alias("object_total"),
        )
    )


def build_cooccurrence_edges(
    df: DataFrame, member: str, context: str, group: str, measure: str
) -> DataFrame:
    """Return ``compute_cooccurrence_totals`` in both directions, mirroring after the shuffle."""
    totals = compute_cooccurrence_totals(df, member, context, group, measure)
    return mirror_pairs(
        totals, ("subject", "object"), ("subject_total", "object_total")
    )


def join_out_edges(
    vertices: DataFrame, edges: DataFrame, object_type: str
) -> DataFrame:
    """Join each vertex with its outgoing edges to vertices of ``object_type``.

    The two ``properties`` columns are renamed to ``vertex`` and ``edge``.
    """
    out_edges = edges.filter(col("object_type") == object_type).withColumnsRenamed(
        {
            "subject_identifier": "identifier",
            "subject_type": "type",
            "properties": "edge",
        }
    )
    return vertices.withColumnRenamed("properties", "vertex").join(
        out_edges, list(VERTEX_KEY)
    )


def encode_properties(df: DataFrame) -> DataFrame:
    """Serialize typed properties to a JSON object, preserving null fields."""
    properties = col("properties")
    schema = df.schema["properties"].dataType
    fields = schema.fields if isinstance(schema, StructType) else []
    if not fields or not all(
        isinstance(field.dataType, IntegralType) for field in fields
    ):
        return df.withColumn(
            "properties", to_json(properties, {"ignoreNullFields": "false"})
        )
    # Integers need no escaping, so string concatenation produces the same JSON much faster.
    entries = [
        concat(
            lit(_format_json_key(name)),
            coalesce(properties[name].cast("string"), lit("null")),
        )
        for name in schema.names
    ]
    json_string = concat(lit("{"), concat_ws(",", *entries), lit("}"))
    return df.withColumn("properties", when(properties.isNotNull(), json_string))


def decode_properties_to_struct(
    df: DataFrame, schema_ddl: str, fast_path_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse JSON properties into a struct matching ``schema_ddl``; missing fields are null.

    ``fast_path_fields`` optionally lists the bigint fields that most objects consist of, in stored
    order. Objects with exactly these fields are decoded by substring, avoiding JSON parser setup.
    """
    parsed = from_json("properties", schema_ddl)
    if not fast_path_fields:
        return df.withColumn("properties", parsed)
    schema = StructType.fromDDL(schema_ddl)
    if not all(
        name.isidentifier() and schema[name].dataType == LongType()
        for name in fast_path_fields
    ):
        raise ValueError("the usual properties must be bigint columns with plain names")
    entries_pattern = ",".join(
        re.escape(_format_json_key(name)) + _BIGINT_PATTERN for name in fast_path_fields
    )
    delimiters = [
        *((",", count) for count in range(1, len(fast_path_fields))),
        ("}", 1),
    ]
    raw_values = [
        substring_index(substring_index("properties", *delimiter), ":", -1)
        for delimiter in delimiters
    ]
    is_fast_path = col("properties").rlike(rf"\A\{{{entries_pattern}\}}\z")
    values = {
        name: nullif(col("_texts")[i], lit("null"))
        for i, name in enumerate(fast_path_fields)
    }
    extracted = struct(
        *(lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema)
    )
    return (
        df.withColumn("_texts", when(is_fast_path, array(*raw_values)))
        .withColumn(
            "properties", when(isnotnull("_texts"), extracted).otherwise(parsed)
        )
        .drop("_texts")
    )


def decode_properties(
    df: DataFrame, schema_ddl: str, fast_path_fields: Sequence[str] = ()
) -> DataFrame:
    """Like ``decode_properties_to_struct``, flattened to columns. Parses each object only once."""
    flattened = inline(array("properties"))
    return (
        decode_properties_to_struct(df, schema_ddl, fast_path_fields)
        .select("*", flattened)
        .drop("properties")
    )


def _format_json_key(name: str) -> str:
    return f"{json.dumps(name, ensure_ascii=False)}:"
