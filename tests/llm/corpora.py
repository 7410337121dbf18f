"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row n count size key node shard slot slice before value name bucket start rate
    seed component digest signature kept content metadata _salts copies segment""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "a\x00b \U0001f600 c\x0bd",
    "x" * 70_000,
]


def prose(seed: int, length: int) -> list[str]:
    """Generate a deterministic sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéilmnorstu", k=rng.randint(2, 7)))
        for _ in range(length)
    ]


def text_of(*parts: Sequence[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    words: Sequence[str], positions: Iterable[int], prefix: str = "other"
) -> list[str]:
    positions = set(positions)
    return [
        f"{prefix}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential ids starting at 0."""
    values = [
        (i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, values)


def with_edge_case_rows(docs: DataFrame) -> DataFrame:
    """Add edge-case texts, null and duplicate ids, null metadata and conflicting column names."""
    values = [
        (-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    values += [
        (2**62, text, "en", "s0", 1) for text in ("twice", "twice", "earlier", None)
    ]
    values += [(None, "no id", "en", "s0", 5)]
    return with_conflicting_columns(
        docs.union(make_df(docs.sparkSession, DOCUMENT_SCHEMA, values))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def assert_equals_sql(
    result: DataFrame, sql: str, **tables: DataFrame | pa.Table
) -> None:
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(
                name, table if isinstance(table, pa.Table) else table.toArrow()
            )
        expected = conn.sql(sql).select(*result.columns).fetchall()
    assert sorted(rows(result), key=repr) == sorted(expected, key=repr)
