import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import read_expected_sql
from tallyhouse.llm import copies, jobs, steps
from tallyhouse.llm.copies import group_exact_duplicates
from tests.llm.corpora import assert_equals_sql, make_documents, with_edge_case_rows


def assert_groups_exact_duplicates(docs, **options):
    assert_equals_sql(
        group_exact_duplicates(docs, **options),
        read_expected_sql(jobs.exact_copies),
        documents=docs,
    )


def test_texts_differing_by_one_byte_or_in_length_are_not_duplicates(spark):
    block = "é" * 1024
    texts = [
        block,
        block,
        block * 2,
        block * 3,
        block * 3,
        block * 4,
        block + " ",
        block * 3 + "e",
    ]
    assert_groups_exact_duplicates(
        with_edge_case_rows(make_documents(spark, [*texts, "x" * 69_999 + "y"]))
    )


@pytest.mark.parametrize("hot_from", [10, 10_000])
def test_grouping_is_exact_despite_hash_collisions(spark, monkeypatch, hot_from):
    monkeypatch.setattr(steps, "MIN_ROWS_PER_SALT", hot_from)
    monkeypatch.setattr(copies, "_bucket", lambda: (F.hash("value") % 3).cast("bigint"))
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé", k=rng.randrange(7))) for _ in range(300)]
    assert_groups_exact_duplicates(
        make_documents(spark, texts + ["aaéé"] * 150), block_bytes=3
    )


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(make_documents(spark, [])).isEmpty()
