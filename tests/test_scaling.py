"""Partition counts scale with data volume, and shuffle optimizations do not change results."""

import re

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import sieve
from tallyhouse.plans.warehouse.consistency import Check, run_checks
from tallyhouse.sources.tables import TableSpec
from tallyhouse.streaming import live
from tests.support import make_df, physical_plan, rows


@pytest.fixture(params=[1, sieve.FILTER_WORDS], ids=["crowded", "roomy"])
def any_filter(request, monkeypatch):
    monkeypatch.setattr(sieve, "FILTER_WORDS", request.param)


def test_deduplication_uses_one_shuffle_sized_to_batch(
    spark, warehouse, monkeypatch, any_filter
):
    monkeypatch.setattr(live, "ROWS_PER_TASK", 4)
    table = live.AppendOnlyTable(
        warehouse, TableSpec("seen", "n bigint, part bigint", partition="part")
    )
    duplicated_df = spark.range(80).selectExpr("nullif(id div 2, 0) AS n")
    duplicated_df = duplicated_df.withColumn("part", col("n") % 3)
    table.add(table.unseen(duplicated_df.filter("n IS NULL OR n < 10"), 0), 0)
    new_df = table.unseen(duplicated_df, 1)
    (num_partitions,) = re.findall(
        r"Exchange rangepartitioning\(.*, (\d+)\)", physical_plan(new_df)
    )
    assert int(num_partitions) >= 20
    assert "hashpartitioning(n#" not in physical_plan(new_df)
    assert table.read().count() == 10
    assert rows(new_df) == [(n, n % 3) for n in range(10, 40)]


def test_forward_and_reverse_checks_reuse_exchange(spark):
    left_df = make_df(spark, "day int", [(1,), (1,), (2,), (2,), (9,), (None,)])
    right_df = make_df(spark, "other int", [(2,), (3,), (3,), (3,), (None,)])
    checks = {
        "forward": Check(left_df, right_df, col("day") < 9),
        "reverse": Check(left_df, right_df, reverse=True),
    }
    report = run_checks(checks)
    assert rows(report) == [("forward", 4, 2), ("reverse", 5, 3)]
    assert (
        physical_plan(report).partition("Initial Plan")[0].count("ReusedExchange") == 1
    )
