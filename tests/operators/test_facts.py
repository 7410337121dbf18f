import pytest
from pyspark.sql.functions import asc_nulls_last, col, expr

from tallyhouse.operators import sieve
from tallyhouse.operators.facts import (
    build_fact,
    dedupe,
    dedupe_with_counts,
    compute_flag_rate,
    keep_max_row_per_key,
    upsert,
)
from tallyhouse.operators.quality import ConstraintViolation
from tests.support import make_df, rows

SCHEMA = "id int, first string, second int"
VERSIONS = [(1, None, 9), (1, "a", 5), (1, "b", None), (1, "b", None), (None, "c", 1)]


def test_dedupe_keeps_one_whole_row(spark):
    versions = make_df(spark, SCHEMA, VERSIONS)
    assert rows(dedupe(versions, "id", [asc_nulls_last("second")]))[1] == (1, "a", 5)
    assert rows(keep_max_row_per_key(versions, "id", first=["second"]))[1] == (
        1,
        None,
        9,
    )
    assert rows(dedupe_with_counts(versions, "id"))[1] == (1, "b", None, 4, 3)


@pytest.mark.parametrize(("step", "partitions"), [(1, 1), (-1, 1), (1, 4)])
def test_max_row_is_independent_of_input_order_and_partitioning(
    spark, step, partitions
):
    versions = make_df(spark, SCHEMA, VERSIONS[::step]).repartition(partitions)
    assert rows(keep_max_row_per_key(versions, "id")) == [
        (None, "c", 1),
        (1, "b", None),
    ]


def test_facts_without_a_header_are_dropped(spark):
    details = make_df(spark, SCHEMA, [(1, "a", 5), (1, "a", 6), (2, "a", 7)])
    headers = make_df(spark, "id int, factor int", [(1, 10)])
    columns = {"dim_id": col("id"), "m_total": expr("second * factor")}
    assert rows(build_fact(details, headers, "id", ["id", "first"], columns)) == [
        (1, 60)
    ]


def test_flag_rate_counts_nulls_in_denominator_and_sorts_descending(spark):
    values = [("a", True), ("a", False), ("a", None), ("a", True), ("b", True)]
    rates = compute_flag_rate(
        make_df(spark, "name string, flag boolean", values), "name", "flag"
    )
    assert rates.collect() == [("b", 1, 1, 1.0), ("a", 4, 2, 0.5)]


@pytest.mark.parametrize(("update_cols", "updated"), [(None, "new"), (["second"], "b")])
def test_upsert_overwrites_update_columns_even_with_null(spark, update_cols, updated):
    target = make_df(spark, SCHEMA, [(1, "a", 1), (2, "b", 2)])
    updates = make_df(spark, SCHEMA, [(2, "new", None), (3, None, None)])
    assert rows(upsert(target, updates, "id", update_cols)) == [
        (1, "a", 1, "kept"),
        (2, updated, None, "updated"),
        (3, None, None, "inserted"),
    ]


def test_upsert_rejects_updates_with_duplicate_keys(spark):
    duplicate_updates = make_df(spark, SCHEMA, [(1, "a", 1), (1, "b", 2)])
    with pytest.raises(ConstraintViolation, match="repeats its key"):
        upsert(make_df(spark, SCHEMA, []), duplicate_updates, "id")


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_duplicate_prefilter_preserves_results_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    extra_rows = [
        (key, "x", version)
        for key in range(2, 200)
        for version in range(1 + (key % 5 == 0))
    ]
    versions = make_df(spark, SCHEMA, [*VERSIONS, (None, "d", 0), *extra_rows])
    assert rows(keep_max_row_per_key(versions, "id", sifted=True)) == rows(
        keep_max_row_per_key(versions, "id")
    )


def test_splits_duplicate_candidates_from_unique_rows(spark):
    candidates_df, unique_df = sieve.split_duplicate_candidates(
        spark.range(1_002).selectExpr("id % 1000 AS id"), "id"
    )
    assert rows(candidates_df) == [(0,), (0,), (1,), (1,)]
    assert unique_df.count() == 998
