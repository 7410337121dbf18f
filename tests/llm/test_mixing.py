from collections import Counter

import pytest

from tallyhouse.llm import jobs, mixing
from tests.llm.corpora import make_documents, with_edge_case_rows
from tests.support import make_df, rows


def test_weights_cycle_in_code_point_order_and_excess_over_cap_is_redistributed(spark):
    sizes = {"B": 10, "a": 1000, "z": 250, "é": 0, "\U0001f600": 600, None: 140}
    sources = make_df(spark, "source string, source_size bigint", sizes.items())
    rates = mixing.compute_repetition_rates(
        mixing.with_cycling_weights(sources, (3, 1, 2)), 1.5, 2
    )
    assert rows(rates, "source", "weight", "target", "rate") == [
        (None, 2, 280, 2),
        ("B", 3, 20, 2),
        ("a", 1, 1100, 1.1),
        ("z", 2, 500, 2),
        ("é", 3, 0, 0),
        ("\U0001f600", 1, 1100, pytest.approx(11 / 6)),
    ]


def test_targets_are_capped_when_mix_exceeds_source_capacity(spark):
    sources = make_df(
        spark, "source string, source_size bigint, weight double", [("a", 5, 1.0)]
    )
    assert rows(mixing.compute_repetition_rates(sources, 9, 2), "target") == [(10,)]


def test_fractional_rate_rounding_is_unbiased_and_independent_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', NULL) AS source"
    )
    values = [("a", 0.3, 0.0), (None, 2.6, 0.75)]
    rates = make_df(spark, "source string, rate double, phase double", values)
    mixed = rows(mixing.mix_sources(docs, rates), "doc_id")
    copy_counts = Counter(doc_id for (doc_id,) in mixed)
    for first_id, allowed_counts, rate in ((0, {0, 1}, 0.3), (1, {2, 3}, 2.6)):
        counts = [copy_counts[doc_id] for doc_id in range(first_id, 20_000, 2)]
        assert set(counts) == allowed_counts
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.02)
    assert rows(mixing.mix_sources(docs.repartition(3), rates), "doc_id") == mixed


def test_mixing_preserves_columns_of_edge_case_rows(spark):
    docs = with_edge_case_rows(make_documents(spark, ["a b c " * 500] * 30))
    mixed = mixing.mix_sources(
        docs, jobs.compute_mix_rates(mixing.compute_word_counts(docs))
    )
    assert mixed.columns == docs.columns
    null_source_rows = rows(docs.filter("source IS NULL"))
    assert rows(mixed.filter("source IS NULL")) == sorted(
        null_source_rows * 2, key=lambda row: row[0]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    docs = make_documents(spark, texts)
    assert mixing.mix_sources(
        docs, jobs.compute_mix_rates(mixing.compute_word_counts(docs))
    ).isEmpty()
