import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.catalog import read_expected_sql
from tallyhouse.llm import jobs, near_copies
from tallyhouse.llm.hamming import HammingIndex
from tallyhouse.llm.near_copies import SimilarityConfig, near_copy_groups
from tallyhouse.llm.steps import materialize
from tallyhouse.llm.words import lists_to_matrix
from tests.llm.corpora import (
    assert_equals_sql,
    replace_words,
    make_documents,
    prose,
    text_of,
    with_edge_case_rows,
)
from tests.support import rows


def get_validated_components(docs):
    groups = materialize(near_copy_groups(docs))
    assert_equals_sql(groups, read_expected_sql(jobs.near_copies), documents=docs)
    return dict(rows(groups, "doc_id", "component_id"))


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_index_buckets_yield_exactly_the_pairs_within_max_distance(errors):
    index = HammingIndex(chunks=2, chunk_size=3, chunk_errors=errors)
    signatures = np.array(list(product([-7, 300], repeat=6)), np.int16)
    keys, actual_pairs = index.keys(signatures), set()
    for key in np.unique(keys):
        members = np.flatnonzero((keys == key).any(axis=1))
        close_pairs = np.argwhere(index.close(signatures[members], signatures[members]))
        actual_pairs.update(map(tuple, members[close_pairs]))
    distances = (signatures[:, None] != signatures[None, :]).sum(axis=2)
    assert actual_pairs == set(map(tuple, np.argwhere(distances <= index.max_distance)))


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    boundary_words = prose(1, 104)
    chain_words = prose(2, 400)
    long_doc_words = prose(3, 30_000)
    texts = [
        text_of(boundary_words),
        text_of(boundary_words[:79]),
        text_of(boundary_words[26:]),
        *(text_of(chain_words[start : start + 200]) for start in (0, 20, 40, 60)),
        text_of(long_doc_words),
        text_of(replace_words(long_doc_words, range(0, 30_000, 100))),
        text_of(long_doc_words[:15_000], prose(4, 15_000)),
        "Émile ZOLA",
        "Émile\nzola",
        "émile zola",
        text_of(["la"] * 9),
        text_of(["la"] * 30),
    ]
    components = get_validated_components(
        with_edge_case_rows(make_documents(spark, texts))
    )
    assert [components[i] for i in range(15)] == [
        0,
        0,
        2,
        3,
        3,
        3,
        3,
        7,
        7,
        9,
        10,
        10,
        12,
        13,
        13,
    ]
    assert [components[i] for i in (-1, -2, -3, -4, -5)] == [-1, -2, -3, -5, -5]


@pytest.mark.parametrize("firsts_link", [True, False])
def test_finds_all_matches_in_large_buckets(spark, monkeypatch, firsts_link):
    monkeypatch.setattr(near_copies, "TILE_SIDE", 16)
    rng = random.Random(0)
    base = prose(1, 120)
    passage = prose(2, 60)
    if firsts_link:
        edits = [rng.sample(range(120), rng.randrange(6)) for _ in range(60)]
        texts = [
            text_of(replace_words(base, positions, f"m{i}-"))
            for i, positions in enumerate(edits)
        ]
        texts += [
            text_of(passage, prose(10 + i, rng.randrange(4, 40))) for i in range(60)
        ]
    else:
        # In every bucket of the last two texts, the leader is a longer text that matches neither.
        texts = [text_of(passage, prose(10 + i, 24)) for i in range(60)]
        texts += [text_of(passage), text_of(passage[:-1])]
    assert len(
        set(get_validated_components(make_documents(spark, texts)).values())
    ) < len(texts)


def test_distance_distribution_at_threshold_matches_miss_rate_model():
    texts = [
        text_of(prose(seed, 104)[:length])
        for seed in range(2000)
        for length in (104, 79)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    signatures = lists_to_matrix(
        near_copies._compute_sketches(batch, SimilarityConfig())[-1]
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(160 * 0.25, rel=0.01)
    assert distances.var() == pytest.approx(160 * 0.25 * 0.75, rel=0.1)


def test_rejects_index_with_high_miss_rate():
    assert SimilarityConfig().miss_rate() < 3e-5
    with pytest.raises(ValueError, match="too strict"):
        SimilarityConfig(percent=50)


def test_empty_input_returns_no_rows(spark):
    assert near_copy_groups(make_documents(spark, [])).isEmpty()


@pytest.fixture
def tiled_pairs(monkeypatch):
    """Record how many cross-cluster pairs each ``_close_in_tiles`` call has to compare."""
    pair_counts = []
    original_close_in_tiles = near_copies._close_in_tiles

    def close_in_tiles_spy(members, similarity):
        buckets = set(rows(members, "key", "size", "outsiders"))
        pair_counts.append(
            sum(size * n_outside_cluster for _, size, n_outside_cluster in buckets)
        )
        return original_close_in_tiles(members, similarity)

    monkeypatch.setattr(near_copies, "_close_in_tiles", close_in_tiles_spy)
    monkeypatch.setattr(near_copies, "TILE_SIDE", 16)
    return pair_counts


def make_texts_with_shared_prefix(suffix_lengths):
    """Build texts with a shared 100-word prefix and unique suffixes of the given word counts."""
    return [
        text_of(prose(0, 100), prose(seed, n))
        for seed, n in enumerate(suffix_lengths, start=1)
    ]


def test_cluster_with_unrelated_bucket_leaders_avoids_pairwise_comparison(
    spark, tiled_pairs
):
    docs = make_documents(
        spark,
        make_texts_with_shared_prefix([40] * 100 + [2 + i % 32 for i in range(200)]),
    )
    get_validated_components(docs)
    assert sum(tiled_pairs) < 300


def test_texts_just_below_threshold_avoid_pairwise_comparison(spark, tiled_pairs):
    texts = make_texts_with_shared_prefix([24] * 300)
    docs = make_documents(spark, [*texts, f"{texts[-1]} more"])
    get_validated_components(docs)
    assert sum(tiled_pairs) < 30 * len(texts)


def test_tiling_finds_match_involving_neither_bucket_leader_nor_centre(
    spark, tiled_pairs
):
    texts = make_texts_with_shared_prefix([40] * 100)
    texts += [
        *(f"{text} more" for text in texts),
        text_of(prose(0, 100)),
        text_of(prose(0, 99)),
    ]
    components = get_validated_components(make_documents(spark, texts))
    assert [components[i] for i in (0, 100, 200, 201)] == [0, 0, 200, 200]
    assert tiled_pairs
