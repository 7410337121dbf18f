import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.jobs import shard_by_bytes
from tallyhouse.llm.sharding import assign_shards
from tests.llm.corpora import make_documents, prose, text_of, with_edge_case_rows
from tests.support import make_df, rows


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_label_propagation_reduces_edge_cut_within_shard_capacity(spark):
    ids = random.Random(0).sample(range(240), 240)
    edges = [
        pair
        for start in range(0, 240, 8)
        for pair in combinations(ids[start : start + 8], 2)
    ]
    dirty_edges = [(1, 1), (2, None), (3, 999), edges[0]]
    assignments = assign_shards(
        spark.range(240).toDF("doc_id"),
        make_df(spark, "a bigint, b bigint", edges + dirty_edges),
        lit(1),
        shards=4,
        slack=0.1,
        max_passes=5,
    )
    assignments = rows(assignments)
    shard_by_doc = {doc_id: shard for doc_id, shard, _ in assignments}
    assert sorted(shard_by_doc) == list(range(240))
    assert max(Counter(shard_by_doc.values()).values()) <= 66
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.2 * len(edges)
    assert_contiguous_slots(row[1:] for row in assignments)


def test_duplicates_are_colocated_unless_group_exceeds_shard_capacity(spark):
    texts = [text_of(prose(i, 5 + i % 20)) for i in range(600)]
    docs = make_documents(spark, texts + texts[1:40] * 2 + [texts[59]] * 300)
    assignments = rows(shard_by_bytes(docs), "doc_id", "text", "shard", "slot")
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for _, text, shard, _ in assignments:
        shard_sizes[shard] += len(text.encode()) + 1
        shards_by_text[text].add(shard)
    mean_size = shard_sizes.total() / 16
    max_doc_size = max(len(text.encode()) + 1 for text in texts)
    assert sorted(shard_sizes) == list(range(16))
    assert all(
        abs(size - mean_size) <= 0.01 * mean_size + max_doc_size
        for size in shard_sizes.values()
    )
    assert sum(len(shards_by_text[text]) > 1 for text in texts[1:40]) <= 1
    assert_contiguous_slots(row[2:] for row in assignments)
    assert (
        rows(shard_by_bytes(docs.repartition(5)), "doc_id", "text", "shard", "slot")
        == assignments
    )


def test_edge_case_rows_get_slots_and_preserve_columns(spark):
    docs = with_edge_case_rows(make_documents(spark, ["a", "b"]))
    sharded_df = shard_by_bytes(docs)
    assert rows(sharded_df.drop("shard", "slot")) == rows(docs.drop("shard", "slot"))
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))


@pytest.mark.parametrize("crowded_id", [None, 5])
def test_skewed_id_is_spread_across_shards(spark, crowded_id):
    values = [(i, i) for i in range(400)] + [
        (crowded_id, min(i, 50)) for i in range(200)
    ]
    docs = make_df(spark, "doc_id bigint, content int", values)
    edges = make_df(spark, "a bigint, b bigint", [(5, 6)])
    sharded_df = assign_shards(docs, edges, lit(1), shards=6, slack=0.05)
    assert rows(sharded_df, "doc_id", "content") == rows(docs)
    assignments = rows(sharded_df, "shard", "slot")
    assert Counter(shard for shard, _ in assignments) == dict.fromkeys(range(6), 100)
    assert_contiguous_slots(assignments)


def test_empty_input_returns_no_rows(spark):
    assert shard_by_bytes(make_documents(spark, [])).isEmpty()
