import pytest

from tallyhouse.llm import corpus
from tallyhouse.llm.corpus import deduplicate_documents
from tests.llm.corpora import make_documents, with_edge_case_rows
from tests.support import physical_plan, rows


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_duplicate_id_keeps_max_text_with_or_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = with_edge_case_rows(make_documents(spark, ["a", "b"]))
    expected = docs.filter(f"doc_id < {2**62} OR text = 'twice'").distinct()
    assert rows(deduplicate_documents(docs)) == rows(expected)


def test_shuffles_only_rows_with_duplicate_ids(spark):
    plan = physical_plan(
        deduplicate_documents(with_edge_case_rows(make_documents(spark, ["a", "b"])))
    )
    assert plan.count("hashpartitioning") == 1
    assert plan.index("LeftAnti") < plan.index("hashpartitioning")
    assert "WindowGroupLimit" in plan
