"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm.steps import materialize
from tests.llm.corpora import (
    replace_words,
    make_documents,
    prose,
    text_of,
    with_edge_case_rows,
)
from tests.support import make_df, rows

LABELS = "doc_id bigint, quality int, toxic int"
ITEMS = "item_id bigint, text string"


def write_tables(folder, **tables):
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [prose(i, 60 + i) for i in range(60)]
    benchmark_item = prose(500, 20)
    junk = [[f"{word.upper()}!!" for word in prose(100 + i, 60)] for i in range(15)]
    toxic = [[*prose(200 + i, 60 + 4 * i), "nitwit"] for i in range(15)]
    injected = [
        clean[0],
        replace_words(clean[1], [30]),
        prose(300, 50) + replace_words(benchmark_item, [9]),
    ]
    docs = with_edge_case_rows(
        make_documents(spark, map(text_of, clean + junk + toxic + injected))
    )
    labels = [(i, int(not 60 <= i < 75), int(i >= 75)) for i in range(90) if i % 5]
    folder = write_tables(
        tmp_path,
        labels=make_df(spark, LABELS, [*labels, (0, None, None)]),
        benchmark=make_df(spark, ITEMS, [(1, text_of(benchmark_item)), (None, None)]),
    )

    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == columns
        ids[name] = Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))
    assert set(ids["quality"]) & set(range(-3, 93)) == {*range(60), 90, 91, 92}
    assert set(ids["quality"] - ids["near_copies"]) - {-4} == {90, 91}
    assert set(ids["near_copies"] - ids["decontamination"]) == {92}
    assert set(ids["mixing"]) <= set(ids["decontamination"])
    assert set(ids["mixing"].values()) == {1, 2}
    assert ids["sharding"] == ids["mixing"]
    assert len(set(rows(docs, "shard", "slot"))) == ids["mixing"].total()


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    tables = {
        "labels": make_df(spark, LABELS, []),
        "benchmark": make_df(spark, ITEMS, []),
    }
    folder = write_tables(tmp_path, documents=make_documents(spark, []), **tables)
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_run_cleans_up_intermediate_files(spark, tmp_path, monkeypatch):
    files = []

    def stage(spark, docs, folder):
        materialized_df = materialize(docs)
        files.extend(
            Path(urlparse(df.inputFiles()[0]).path) for df in (docs, materialized_df)
        )
        return materialized_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stage), ("second", stage)]
    )
    folder = write_tables(tmp_path, documents=make_documents(spark, ["a"]))
    assert rows(corpus_pipeline.run(spark, folder), "text") == [("a",)]
    assert [file.exists() for file in files] == [True, False, False, False]


def test_resume_skips_completed_stages_unless_input_changes(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def resume_with_filters(**conditions):
        def make_filter_stage(name):
            def stage(spark, docs, folder):
                started_stages.append(name)
                return docs.filter(conditions[name])

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_filter_stage, conditions))
        )
        return rows(
            corpus_pipeline.resume(spark, str(tmp_path), f"{tmp_path}/work"), "text"
        )

    tables = {
        "labels": make_df(spark, LABELS, []),
        "benchmark": make_df(spark, ITEMS, []),
    }
    write_tables(tmp_path, documents=make_documents(spark, "abc"), **tables)
    with pytest.raises(Exception, match="stopped while writing"):
        resume_with_filters(
            first="text != 'a'",
            second="isnull(assert_true(false, 'stopped while writing'))",
        )
    assert resume_with_filters(first="text != 'a'", second="text != 'b'") == [("c",)]
    assert started_stages == ["first", "second", "second"]

    write_tables(tmp_path, documents=make_documents(spark, "abcd"))
    assert resume_with_filters(first="text != 'a'", second="text != 'b'") == [
        ("c",),
        ("d",),
    ]
