"""Run the jobs on the sample tables and check them against reference SQL or their invariants."""

import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import read_expected_sql
from tallyhouse.llm import jobs
from tests.llm.corpora import assert_equals_sql, make_documents, split_words
from tests.support import physical_plan, rows, sample_dir


@pytest.fixture(scope="module")
def folder():
    return sample_dir("sf0.01")


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passages,
        jobs.chat_transcripts,
        jobs.exact_copies,
        jobs.near_copies,
    ],
)
def test_job_matches_expected_sql(spark, folder, job):
    tables = {name: table(folder, name) for name in ("documents", "conversations")}
    assert_equals_sql(job(spark, folder), read_expected_sql(job), **tables)


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, folder):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for text in table(folder, "benchmark")["text"].to_pylist()]
    docs = [
        (doc["doc_id"], normalize(doc["text"]))
        for doc in table(folder, "documents").to_pylist()
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    )
    assert (
        rows(jobs.benchmark_overlap(spark, folder), "doc_id", "contaminated")
        == expected
    )


def test_extracts_article_blocks_from_each_page(spark, folder):
    expected = []
    for page in table(folder, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL).group(1)
        blocks = [
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(jobs.page_text(spark, folder)) == sorted(expected)


def test_source_mix_approximates_targets_without_python_udfs(spark, folder):
    result = jobs.source_mix(spark, folder)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
    mix = result.toArrow().to_pandas().sort_values("doc_id")
    texts = table(folder, "documents").sort_by("doc_id")["text"].to_pylist()
    assert list(mix["size"]) == [len(split_words(text)) for text in texts]
    assert (mix.taken <= 2 * mix["size"]).all()
    sources = mix.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    assert (sources.target <= 2 * sources["size"]).all()
    assert ((sources.taken / sources.target - 1).abs() < 0.05).all()


def test_source_mix_preserves_duplicate_rows(spark, tmp_path):
    docs = make_documents(spark, ["one two three"] * 30)
    docs.union(docs).write.parquet(str(tmp_path / "documents.parquet"))
    mix = rows(jobs.source_mix(spark, str(tmp_path)), "doc_id", "size", "taken")
    assert [doc_id for doc_id, _, _ in mix] == sorted([*range(30)] * 2)
    assert all(sampled_size <= 2 * size for _, size, sampled_size in mix)


def test_shards_balance_bytes_and_colocate_duplicates_without_python_udfs(
    spark, folder
):
    result = jobs.document_shards(spark, folder)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
    assignments = result.toArrow().to_pandas().sort_values("doc_id")
    texts = table(folder, "documents").sort_by("doc_id")["text"].to_pylist()
    assert list(assignments.text_crc32) == [zlib.crc32(text.encode()) for text in texts]
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16))
    assert (sizes - sizes.mean()).abs().max() <= 0.01 * sizes.mean()
    assert (assignments.groupby("text_crc32").shard.nunique() == 1).all()
