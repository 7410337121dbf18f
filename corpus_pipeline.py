"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input data directory.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir WORK_DIR]
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import jobs
from tallyhouse.llm.contamination import decontaminate
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.mixing import mix_sources, compute_word_counts
from tallyhouse.llm.near_copies import drop_near_duplicates
from tallyhouse.llm.quality import drop_low_quality_documents
from tallyhouse.llm.steps import step_settings, stored_result
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import release_materialized, tracked_steps
from tallyhouse.runtime.session import build_session

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those classified as junk or toxic by models fit on ``labels``."""
    return drop_low_quality_documents(docs, jobs.read_defect_labels(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; repeated rows keep their id."""
    return mix_sources(docs, jobs.compute_mix_rates(compute_word_counts(docs)))


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including repeats, a ``shard`` and a ``slot`` within that shard."""
    return jobs.shard_by_bytes(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet.

    Each intermediate output is deleted once the next is written, to limit storage use.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored_result(stage)(spark, docs, sf_dir)
        release_materialized(previous_docs)
    return docs


def resume(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``work_dir`` and skip completed stages.

    A checkpoint is moved to its final path only once fully written, and is keyed by a fingerprint
    of the input files. Use a new ``work_dir`` after changing the stages themselves.
    """
    data_folder = Folder(spark, data_dir)
    fingerprint = " ".join(
        [
            data_folder.path,
            *(data_folder.fingerprint(f"{name}.parquet") for name in INPUT_TABLES),
        ]
    )
    work_folder = Folder(
        spark, f"{work_dir}/{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
    )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if not work_folder.exists(f"{name}.parquet"):
            staging_name = work_folder.draft_name(name)
            with tracked_steps() as intermediates, step_settings(spark):
                stage(spark, docs, data_dir).write.parquet(
                    f"{work_folder.path}/{staging_name}"
                )
            work_folder.move(staging_name, f"{name}.parquet")
            release_materialized(*intermediates)
        docs = read_table(spark, work_folder.path, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument(
        "output_dir", help="new folder for the shards, one subfolder each"
    )
    parser.add_argument(
        "--work-dir", help="folder that keeps finished stages, for a restart"
    )
    args, spark = parser.parse_args(), build_session()
    if args.work_dir:
        sharded_docs = resume(spark, args.data_dir, args.work_dir)
    else:
        sharded_docs = run(spark, args.data_dir)
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(args.output_dir, partitionBy="shard")


if __name__ == "__main__":
    main()
