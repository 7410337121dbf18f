"""Jobs that run the corpus operators on a directory of Parquet tables with production parameters.

Input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text). Jobs summarize their operator's output, replacing text with digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from tallyhouse.llm import chats, mixing, sharding
from tallyhouse.llm.contamination import flag_contamination
from tallyhouse.llm.copies import group_exact_duplicates
from tallyhouse.llm.corpus import read_table, select_texts
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.near_copies import near_copy_groups
from tallyhouse.llm.passages import remove_repeated_passages
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.tokens import count_tokens, read_vocabulary

# Production mix: weights in source order, size relative to the input, and maximum repetition rate.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_REPETITION = 2

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by deduplicating 20-word passages."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark 13-gram with at most two words changed."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being junk or toxic, and flag whether to keep it."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_defect_labels(spark, data_dir)
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format and re-parse each conversation as a round-trip check of its text and loss mask."""
    return compute_transcript_digests(read_table(spark, data_dir, "conversations"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents and identify the one to keep in each group."""
    docs = read_table(spark, data_dir, "documents")
    digests = select_texts(docs).select("doc_id", _sha256("text").alias("text_sha256"))
    return group_exact_duplicates(docs).join(digests, "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share 75% of their 5-word shingles."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the production mix, including repetitions.

    Duplicate input rows are reported separately.
    """
    doc_sizes = mixing.compute_word_counts(read_table(spark, data_dir, "documents"))
    rates = compute_mix_rates(doc_sizes)
    mixed = mixing.mix_sources(doc_sizes, rates).withColumn("copies", lit(1))
    copy_counts = (
        mixed.unionByName(doc_sizes.withColumn("copies", lit(0)))
        .groupBy("row_id", "doc_id", col("source").alias("own_source"), "size")
        .agg(F.sum("copies").alias("copies"))
    )
    return copy_counts.join(rates, expr("own_source <=> source")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating exact duplicates."""
    sharded = shard_by_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return sharded.select(
        "doc_id",
        sharding.byte_size(col("text")).alias("size"),
        crc32(_null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy word-piece tokenization.

    ``vocabulary`` is a file path and defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(path))


def read_defect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.selectExpr("doc_id", "quality = 0 AS junk", "toxic = 1 AS toxic")


def compute_mix_rates(doc_sizes: DataFrame) -> DataFrame:
    """Compute each source's target size and repetition rate for the production mix."""
    sources = mixing.with_cycling_weights(
        mixing.compute_source_sizes(doc_sizes), SOURCE_WEIGHTS
    )
    rates = mixing.compute_repetition_rates(sources, MIX_VOLUME, MAX_REPETITION)
    return mixing.with_closest_phases(rates, doc_sizes)


def shard_by_bytes(docs: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, linking identical texts to co-locate them."""
    links = sharding.build_group_links(docs, unhex(_sha256(_null_to_empty("text"))))
    return sharding.assign_shards(
        docs, links, sharding.byte_size(col("text")), shards=16
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed from the output.

    Each digest covers a whole conversation, so segmented conversations are reassembled first.
    """
    text = col("text")
    segment = struct(
        "segment",
        chats.parse_turns(text).alias("turns"),
        chats.extract_trained_text(text, col("loss_spans")).alias("trained"),
    )
    conversations = (
        chats.format_chats(turns)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(segment)).alias("segments"),
            F.sum(length(text)).alias("formatted_chars"),
        )
    )
    parsed_turns = flatten("segments.turns")
    loss_text = array_join("segments.trained", "")
    lines = transform(
        parsed_turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size(parsed_turns).cast("bigint").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        _sha256(loss_text).alias("loss_sha256"),
        "formatted_chars",
    )


def _null_to_empty(col_name: str) -> Column:
    return coalesce(col_name, lit(""))


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)
