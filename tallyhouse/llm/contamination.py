"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words that a mask selects from a short window, so it tolerates
substitutions at the skipped positions. Document seeds are joined to benchmark seeds, and each hit
is verified by comparing the surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import select_texts, exclude_documents
from tallyhouse.llm.steps import compute_rows_per_task, materialize
from tallyhouse.llm.words import TokenizedTexts, map_text_batches, hash_sequences
from tallyhouse.operators.skew import join_salted

# The seed filter is fixed at 2^28 bits (32 MB), regardless of benchmark size.
FILTER_BITS = 28

_SEED_COLUMNS = (
    "seed bigint, id bigint, position int, n_words int, lead int, context string"
)


def _get_mask_offsets(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    Benchmark items shorter than the window must match exactly and in full. Items shorter than
    ``min_words`` are ignored because they would match by chance. The ``masks`` select the words at
    their 1 positions, and are validated to detect every overlap wherever its substitutions fall.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        mask_lengths = [len(mask) for mask in self.masks]
        if min(mask_lengths) > self.min_words or max(mask_lengths) > self.window:
            raise ValueError(
                "one mask must fit into min_words, and all into the window"
            )
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag each ``doc_id`` as ``contaminated`` if it overlaps a ``text`` in ``benchmark``.

    Also returns ``n_overlaps`` and, for the longest overlap, ``overlap_words``, ``overlap_start``
    (a word offset in the document) and ``item_id``. Ties go to the smallest item id, then the
    earliest start. Case, punctuation and whitespace are ignored.

    Null and empty texts on either side never match, and an empty benchmark flags nothing.
    Benchmark items are deduplicated by text and may have a null id. Documents are deduplicated by
    ``doc_id``, keeping the greatest text. Rows with a null ``doc_id`` and all other columns are
    ignored.
    """
    texts = select_texts(docs)
    longest_overlap = F.min(
        struct(expr("start - end").alias("rank"), "item_id", "start")
    )
    overlap_stats = (
        _find_overlaps(texts, benchmark, rule)
        .groupBy("doc_id")
        .agg(count("*").alias("n"), longest_overlap.alias("longest"))
    )
    return texts.join(overlap_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_overlaps",
        "coalesce(-longest.rank, 0) AS overlap_words",
        "longest.start AS overlap_start",
        "longest.item_id",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would flag, preserving all columns."""
    return exclude_documents(
        docs,
        _find_overlaps(select_texts(docs), benchmark, rule).select("doc_id").distinct(),
    )


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the overlapping word range for each matching document-item alignment."""
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS id", "CAST(text AS string) AS text"
    )
    items = (
        items.filter("text IS NOT NULL").groupBy("text").agg(F.min("id").alias("id"))
    )
    item_seeds = materialize(
        map_text_batches(items, partial(_extract_seeds, rule=rule), _SEED_COLUMNS)
    )
    seed_filter = _build_seed_filter(item_seeds)
    extract_doc_seeds = partial(_extract_seeds, rule=rule, wanted=seed_filter)
    doc_seeds = materialize(
        map_text_batches(texts.toDF("id", "text"), extract_doc_seeds, _SEED_COLUMNS)
    )
    seed_filter.unpersist()

    item_seeds = item_seeds.toDF(
        "seed", *(f"item_{name}" for name in item_seeds.columns[1:])
    )
    hits = join_salted(
        doc_seeds, item_seeds, "seed", rows_per_salt=compute_rows_per_task(doc_seeds)
    )
    return (
        _verify_hits(hits, rule)
        .groupBy(col("id").alias("doc_id"), "item_id", expr("position - item_position"))
        .agg(F.min("start").alias("start"), F.max(expr("start + length")).alias("end"))
    )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return a row with ``start`` and ``length`` per window around a hit that meets the rule."""
    common_lead = least("lead", "item_lead")

    def align_context(prefix: str):
        context = split(f"{prefix}context", " ")
        return F.slice(context, col(f"{prefix}lead") - common_lead + 1, 2 * rule.window)

    length = least("item_n_words", lit(rule.window))
    max_mismatches = when(length == rule.window, rule.substitutions).otherwise(0)
    word_matches = array_compact(
        zip_with(align_context(""), align_context("item_"), lambda a, b: a == b)
    )

    def is_overlap(shift):
        window_matches = F.slice("equal", shift + 1, length)
        return size(array_remove(window_matches, True)) <= max_mismatches

    max_shift = size("equal") - length
    shifts = when(max_shift >= 0, F.filter(sequence(lit(0), max_shift), is_overlap))
    windows = hits.withColumn("equal", word_matches).withColumn(
        "shift", explode(shifts)
    )
    return windows.withColumns(
        {"start": expr("position + shift") - common_lead, "length": length}
    )


def _build_seed_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap used to prune non-matching seeds before the join."""
    bit_index = shiftrightunsigned("seed", 64 - FILTER_BITS)
    cells = (
        seeds.select(bit_index.alias("bit"))
        .groupBy(expr("bit DIV 64").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _extract_seeds(
    batch: pa.RecordBatch, rule: OverlapRule, wanted: Broadcast | None = None
) -> tuple:
    """Extract seeds from a batch, optionally pruned by the ``wanted`` bitmap filter.

    Each seed's ``context`` covers all windows that contain it, and ``lead`` is the number of
    context words before the seed.
    """
    words = TokenizedTexts(batch["text"], _normalize_words)
    hashes = words.hashes()
    word_indices = np.arange(len(words.ids))
    remaining_words = (words.offsets[1:] * (words.counts >= rule.min_words))[
        words.owner
    ] - word_indices
    seeds_per_mask = []
    for mask_index, mask in enumerate(rule.masks):
        seeds = hash_sequences(hashes, _get_mask_offsets(mask)) + np.uint64(mask_index)
        is_candidate = remaining_words >= len(mask)
        if wanted is not None:
            bit_index = (seeds >> np.uint64(64 - FILTER_BITS)).view(np.int64)
            is_candidate &= (wanted.value[bit_index >> 6] >> (bit_index & 63)) & 1 == 1
        starts = word_indices[is_candidate]
        lead = np.minimum(words.position(starts), rule.window - len(mask))
        seeds_per_mask.append((seeds[starts].view(np.int64), starts, lead))
    seeds, starts, lead = map(np.concatenate, zip(*seeds_per_mask))
    context = words.excerpts(
        starts - lead, starts + np.minimum(remaining_words[starts], rule.window)
    )
    row_indices = words.owner[starts]
    return (
        seeds,
        batch["id"].take(row_indices),
        words.position(starts),
        words.counts[row_indices],
        lead,
        context,
    )


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+", "")
