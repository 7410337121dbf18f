"""Substring deduplication with repeated-phrase automata.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns each window an anchor hash shared by
   identical windows. Text whose anchors are unique in the corpus cannot repeat and is skipped.
2. The remaining candidate passages (``stretches``) are deduplicated and their windows counted.
   Repeated windows are merged into phrases, which are extracted from their first occurrence.
3. Phrases are sharded by source document and compiled into Aho-Corasick automata. Text from all
   documents is routed to the shards whose phrases may start in it, and the automata locate
   each occurrence.

Hashes only select phrases and route text. A word is removed only if an automaton matched it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.steps import (
    compute_rows_per_task,
    materialize,
    materialize_with_metrics,
    stored_result,
)
from tallyhouse.llm.words import (
    TokenizedTexts,
    to_list_array,
    consecutive_run_key,
    map_text_batches,
    find_runs,
    hash_sequences,
    concat_ranges,
    unnest,
)
from tallyhouse.operators import skew

# These limits bound per-task memory use and do not affect results.
WINDOWS_PER_STRETCH = 1024
WORDS_PER_SHARD = 20_000
EXCERPTS_PER_TASK = 4096
CHARACTERS_PER_AUTOMATON = 1_000_000

_DIGEST_LENGTH = 64
_SPAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()})


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document. Matching uses the original input, so the first occurrence is kept unless a later one
    overlaps it. Returns one row per document with ``doc_id``, ``text`` (the remaining words joined
    by single spaces), ``n_words``, ``n_removed`` and the ``removed`` word ranges (zero-based,
    end-exclusive).

    Nothing is removed from null, empty or short texts. Rows are deduplicated by id, keeping the
    lexicographically greatest text. Rows with a null id and all other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_texts(docs)
    return map_text_batches(
        texts.join(_find_repeated_spans(texts, window), "doc_id", "left"),
        _remove_spans,
        """doc_id bigint, text string, n_words bigint, n_removed bigint,
        removed array<struct<start: bigint, end: bigint>>""",
    )


@stored_result
def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word ranges of repeated phrases per document, excluding first occurrences."""
    stretches = _find_candidate_passages(texts, window)
    deduplicated = _deduplicate_passages(stretches)
    windows = map_text_batches(
        deduplicated.select("stretch", "copies", "text"),
        partial(_compute_fingerprints, window=window, most=WINDOWS_PER_STRETCH),
        "fingerprint bigint, check int, next_word bigint, copies bigint, place bigint",
    )
    phrases = _build_sharded_phrases(deduplicated, windows, window)
    routed = stretches.join(
        _route_passages_to_shards(deduplicated, windows, phrases),
        _hash_text() == col("digest"),
    )
    schema = "doc_id bigint, start int, text string, shard bigint"
    matches = _locate_phrases(
        phrases, materialize(map_text_batches(routed, _extract_excerpts, schema))
    )
    return matches.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


@stored_result
def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``start`` offset and ``text`` of each run of windows with repeated anchors."""
    anchors = materialize(
        map_text_batches(
            texts,
            partial(_compute_anchors, window=window),
            "anchor bigint, places int, doc_id bigint, start int, windows int",
        )
    )
    repeated_anchors = (
        anchors.groupBy("anchor").agg(F.sum("places").alias("n")).filter("n > 1")
    )
    candidates = materialize(
        anchors.join(
            materialize(repeated_anchors.select("anchor")), "anchor", "left_semi"
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "windows")).alias("suspects"))
    )
    return map_text_batches(
        texts.join(candidates, "doc_id"),
        partial(_extract_passages, window=window, most=WINDOWS_PER_STRETCH),
        "doc_id bigint, start int, text string",
    )


@stored_result
def _deduplicate_passages(stretches: DataFrame) -> DataFrame:
    """Keep each passage's first occurrence, with a ``copies`` count and an id in corpus order."""
    return (
        stretches.groupBy("text")
        .agg(
            F.min(struct("doc_id", "start")).alias("first"), count("*").alias("copies")
        )
        .select("first.*", "text", "copies")
        .orderBy("doc_id", "start")
        .withColumns({"stretch": monotonically_increasing_id(), "digest": _hash_text()})
    )


def _hash_text() -> Column:
    return unhex(sha2("text", 256))


def _decode_position() -> dict[str, Column]:
    """Decode a window's ``place`` into its passage id and offset.

    Both are packed into one integer so that a plain minimum finds the first occurrence.
    """
    return {
        "stretch": expr(f"place DIV {WINDOWS_PER_STRETCH}"),
        "offset": (col("place") % WINDOWS_PER_STRETCH).cast("int"),
    }


@stored_result
def _build_sharded_phrases(
    stretches: DataFrame, windows: DataFrame, window: int
) -> DataFrame:
    """Return each repeated phrase with its first position, first window's fingerprint and shard."""
    repeated_windows, metrics = materialize_with_metrics(
        windows.groupBy("fingerprint", "check")
        .agg(
            F.sum("copies").alias("occurrences"),
            F.min("place").alias("place"),
            (F.min("next_word") == F.max("next_word")).alias("one_sequel"),
        )
        .filter("occurrences > 1")
        .drop("fingerprint", "check")
    )
    windows_by_passage = (
        repeated_windows.withColumns(_decode_position())
        .repartition("stretch")
        .groupBy("stretch")
        .agg(
            collect_list(struct("offset", "occurrences", "one_sequel")).alias(
                "recurring"
            )
        )
    )
    n_shards = max(
        4 * skew.get_shuffle_partitions(stretches), metrics["rows"] // WORDS_PER_SHARD
    )
    return map_text_batches(
        stretches.drop("digest", "copies").join(windows_by_passage, "stretch"),
        partial(_merge_windows_into_phrases, window=window),
        "doc_id bigint, start int, text string, n_words int, fingerprint bigint",
    ).withColumn("shard", pmod(xxhash64("doc_id"), lit(n_shards)))


@stored_result
def _route_passages_to_shards(
    stretches: DataFrame, windows: DataFrame, phrases: DataFrame
) -> DataFrame:
    """For each passage ``digest``, return the word range where each shard's phrases may occur."""
    return (
        windows.select("fingerprint", "place")
        .join(phrases.select("fingerprint", "shard", "n_words"), "fingerprint")
        .withColumns(_decode_position())
        .groupBy("stretch", "shard")
        .agg(
            F.min("offset").alias("first"), F.max(expr("offset + n_words")).alias("end")
        )
        .groupBy("stretch")
        .agg(collect_list(struct("shard", "first", "end")).alias("routes"))
        .join(stretches, "stretch")
        .select("digest", "routes")
    )


def _locate_phrases(phrases: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Search excerpts with their shard's automata. Skewed shards are compiled once per salt."""
    skewed_shards = skew.find_skewed_keys(
        excerpts, "shard", min(EXCERPTS_PER_TASK, compute_rows_per_task(excerpts))
    )

    def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
        salted = skew.with_salt_count(df, skewed_shards, "shard").withColumn(
            "salt", salt
        )
        return salted.select("shard", "salt", "doc_id", "start", "text").groupBy(
            "shard", "salt"
        )

    return (
        group_by_salted_shard(phrases, skew.explode_salts())
        .cogroup(group_by_salted_shard(excerpts, skew.hash_salt("doc_id", "start")))
        .applyInArrow(_search_shard, "doc_id bigint, start int, end int")
    )


def _compute_anchors(batch: pa.RecordBatch, window: int) -> tuple:
    """Return one row per run of windows with the same anchor (the window's minimum n-gram hash).

    ``places`` is 2 if the run may contain the same window twice, as in periodic text: either the
    run has more windows than one n-gram can anchor, or its n-grams repeat within that distance.
    """
    words = TokenizedTexts(batch["text"])
    ngram_size = max(1, 2 * window // 5)
    n_words = len(words.ids)
    ngrams_per_window = window - ngram_size + 1
    ngram_hashes = np.pad(
        hash_sequences(words.hashes(), range(ngram_size)).view(np.int64),
        (0, ngrams_per_window),
    )
    min_hashes = ngram_hashes[:n_words].copy()
    is_periodic = np.zeros(n_words, bool)
    for step in range(1, ngrams_per_window):
        np.minimum(min_hashes, ngram_hashes[step : step + n_words], out=min_hashes)
        is_periodic |= ngram_hashes[:n_words] == ngram_hashes[step : step + n_words]
    starts = words.window_starts(window)
    anchors = min_hashes[starts]
    first, end = find_runs(anchors, words.owner[starts])
    occurrences = 1 + (
        (end - first > ngrams_per_window)
        | np.logical_or.reduceat(is_periodic[starts], first)
    )
    doc_ids = batch["doc_id"].take(words.owner[starts[first]])
    return (
        anchors[first],
        occurrences,
        doc_ids,
        words.position(starts[first]),
        end - first,
    )


def _extract_passages(batch: pa.RecordBatch, window: int, most: int) -> tuple:
    words = TokenizedTexts(batch["text"], _hash_long_words)
    rows, starts, lengths = unnest(batch["suspects"])
    window_starts = np.sort(concat_ranges(words.offsets[rows] + starts, lengths))
    positions = words.position(window_starts)
    window_rows = words.owner[window_starts]
    first, end = find_runs(
        consecutive_run_key(window_starts), window_rows, positions // most
    )
    text = words.excerpts(window_starts[first], window_starts[end - 1] + window)
    return batch["doc_id"].take(window_rows[first]), positions[first], text


def _hash_long_words(vocabulary: pa.Array) -> pa.Array:
    """Replace very long words with digests so that a phrase's word count bounds its size."""
    is_long = pc.greater_equal(pc.binary_length(vocabulary), _DIGEST_LENGTH)
    digests = [
        hashlib.sha256(word.as_buffer()).hexdigest()
        for word in vocabulary.filter(is_long)
    ]
    return pc.replace_with_mask(vocabulary, is_long, pa.array(digests, pa.string()))


def _compute_fingerprints(batch: pa.RecordBatch, window: int, most: int) -> tuple:
    """Compute each window's 96-bit hash and its next word's hash (0 at the end of a passage)."""
    words = TokenizedTexts(batch["text"])
    hashes = words.hashes()
    starts = words.window_starts(window)
    fingerprint = hash_sequences(hashes, range(window))[starts].view(np.int64)
    check_hash = (
        hash_sequences(hashes, range(window), variant=1)[starts].view(np.int64) >> 32
    )
    rows = words.owner[starts]
    has_next_word = starts + window < words.offsets[rows + 1]
    next_word = np.pad(hashes.view(np.int64), (0, 1))[starts + window] * has_next_word
    packed_position = batch["stretch"].to_numpy()[rows] * most + words.position(starts)
    return (
        fingerprint,
        check_hash,
        next_word,
        batch["copies"].take(rows),
        packed_position,
    )


def _merge_windows_into_phrases(batch: pa.RecordBatch, window: int) -> tuple:
    """Merge consecutive windows that always occur together into phrases.

    A window that is always followed by the same word, and is as frequent as the next window, never
    occurs without it. Wherever one window of such a phrase occurs, the entire phrase does.
    """
    words = TokenizedTexts(batch["text"])
    rows, offsets, occurrences, has_single_successor = unnest(batch["recurring"])
    starts = words.offsets[rows] + offsets
    order = np.argsort(starts)
    starts = starts[order]
    is_branch = ~has_single_successor[order]
    first, end = find_runs(
        consecutive_run_key(starts),
        rows[order],
        occurrences[order],
        is_branch.cumsum() - is_branch,
    )
    starts, ends = starts[first], starts[end - 1] + window
    fingerprints = hash_sequences(words.hashes(), range(window))[starts].view(np.int64)
    return *_slice_word_ranges(batch, words, starts, ends), ends - starts, fingerprints


def _extract_excerpts(batch: pa.RecordBatch) -> tuple:
    words = TokenizedTexts(batch["text"])
    rows, shards, starts, ends = unnest(batch["routes"])
    return (
        *_slice_word_ranges(
            batch, words, words.offsets[rows] + starts, words.offsets[rows] + ends
        ),
        shards,
    )


def _slice_word_ranges(
    stretches: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple:
    """Return the document id, offset within the document and text of each word range."""
    rows = words.owner[starts]
    doc_offsets = stretches["start"].to_numpy()[rows] + words.position(starts)
    return stretches["doc_id"].take(rows), doc_offsets, words.excerpts(starts, ends)


def _search_shard(phrases: pa.Table, excerpts: pa.Table) -> pa.Table:
    spans: list[dict] = []
    for automaton in _build_automata(phrases):
        for doc_id, end, text in _iter_padded_rows(excerpts):
            cursor = 0
            for match_end, (first_occurrence, n_words) in automaton.iter(text):
                end += text.count(" ", cursor, match_end)
                cursor, start = match_end, end - n_words
                if (doc_id, start) <= first_occurrence:
                    continue
                span = spans[-1] if spans and spans[-1]["doc_id"] == doc_id else None
                if span and span["start"] <= start <= span["end"]:
                    span["end"] = max(span["end"], end)
                else:
                    spans.append({"doc_id": doc_id, "start": start, "end": end})
    return pa.Table.from_pylist(spans, _SPAN_SCHEMA)


def _build_automata(phrases: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield automata of bounded size mapping each phrase to its first position and word count."""
    entries = list(_iter_padded_rows(phrases))
    chunk_ids = (
        np.cumsum([len(phrase) for _, _, phrase in entries]) // CHARACTERS_PER_AUTOMATON
    )
    for first, end in zip(*find_runs(chunk_ids)):
        automaton = ahocorasick.Automaton()
        for doc_id, start, phrase in entries[first:end]:
            automaton.add_word(phrase, ((doc_id, start), phrase.count(" ") - 1))
        automaton.make_automaton()
        yield automaton


def _iter_padded_rows(table: pa.Table) -> Iterator[tuple[int, int, str]]:
    """Iterate over rows, padding the text with spaces so that phrases match whole words only."""
    columns = (table[name].to_pylist() for name in ("doc_id", "start", "text"))
    return ((doc_id, start, f" {text} ") for doc_id, start, text in zip(*columns))


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    words = TokenizedTexts(batch["text"])
    rows, starts, ends = unnest(batch["spans"])
    keep_mask = np.ones(len(words.ids), bool)
    keep_mask[concat_ranges(words.offsets[rows] + starts, ends - starts)] = False
    n_kept = words.sum_per_text(keep_mask).astype(np.int64)
    first, end = find_runs(keep_mask, words.owner)
    first, lengths = first[~keep_mask[first]], (end - first)[~keep_mask[first]]
    positions = words.position(first)
    ranges = pa.StructArray.from_arrays(
        [positions, positions + lengths], ["start", "end"]
    )
    removed = to_list_array(
        ranges, np.bincount(words.owner[first], minlength=len(batch))
    )
    text = words.joined(np.flatnonzero(keep_mask), n_kept)
    return batch["doc_id"], text, words.counts, words.counts - n_kept, removed
