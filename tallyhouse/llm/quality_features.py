"""Content and metadata feature views for the document quality classifier.

Each view is a struct of numeric features (``numbers``) and a set of hashed ``tokens``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    least,
    lit,
    log1p,
    log2,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tallyhouse.llm.corpus import deduplicate_documents
from tallyhouse.llm.words import (
    TokenizedTexts,
    to_list_array,
    hash_strings,
    map_text_batches,
    matrix_to_lists,
    find_runs,
    hash_sequences,
)

VIEWS = ("content", "metadata")

# Feature hash width in bits, which bounds the size of each model and feature row.
TOKEN_BITS = 20

_VIEW_TYPE = "struct<numbers: array<float>, tokens: array<int>>"
_PUNCTUATION = ".,;:!?\"'()"


def build_feature_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``content`` and ``metadata`` views of each document.

    Numeric ``metadata_cols`` are both log-transformed and bucketed by order of magnitude. All
    others are treated as categorical. Null is a separate category.
    """
    numeric_features, tokens = [], []
    for name in metadata_cols:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            clipped = least(F.abs(zeroifnull(value).cast("double")), lit(1e18))
            numeric_features.append(log1p(clipped))
            value = floor(log2(clipped))
        tokens.append(pmod(xxhash64(lit(name), value), lit(1 << TOKEN_BITS)))
    null_count = sum(
        (col(name).isNull().cast("double") for name in metadata_cols), lit(0.0)
    )
    with_metadata = deduplicate_documents(docs).select(
        col("doc_id").cast("bigint"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        struct(array(null_count, *numeric_features), array(*tokens))
        .cast(_VIEW_TYPE)
        .alias("metadata"),
    )
    schema = (
        f"doc_id bigint, n_words bigint, content {_VIEW_TYPE}, metadata {_VIEW_TYPE}"
    )
    return map_text_batches(with_metadata, _with_content_features, schema)


def _with_content_features(batch: pa.RecordBatch) -> tuple:
    words = TokenizedTexts(batch["text"])
    stripped_vocab = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    tokens = hash_strings(pc.utf8_lower(stripped_vocab))[words.ids] >> np.uint64(
        64 - TOKEN_BITS
    )
    rows, tokens = _distinct_per_text(words.owner, tokens)
    token_sets = to_list_array(
        tokens.astype(np.int32), np.bincount(rows, minlength=len(batch))
    )
    numeric_features = matrix_to_lists(
        _compute_text_stats(words, stripped_vocab).astype(np.float32)
    )
    content = pa.StructArray.from_arrays(
        [numeric_features, token_sets], ["numbers", "tokens"]
    )
    return batch["doc_id"], words.counts, content, batch["metadata"]


def _compute_text_stats(words: TokenizedTexts, stripped_vocab: pa.Array) -> np.ndarray:
    """Compute length, character class, casing, punctuation and repetition features per text."""
    vocabulary = words.vocabulary
    counts = np.maximum(words.counts, 1)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    word_features = [
        np.log1p(word_lengths),
        np.minimum(word_lengths - pc.utf8_length(stripped_vocab).to_numpy(), 3),
        pc.utf8_is_alpha(stripped_vocab),
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_numeric(stripped_vocab),
        pc.ends_with(vocabulary, "."),
        pc.match_substring_regex(vocabulary, "[[:punct:]]{2}$"),
    ]
    totals = [
        words.sum_per_text(np.asarray(feature, float)[words.ids])
        for feature in word_features
    ]

    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    adjacent_repeats = bigram_starts[
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    ]
    trigram_hashes = hash_sequences(words.hashes(), range(3))[
        trigram_starts
    ] >> np.uint64(32)
    distinct_trigram_rows, _ = _distinct_per_text(
        words.owner[trigram_starts], trigram_hashes
    )
    totals.append(np.bincount(words.owner[adjacent_repeats], minlength=len(counts)))
    totals.append(
        np.maximum(words.counts - 2, 0)
        - np.bincount(distinct_trigram_rows, minlength=len(counts))
    )
    ratios = np.column_stack(totals) / counts[:, None]
    return np.column_stack([np.log(counts), ratios, np.sqrt(ratios)])


def _distinct_per_text(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row index, value) pairs. Values must fit in 32 bits."""
    packed = np.sort(rows << 32 | values.view(np.int64))
    packed = packed[find_runs(packed)[0]]
    return packed >> 32, packed & 0xFFFFFFFF
