"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

Signatures keep 16 bits of each minimum (Li and König, 2010). ``HammingIndex`` assigns any two
signatures within its maximum distance to a common bucket, and these candidate pairs are verified
against their full shingle sets. A bucket is never expanded into all its pairs:

1. Documents with identical word sequences are deduplicated to one representative.
2. Each bucket member is compared with the member that has the smallest id. This connects a group
   of near-duplicates with about as many comparisons as it has members.
3. That first member may only share a passage with such a group, so members of a bucket that still
   spans components are compared with its centre: the member with the fewest unshared shingles.
4. Only pairs that are still in different components remain unresolved. They are compared in
   tiles of bounded size, so no edge that would merge two components is missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.corpus import select_texts, exclude_documents
from tallyhouse.llm.hamming import HammingIndex
from tallyhouse.llm.steps import (
    materialize,
    materialize_with_metrics,
    materialize_lookup,
    stored_result,
)
from tallyhouse.llm.words import (
    TokenizedTexts,
    hash_strings,
    lists_to_matrix,
    map_text_batches,
    matrix_to_lists,
    find_runs,
    hash_sequences,
)
from tallyhouse.operators.components import connected_components

# Approximate number of signatures on each side of a comparison tile.
TILE_SIDE = 256

# Reject an index whose false negative rate for pairs at the threshold exceeds this value.
MAX_MISS_RATE = 1e-4

# Size of a document's parity bitmap. Each distinct shingle flips one bit.
PARITY_BITS = 2048

_PAIR_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold (``percent``) over shingles of ``shingle_words`` words."""

    percent: int = 75
    shingle_words: int = 5
    index: HammingIndex = HammingIndex()

    def __post_init__(self):
        if self.miss_rate() > MAX_MISS_RATE:
            raise ValueError(
                f"{self.index} is too strict for {self.percent} percent similarity"
            )

    def miss_rate(self) -> float:
        """Return the probability that a pair at the threshold exceeds the index's distance."""
        n = self.index.length
        p_mismatch = 1 - self.percent / 100
        missed_distances = range(self.index.max_distance + 1, n + 1)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in missed_distances
        )

    def reached(self, intersection_size, size_a, size_b):
        """Check whether set sizes meet the Jaccard threshold, for scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size_a + size_b - intersection_size
        )


@stored_result
def near_copy_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its group) and ``kept`` (true for the document with that id). ASCII letters are lowercased
    first. A text shorter than the shingle width is treated as a single shingle.

    Null and blank texts have no shingles and match nothing. Rows are deduplicated by id, keeping
    the lexicographically greatest text. Rows with a null id and all other columns are ignored.
    """
    texts = select_texts(docs)
    sketches = materialize(
        map_text_batches(
            texts,
            partial(_compute_sketches, similarity=similarity),
            "doc_id bigint, n_shingles bigint, digest binary, signature array<smallint>",
        )
    )
    non_empty = sketches.filter("n_shingles > 0")
    duplicates = _find_exact_duplicates(non_empty)
    components = _find_components(
        non_empty.join(duplicates, "doc_id", "left_anti"), texts, similarity
    )
    original = coalesce("original", "doc_id")
    component = coalesce("component", "original")
    with_original = sketches.join(duplicates, "doc_id", "left").withColumn(
        "original", original
    )
    return with_original.join(
        components.toDF("original", "component"), "original", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    return exclude_documents(
        docs, near_copy_groups(docs, similarity).filter("NOT kept")
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``original``, the smallest id with the same words."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicates = sketches.join(
        materialize(digest_groups.filter("n > 1")), "digest"
    ).filter("original < doc_id")
    return materialize_lookup(duplicates.select("doc_id", "original"))


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the smallest reachable id as ``component`` for each document that shares a bucket."""
    members = _find_shared_buckets(sketches, similarity.index)
    candidate_ids = materialize_lookup(members.select("doc_id").distinct())
    texts, sketches = (
        df.join(candidate_ids, "doc_id", "left_semi") for df in (texts, sketches)
    )
    candidates = materialize(texts.join(sketches.drop("digest"), "doc_id"))

    def verify_and_merge(components: DataFrame, pairs: DataFrame) -> DataFrame:
        return _merge_components(
            components, _verify_pairs(pairs, candidates, similarity)
        )

    first_pairs = (
        members.filter("first < doc_id")
        .selectExpr("first AS a", "doc_id AS b")
        .distinct()
    )
    components = candidates.selectExpr("doc_id", "doc_id AS component")
    components = verify_and_merge(
        components, _close(first_pairs, candidates, similarity)
    )

    # Drop a bucket's first member, and later its centre, once compared with all the others.
    unresolved = _find_unresolved_members(
        members.filter("first < doc_id").drop("first").join(components, "doc_id")
    )
    if unresolved is None:
        return components
    viable_docs = _filter_viable_candidates(
        candidates.join(unresolved, "doc_id", "left_semi"), similarity
    )
    # Merge buckets with the same smallest member, since they mostly hold the same documents.
    merged_buckets = unresolved.join(viable_docs, "doc_id", "left_semi").withColumn(
        "key", col("smallest")
    )
    unresolved = _find_unresolved_members(
        merged_buckets.select("key", "doc_id", "component").distinct()
    )
    if unresolved is None:
        return components

    members = _assign_bucket_centres(unresolved, viable_docs, similarity)
    centre_pairs = (
        members.filter("apart").selectExpr("centre AS a", "doc_id AS b").distinct()
    )
    components = verify_and_merge(
        components, _close(centre_pairs, candidates, similarity)
    )

    # Skip comparisons within a group: a component, or all distinctive component roots together.
    group_key = expr("IF(distinctive AND component = doc_id, NULL, component)")
    unresolved = _find_unresolved_members(
        members.join(components, "doc_id").withColumn("camp", group_key), "camp"
    )
    if unresolved is None:
        return components
    return verify_and_merge(
        components, _close_in_tiles(unresolved.join(viable_docs, "doc_id"), similarity)
    )


def _find_shared_buckets(sketches: DataFrame, index: HammingIndex) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``first`` (smallest id) for buckets with multiple members."""
    bucket_keys = sketches.select("doc_id", "signature").mapInArrow(
        partial(_generate_bucket_keys, index=index), "key bigint, doc_id bigint"
    )
    buckets = bucket_keys.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    return materialize(
        bucket_keys.join(materialize(buckets.filter("n > 1").drop("n")), "key")
    )


def _join_pair_columns(pairs: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from both documents onto each pair, prefixed with ``a_`` and ``b_``.

    Side ``a`` may appear in many pairs, so it is joined last to avoid reshuffling its values.
    """
    for side in "ba":
        names = [f"{side}_{column}" for column in columns]
        pairs = pairs.join(docs.select("doc_id", *columns).toDF(side, *names), side)
    return pairs


def _close(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose sizes allow a match and whose signatures are within the index's distance."""
    sizes = col("a_n_shingles"), col("b_n_shingles")
    symbol_matches = zip_with("a_signature", "b_signature", lambda a, b: a == b)
    return (
        _join_pair_columns(pairs, candidates, "n_shingles", "signature")
        .filter(similarity.reached(least(*sizes), *sizes))
        .filter(
            F.size(array_remove(symbol_matches, True)) <= similarity.index.max_distance
        )
        .select("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_texts = _join_pair_columns(materialize(pairs), candidates, "text").select(
        "a", "b", "a_text", "b_text"
    )
    return with_texts.mapInArrow(
        partial(_verify_pair_batches, similarity=similarity), _PAIR_SCHEMA
    )


def _merge_components(components: DataFrame, verified_pairs: DataFrame) -> DataFrame:
    """Merge components connected by ``verified_pairs``, labelling each with its smallest id."""
    edges, metrics = materialize_with_metrics(
        _join_pair_columns(verified_pairs, components, "component").select(
            "a_component", "b_component"
        )
    )
    if not metrics["rows"]:
        return components
    vertices = edges.select(explode(array(*edges.columns)).alias("part")).distinct()
    vertices = connected_components(vertices, "part", edges)
    min_ids = materialize(
        vertices.groupBy("component").agg(F.min("part").alias("smallest"))
    )
    id_mapping = vertices.join(min_ids, "component").selectExpr(
        "part AS component", "smallest"
    )
    return materialize(
        components.join(id_mapping, "component", "left").selectExpr(
            "doc_id", "coalesce(smallest, component) AS component"
        )
    )


def _find_unresolved_members(
    members: DataFrame, group_col: str = "component"
) -> DataFrame | None:
    """Return members of buckets with multiple ``group_col`` values, or None if there are none.

    Each row includes its bucket's ``size``, ``smallest`` member id, ``largest`` group and the
    number of members outside that group (``outsiders``).
    """
    buckets, metrics = materialize_with_metrics(
        members.groupBy("key", group_col)
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("doc_id"))
        .groupBy("key")
        .agg(
            F.sum("count").alias("size"),
            F.min("doc_id").alias("smallest"),
            max_by(group_col, "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    return materialize(members.join(buckets, "key")) if metrics["rows"] else None


def _filter_viable_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep documents that share enough shingles (``n_shared``) with other candidates to match.

    This prunes, without pairwise comparisons, the many documents that collide only because of a
    common passage. The rest get a ``parity`` bitmap, which rules out most of their pairs without
    reading the texts.
    """
    shingles = map_text_batches(
        candidates.select("doc_id", "text"),
        partial(_explode_shingles, similarity=similarity),
        "shingle bigint, doc_id bigint",
    )
    unshared_counts = (
        shingles.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter("doc_id = last")
        .groupBy("doc_id")
        .count()
    )
    n_shared = col("n_shingles") - zeroifnull("count")
    viable_docs = (
        candidates.join(unshared_counts, "doc_id", "left")
        .filter(similarity.reached(n_shared, n_shared, col("n_shingles")))
        .select("doc_id", "n_shingles", n_shared.alias("n_shared"), "signature", "text")
    )
    schema = """doc_id bigint, n_shingles bigint, n_shared bigint, signature array<smallint>,
        parity array<bigint>"""
    return materialize(
        map_text_batches(
            viable_docs, partial(_with_parity, similarity=similarity), schema
        )
    )


def _assign_bucket_centres(
    members: DataFrame, viable_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's bucket ``centre``, and flag it as ``apart`` if their components differ.

    Any other member adds at least as many unshared shingles to a union as the centre does, so
    members that would fall below the threshold with that many are dropped. A ``distinctive``
    member would fall below it with a partner that has as many unshared shingles as itself, so two
    distinctive members never match.
    """
    size = col("n_shingles")
    n_shared = col("n_shared")
    with_sizes = materialize(
        members.join(viable_docs.select("doc_id", size, n_shared), "doc_id")
    )
    centre = F.min(struct((size - n_shared).alias("unshared"), "doc_id", "component"))
    return materialize(
        with_sizes.join(
            materialize(with_sizes.groupBy("key").agg(centre.alias("centre"))), "key"
        )
        .filter("doc_id != centre.doc_id")
        .filter(similarity.reached(n_shared, size, n_shared + col("centre.unshared")))
        .select(
            "key",
            "doc_id",
            col("centre.doc_id").alias("centre"),
            expr("component != centre.component").alias("apart"),
            (~similarity.reached(n_shared, size, size)).alias("distinctive"),
        )
    )


def _close_in_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find candidate pairs by splitting buckets into blocks and comparing each block pair (tile).

    A group that dominates a large bucket gets dedicated blocks, which are not compared with each
    other.
    """
    size = col("size")
    minority_size = col("outsiders")
    doc_hash = xxhash64("doc_id")
    is_skewed = (size > TILE_SIDE) & (2 * minority_size < size)
    in_majority = is_skewed & expr("camp <=> largest")
    mixed_blocks = ceil(when(is_skewed, minority_size).otherwise(size) / TILE_SIDE)
    majority_blocks = when(
        is_skewed, ceil((size - minority_size) / TILE_SIDE)
    ).otherwise(0)
    block = when(in_majority, mixed_blocks + pmod(doc_hash, majority_blocks))
    blocks_to_compare = mixed_blocks + when(in_majority, 0).otherwise(majority_blocks)
    fields = (
        "doc_id",
        "component",
        "block",
        "n_shingles",
        "n_shared",
        "signature",
        "parity",
    )
    return (
        members.withColumn("block", block.otherwise(pmod(doc_hash, mixed_blocks)))
        .withColumn("other", explode(sequence(lit(0), blocks_to_compare - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition("key", "low", "high")
        .groupBy("key", "low", "high")
        .agg(collect_list(struct(*fields)).alias("entries"))
        .mapInArrow(partial(_compare_tiles, similarity=similarity), _PAIR_SCHEMA)
        .distinct()
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, entries in zip(batch["low"], batch["high"], batch["entries"]):
            *fields, signatures, parities = entries.values.flatten()
            ids, component, block, size, n_shared = (
                field.to_numpy() for field in fields
            )
            left, right = (
                np.flatnonzero(block == side.as_py()) for side in (low, high)
            )
            signatures = lists_to_matrix(signatures)
            rows, columns = np.nonzero(
                similarity.index.close(signatures[left], signatures[right])
            )
            a, b = left[rows], right[columns]
            mask = (component[a] != component[b]) & ((low != high) | (a < b))
            mask &= similarity.reached(
                np.minimum(n_shared[a], n_shared[b]), size[a], size[b]
            )
            a = a[mask]
            b = b[mask]
            parities = lists_to_matrix(parities).view(np.uint64)
            # Each differing parity bit implies a shingle that only one of the two documents has.
            parity_distance = np.bitwise_count(parities[a] ^ parities[b]).sum(
                axis=1, dtype=np.int64
            )
            mask = similarity.reached(
                (size[a] + size[b] - parity_distance) // 2, size[a], size[b]
            )
            if mask.any():
                pair_ids = ids[a[mask]], ids[b[mask]]
                yield pa.record_batch(
                    {"a": np.minimum(*pair_ids), "b": np.maximum(*pair_ids)}
                )


def _verify_pair_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=2)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[i:] for i in range(similarity.shingle_words)))) or {
            tuple(words)
        }

    def is_match(*texts: pa.StringScalar) -> bool:
        a, b = (get_shingles(text.as_buffer().to_pybytes()) for text in texts)
        return similarity.reached(len(a & b), len(a), len(b))

    for batch in batches:
        mask = pa.array(map(is_match, batch["a_text"], batch["b_text"]), pa.bool_())
        yield batch.select(["a", "b"]).filter(mask)


def _compute_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> tuple:
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    starts, hashes = _hash_shingles(words, similarity.shingle_words)
    run_starts, _ = find_runs(words.owner[starts])
    rows = words.owner[starts[run_starts]]
    values = (hashes >> np.uint64(32)).astype(np.uint32)

    length = similarity.index.length
    hash_params = (
        hash_strings(pa.array(map(str, range(length))))
        .view(np.uint32)
        .reshape(length, 2)
    )
    signatures = np.zeros((len(batch), length), np.uint16)
    for symbol, (xor_mask, multiplier) in enumerate(hash_params):
        signatures[rows, symbol] = np.minimum.reduceat(
            (values ^ xor_mask) * (multiplier | 1), run_starts
        )

    normalized_texts = words.joined(np.arange(len(words.ids)), words.counts)
    digests = [hashlib.sha256(text.as_buffer()).digest() for text in normalized_texts]
    sizes = _count_distinct_shingles(words, starts, hashes, similarity.shingle_words)
    return batch["doc_id"], sizes, digests, matrix_to_lists(signatures.view(np.int16))


def _hash_shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of every shingle, including duplicates."""
    word_hashes = words.hashes()
    hashes = hash_sequences(word_hashes, range(width))
    is_start = np.zeros(len(hashes), bool)
    is_start[words.window_starts(width)] = True
    for count in np.intersect1d(words.counts, np.arange(1, width)):
        short_starts = words.offsets[:-1][words.counts == count]
        is_start[short_starts], hashes[short_starts] = (
            True,
            hash_sequences(word_hashes, range(count))[short_starts],
        )
    return np.flatnonzero(is_start), hashes[is_start]


def _count_distinct_shingles(
    words: TokenizedTexts, starts: np.ndarray, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Count distinct shingles per text. Repeated hashes may be collisions, so compare the words."""
    rows = words.owner[starts]
    sizes = np.bincount(rows, minlength=len(words.counts))
    row_bits = len(sizes).bit_length()
    packed = np.sort(hashes.view(np.int64) >> row_bits << row_bits | rows)
    for row in np.unique(packed[1:][packed[1:] == packed[:-1]] & ((1 << row_bits) - 1)):
        ids = words.ids[words.offsets[row] : words.offsets[row + 1]].tolist()
        sizes[row] = len(set(zip(*(ids[i:] for i in range(width)))))
    return sizes


def _explode_shingles(batch: pa.RecordBatch, similarity: SimilarityConfig) -> tuple:
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    starts, hashes = _hash_shingles(words, similarity.shingle_words)
    return hashes.view(np.int64), batch["doc_id"].take(words.owner[starts])


def _with_parity(batch: pa.RecordBatch, similarity: SimilarityConfig) -> tuple:
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    starts, hashes = _hash_shingles(words, similarity.shingle_words)
    order = np.lexsort([hashes, words.owner[starts]])
    distinct_indices = order[find_runs(hashes[order], words.owner[starts[order]])[0]]
    bits = np.zeros((len(batch), PARITY_BITS), np.uint8)
    bit_positions = (hashes[distinct_indices] >> np.uint64(32)) % np.uint64(PARITY_BITS)
    np.bitwise_xor.at(bits, (words.owner[starts[distinct_indices]], bit_positions), 1)
    return *batch.columns[:-1], matrix_to_lists(
        np.packbits(bits, axis=1).view(np.int64)
    )


def _generate_bucket_keys(
    batches: Iterable[pa.RecordBatch], index: HammingIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = index.keys(lists_to_matrix(batch["signature"]))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
        yield pa.record_batch({"key": keys.ravel(), "doc_id": doc_ids})
