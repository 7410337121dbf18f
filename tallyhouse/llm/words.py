"""Word tokenisation and word-sequence hashing for Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Approximate bytes of text processed at a time, which bounds the memory used by each task.
CHUNK_BYTES = 1 << 21

# Odd multipliers that give two independent hashes of a word sequence.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to row chunks sized by ``text`` bytes. Output must match ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, end in zip(*find_runs(np.cumsum(sizes) // CHUNK_BYTES)):
                columns = func(batch.slice(start, end - start))
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owner[i]``. Text ``t`` has
    ``counts[t]`` words starting at ``offsets[t]``. ``normalize`` transforms the distinct words,
    and any word that it maps to an empty string is dropped.
    """

    def __init__(
        self, texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
    ):
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = (
            normalize(encoded.dictionary) if normalize else encoded.dictionary
        )
        ids = encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[ids]
        self.ids = ids[is_nonempty]
        self.owner = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.counts)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as UTF-8 bytes."""
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.ids]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that fits within one text."""
        return np.flatnonzero(
            np.arange(len(self.ids)) + length <= self.offsets[1:][self.owner]
        )

    def position(self, indices: np.ndarray) -> np.ndarray:
        """Convert flat word ``indices`` to zero-based positions within their texts."""
        return indices - self.offsets[self.owner[indices]]

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights=word_values, minlength=len(self.counts))

    def joined(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated strings of ``lengths`` words each."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.ids[indices]), lengths), " "
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each ``[start, end)`` range as a space-separated string."""
        return self.joined(concat_ranges(starts, ends - starts), ends - starts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_sequences(
    hashes: np.ndarray, offsets: Sequence[int], variant: int = 0
) -> np.ndarray:
    """For each position, hash the words at the given ascending ``offsets`` from it.

    Hashes whose offsets extend past the end of a text are invalid, and the caller must skip them.
    """
    padded = np.concatenate([hashes, np.zeros(offsets[-1], np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined += padded[offset : offset + len(hashes)]
        combined *= np.uint64(HASH_MULTIPLIERS[variant])
    return combined


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of runs in which all ``columns`` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def consecutive_run_key(values: np.ndarray) -> np.ndarray:
    """Return a key for ``find_runs`` that is constant while ``values`` increase by one."""
    return values - np.arange(len(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def unnest(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a column of struct lists into parent row indices followed by one array per field."""
    rows = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return rows, *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )
