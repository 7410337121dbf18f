"""Multi-index hashing for small-alphabet signatures (after Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tallyhouse.llm.words import HASH_MULTIPLIERS


@dataclass(frozen=True)
class HammingIndex:
    """Hamming distance index that splits signatures into ``chunks`` of ``chunk_size`` symbols.

    If two signatures differ in at most ``max_distance`` symbols, then by the pigeonhole principle
    some chunk has at most ``chunk_errors`` mismatches. Each choice of that many positions in a
    chunk defines a probe, whose key is a hash of the chunk's remaining symbols. Every such pair
    therefore shares at least one probe key.
    """

    chunks: int = 32
    chunk_size: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def probes(self) -> np.ndarray:
        """Return the signature positions that must match for each probe."""
        match_offsets = np.array(
            list(
                combinations(
                    range(self.chunk_size), self.chunk_size - self.chunk_errors
                )
            )
        )
        return np.concatenate(
            [match_offsets + chunk * self.chunk_size for chunk in range(self.chunks)]
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the hash key for each signature and probe."""
        probes = self.probes()
        keys = np.zeros((len(signatures), len(probes)), np.uint64)
        for positions in probes.T:
            keys = (keys + signatures[:, positions].astype(np.uint64)) * np.uint64(
                HASH_MULTIPLIERS[0]
            )
        return keys.view(np.int64) + np.arange(len(probes))

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the (``left``, ``right``) pairs within ``max_distance``."""
        mismatches = left[:, None, :] != right[None, :, :]
        return (
            mismatches.view(np.uint8).sum(axis=2, dtype=np.uint16) <= self.max_distance
        )
