"""Token counting with a linear-time longest-match automaton (Song et al., "Fast WordPiece", 2021).

Greedy WordPiece tokenisation repeatedly takes the longest matching piece, which needs backtracking.
Here each node of the vocabulary trie stores how many pieces to emit on a mismatch and which node
to resume from. Each byte is read once, and the pieces are counted without being constructed.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.words import TokenizedTexts, map_text_batches

# Bounds the size of the broadcast automaton, which has at most one node per vocabulary byte.
MAX_VOCABULARY_BYTES = 8_000_000

# Prefix of word-initial pieces. All other pieces are continuations.
WORD_START = b" "

_ROOT, _STUCK = 0, -1


class WordPieceAutomaton(NamedTuple):
    """A trie storing each node's children by byte, failure link and failure pop count."""

    children: list[dict[int, int]]
    failure: list[int]
    popped: list[int]

    @classmethod
    def compile(cls, vocabulary: Iterable[bytes]) -> WordPieceAutomaton:
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in vocabulary:
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        failure = [_STUCK] * len(children)
        popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], popped[node] = _ROOT, 1
                    continue
                fallback = failure[parent]
                pop_count = popped[parent]
                while fallback != _STUCK and byte not in children[fallback]:
                    fallback, pop_count = (
                        failure[fallback],
                        pop_count + popped[fallback],
                    )
                if fallback != _STUCK:
                    failure[node], popped[node] = children[fallback][byte], pop_count
        return cls(children, failure, popped)

    def count(self, word: bytes) -> int:
        """Count the greedy pieces in ``word``, returning 0 if it cannot be tokenised."""
        children, failure, popped = self
        node, piece_count = _ROOT, 0
        for byte in WORD_START + word:
            while byte not in children[node]:
                node, piece_count = failure[node], piece_count + popped[node]
                if node == _STUCK:
                    return 0
            node = children[node][byte]
        while node > _ROOT:
            node, piece_count = failure[node], piece_count + popped[node]
        return piece_count if node == _ROOT else 0


def read_vocabulary(path: str) -> list[bytes]:
    """Read pieces from a ``.tiktoken`` rank file or a list with ``##`` continuation prefixes."""
    lines = [line for line in Path(path).read_bytes().splitlines() if line]
    if str(path).endswith(".tiktoken"):
        return [base64.b64decode(line.split()[0]) for line in lines]
    return [line[2:] if line.startswith(b"##") else WORD_START + line for line in lines]


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Count words (``n_words``) and greedy WordPiece tokens (``n_tokens``) per ``doc_id``.

    A word that cannot be tokenised counts as one token and is included in ``n_unknown``. Word
    length is unlimited. Null and empty texts yield zeros. Rows are deduplicated by id, keeping the
    maximum text value. Rows with a null id and all other columns are ignored.
    """
    vocabulary = list(vocabulary)
    if sum(map(len, vocabulary)) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"a vocabulary may have at most {MAX_VOCABULARY_BYTES} bytes")
    tables = docs.sparkSession.sparkContext.broadcast(
        tuple(WordPieceAutomaton.compile(vocabulary))
    )
    return map_text_batches(
        select_texts(docs),
        partial(_count_batch_tokens, tables=tables),
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )


def _count_batch_tokens(batch: pa.RecordBatch, tables: Broadcast) -> tuple:
    words = TokenizedTexts(batch["text"])
    automaton = WordPieceAutomaton(*tables.value)
    piece_counts = np.fromiter(map(automaton.count, words.spellings()), np.int64)[
        words.ids
    ]
    unknown_counts = words.sum_per_text(piece_counts == 0).astype(np.int64)
    token_counts = words.sum_per_text(piece_counts).astype(np.int64) + unknown_counts
    return batch["doc_id"], words.counts, token_counts, unknown_counts
