import os

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm import jobs
from tallyhouse.llm.tokens import WordPieceAutomaton, count_tokens, read_vocabulary
from tests.llm.corpora import make_documents, with_edge_case_rows, split_words
from tests.support import rows

WORD_STRATEGY = st.text("abc", min_size=1, max_size=5)


def count_greedy_tokens(word: bytes, vocabulary: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (n for n in range(len(remaining), 0, -1) if remaining[:n] in vocabulary), 0
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(deadline=None, max_examples=300)
@given(
    st.sets(WORD_STRATEGY),
    st.sets(WORD_STRATEGY),
    st.lists(st.text("abc", min_size=1, max_size=14)),
)
def test_automaton_counts_match_greedy_reference(prefixes, continuations, words):
    for base_pieces in ({" a"}, {" ", "a", "b", "c"}):
        vocabulary = {
            piece.encode()
            for piece in {f" {prefix}" for prefix in prefixes}
            | continuations
            | base_pieces
        }
        automaton = WordPieceAutomaton.compile(vocabulary)
        for word in map(str.encode, words):
            assert automaton.count(word) == count_greedy_tokens(word, vocabulary)


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocabulary = [
        "[UNK]",
        "un",
        "unable",
        "a",
        "##a",
        "##ab",
        "##able",
        "##b",
        "##le",
        "##é",
        "é",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), encoding="utf-8")
    tokenizer = Tokenizer(
        models.WordPiece({piece: i for i, piece in enumerate(vocabulary)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = ["unable unab unabl\naable", "ééab able unabable", "zzz"]
    token_counts = count_tokens(
        make_documents(spark, texts), read_vocabulary(tmp_path / "vocab.txt")
    )
    expected = [tokenizer.encode(text).tokens for text in texts]
    assert [row[2:] for row in rows(token_counts)] == [
        (len(x), x.count("[UNK]")) for x in expected
    ]


def test_job_matches_greedy_reference_on_public_vocabulary(spark, sample):
    vocabulary = set(
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    )
    expected = [
        (
            doc["doc_id"],
            sum(
                count_greedy_tokens(word.encode(), vocabulary)
                for word in split_words(doc["text"])
            ),
        )
        for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    assert rows(jobs.token_counts(spark, sample), "doc_id", "n_tokens") == sorted(
        expected
    )


def test_count_tokens_handles_edge_case_rows(spark):
    token_counts = rows(
        count_tokens(
            with_edge_case_rows(make_documents(spark, [])), [b" x", b"xxx", b" one"]
        )
    )
    assert token_counts == [
        (-7, 1, 23_334, 0),
        (-6, 3, 3, 3),
        (-5, 1, 1, 1),
        (-4, 1, 1, 0),
        *((doc_id, 0, 0, 0) for doc_id in (-3, -2, -1)),
        (2**62, 1, 1, 1),
    ]
    assert count_tokens(make_documents(spark, []), []).isEmpty()
