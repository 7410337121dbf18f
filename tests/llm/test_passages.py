import random

import pytest

from tallyhouse.llm import passages
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    replace_words,
    make_documents,
    prose,
    text_of,
    with_edge_case_rows,
    split_words,
)
from tests.support import rows


def assert_equals_brute_force(docs, window):
    seen, expected = set(), []
    for doc_id, text in rows(select_texts(docs)):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append(
            (doc_id, deduplicated_text, len(words), len(removed), sorted(removed))
        )
    result = [
        (*row, [pos for span in removed_spans for pos in range(*span)])
        for *row, removed_spans in rows(remove_repeated_passages(docs, window))
    ]
    assert result == expected
    return {doc_id: n_removed for doc_id, _, _, n_removed, _ in result}


def test_removes_later_occurrences_across_repetition_patterns(spark):
    shared = prose(1, 60)
    long_doc = prose(2, 30_000)
    huge_words = ["y" * 300_000, *prose(3, 19)]
    texts = [
        text_of(prose(4, 30), shared, prose(5, 30)),
        "\n\t ".join(shared),
        text_of(prose(6, 5), shared[:19], prose(7, 5), shared[30:50]),
        text_of(replace_words(shared, [25])),
        text_of(["again"] * 50),
        text_of(prose(8, 7) * 9),
        text_of(long_doc),
        text_of(long_doc[10_000:], long_doc[:500]),
        text_of(huge_words),
        text_of(huge_words, ["z" * 300_000], huge_words[1:]),
    ]
    removed_counts = assert_equals_brute_force(
        with_edge_case_rows(make_documents(spark, texts)), 20
    )
    assert [removed_counts[i] for i in range(10)] == [
        0,
        60,
        20,
        59,
        49,
        56,
        0,
        20_500,
        0,
        20,
    ]


@pytest.mark.parametrize("window", [1, 7])
def test_small_chunk_sizes_do_not_change_results(spark, monkeypatch, window):
    for name, limit in {
        "WINDOWS_PER_STRETCH": 9,
        "WORDS_PER_SHARD": 30,
        "EXCERPTS_PER_TASK": 20,
        "CHARACTERS_PER_AUTOMATON": 200,
    }.items():
        monkeypatch.setattr(passages, name, limit)
    rng = random.Random(window)
    texts = [
        text_of(rng.choices(["a", "b", "ab"], k=rng.randrange(90))) for _ in range(60)
    ]
    assert_equals_brute_force(make_documents(spark, texts + texts[:1] * 40), window)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
