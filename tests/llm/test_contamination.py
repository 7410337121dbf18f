import random
from itertools import combinations

import pytest

from tallyhouse.llm.contamination import OverlapRule, decontaminate, flag_contamination
from tests.llm.corpora import (
    replace_words,
    make_documents,
    prose,
    text_of,
    with_edge_case_rows,
)
from tests.support import make_df, rows

BENCHMARK_TEXT = prose(1, 40)


def make_benchmark(spark, *items):
    return make_df(spark, "item_id bigint, text string", items)


def get_flagged_doc_ids(docs, items):
    return [
        doc_id
        for doc_id, flagged, *_ in rows(flag_contamination(docs, items))
        if flagged
    ]


def test_flags_two_substitutions_at_any_position_but_not_three(spark):
    positions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        text_of(prose(2, 9), replace_words(BENCHMARK_TEXT[5:18], p), prose(3, 9))
        for p in positions
    ]
    assert get_flagged_doc_ids(
        make_documents(spark, texts),
        make_benchmark(spark, (1, text_of(BENCHMARK_TEXT))),
    ) == list(range(78))


def test_flags_match_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    samples = [rng.choices("abc", k=rng.randrange(13, 45)) for _ in range(98)]
    items, texts = samples[:8], samples[8:]

    def ngrams(words):
        return [words[start : start + 13] for start in range(len(words) - 12)]

    item_ngrams = [ngram for item in items for ngram in ngrams(item)]
    expected = [
        doc_id
        for doc_id, words in enumerate(texts)
        if any(
            sum(a != b for a, b in zip(x, y)) <= 2
            for x in ngrams(words)
            for y in item_ngrams
        )
    ]
    docs = make_documents(spark, map(text_of, texts))
    assert 10 < len(expected) < 80
    assert (
        get_flagged_doc_ids(
            docs, make_benchmark(spark, *enumerate(map(text_of, items)))
        )
        == expected
    )


def test_locates_overlaps_despite_edge_case_rows_casing_and_punctuation(spark):
    short_item = prose(4, 9)
    too_short_item = prose(5, 7)
    texts = [
        text_of(prose(6, 50_000), BENCHMARK_TEXT),
        ",\n - ".join(BENCHMARK_TEXT[:20]).upper(),
        text_of(["before"], short_item, ["after"]),
        text_of(replace_words(short_item, [8]), too_short_item),
    ]
    items = [
        (7, BENCHMARK_TEXT),
        (8, BENCHMARK_TEXT),
        (None, short_item),
        (9, too_short_item),
        (10, []),
    ]
    items = make_benchmark(
        spark, *((i, text_of(words)) for i, words in items), (11, None)
    )
    docs = with_edge_case_rows(make_documents(spark, texts))
    result = rows(flag_contamination(docs, items))
    assert len(result) == 12
    assert [row for row in result if row[1]] == [
        (0, True, 1, 40, 50_000, 7),
        (1, True, 1, 20, 0, 7),
        (2, True, 1, 9, 1, None),
    ]
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs, "doc_id") == [row[:1] for row in result if not row[1]]


def test_empty_tables_flag_nothing(spark):
    assert (
        get_flagged_doc_ids(
            make_documents(spark, [text_of(BENCHMARK_TEXT)]), make_benchmark(spark)
        )
        == []
    )
    assert (
        get_flagged_doc_ids(
            make_documents(spark, []),
            make_benchmark(spark, (1, text_of(BENCHMARK_TEXT))),
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))
