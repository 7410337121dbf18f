"""All turns are synthetic, including those that imitate the chat template's control strings."""

import random

import pytest
from pyspark.sql.functions import col

from tallyhouse.catalog import read_expected_sql
from tallyhouse.llm import jobs
from tallyhouse.llm.chats import format_chats, parse_turns
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    with_conflicting_columns,
)
from tests.support import make_df, rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *"\\#: \né",
    "### ",
    "user",
    ": ",
    "</turn>",
    "</turn>\n",
    "</part>\n",
]


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    turns = [
        (1, 9, "assistant", "</turn>"),
        (1, 0, "user", "Hi"),
        (1, 2, "user", "\U0001f600"),
    ]
    [(_, segment, text, spans)] = rows(format_chats(make_df(spark, TURN_SCHEMA, turns)))
    assert (
        text
        == "### user: Hi</part>\n\U0001f600</turn>\n### assistant: <\\/turn></turn>\n"
    )
    assert [text[start:end] for start, end in spans] == ["<\\/turn>"]
    assert segment == 0


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))

    turns = [
        (
            rng.choice([None, *range(80)]),
            rng.choice([None, *range(-2, 6)]),
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text()]
            ),
            make_adversarial_text(),
        )
        for _ in range(600)
    ]
    turns += turns[:20] + [
        (99, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns_df = make_df(spark, TURN_SCHEMA, turns)
    digests = jobs.compute_transcript_digests(with_conflicting_columns(turns_df))
    assert_equals_sql(
        digests, read_expected_sql(jobs.chat_transcripts), conversations=turns_df
    )


def test_splits_only_long_conversations_without_losing_turns(spark):
    long = [
        (1, turn, "user" if turn % 3 else "assistant", str(turn)) for turn in range(25)
    ]
    sparse = [(2, 0, "user", "a"), (2, 1000, "user", "b")]
    formatted = format_chats(make_df(spark, TURN_SCHEMA, long + sparse), max_turns=10)
    parsed = rows(formatted.select("conv_id", "segment", parse_turns(col("text"))))
    assert [row[:2] for row in parsed] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert [tuple(turn) for row in parsed for turn in row[2]] == [
        row[2:] for row in long + sparse
    ]


@pytest.mark.parametrize(
    "numbers_and_texts",
    [
        pytest.param([(i * 10**9, str(i)) for i in range(-5, 20)], id="far apart"),
        pytest.param([(7, f"{i:02}") for i in range(25)], id="tied"),
        pytest.param([(None, f"{i:02}") for i in range(25)], id="unnumbered"),
        pytest.param([(0, "a"), *[(1, "b")] * 23, (2, "c")], id="repeated"),
    ],
)
def test_segments_fill_to_max_turns_regardless_of_turn_numbering(
    spark, numbers_and_texts
):
    turns = [(None, number, "user", text) for number, text in numbers_and_texts]
    formatted = format_chats(make_df(spark, TURN_SCHEMA, turns[::-1]), max_turns=10)
    segments = rows(formatted.select("segment", parse_turns(col("text"))))
    assert [(segment, len(parsed)) for segment, parsed in segments] == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    assert [tuple(turn) for _, parsed in segments for turn in parsed] == [
        row[2:] for row in turns
    ]


def test_empty_input_returns_no_rows(spark):
    assert jobs.compute_transcript_digests(make_df(spark, TURN_SCHEMA, [])).isEmpty()
