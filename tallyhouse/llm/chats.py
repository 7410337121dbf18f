r"""Chat formatting with a loss mask, using only native Spark expressions.

A conversation is formatted as::

    ### user: First question</part>
    A follow-up</turn>
    ### assistant: The answer</turn>

Consecutive turns with the same role share a header. In roles and texts, backslashes are doubled
and delimiters are escaped with a backslash, as in ``<\/turn>``. This prevents turn injection and
allows the turns to be parsed back losslessly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tallyhouse.llm.steps import materialize_range_slices, with_prefix_sum
from tallyhouse.operators import skew

ROLE_START, ROLE_END, PART_END, TURN_END = "### ", ": ", "</part>\n", "</turn>\n"

# Escaping inserts a backslash after each backslash and after the first character of each delimiter.
_TEXT_ESCAPE_PATTERN = r"\\|#(?=##)|<(?=/part>|/turn>)"
_ROLE_ESCAPE_PATTERN = _TEXT_ESCAPE_PATTERN + "|:(?= )"


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", max_turns: int = 1024
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows as conversation transcripts.

    Returns ``conv_id``, ``segment``, the formatted ``text`` and the ``loss_spans`` covering the
    text of ``trained_role``, as zero-based, end-exclusive code point offsets. Each conversation
    produces one row, segment 0. Conversations longer than ``max_turns`` rows are split into
    well-formed segments of up to that size, regardless of turn numbering, so that no task has to
    hold the whole conversation.

    Every row is a turn, including duplicates. Ties on turn number are broken by role and text, and
    null turn numbers sort last. A null role or text is treated as empty, rows with a null
    ``conv_id`` form one conversation, and other columns are ignored.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    formatted_parts = transform(
        "parts", lambda part: concat(part.before, part.text, part.after)
    )
    return (
        _collect_segments(turns.select("conv_id", turn.alias("turn")), max_turns)
        .withColumn(
            "parts", _build_parts(_merge_same_role(sort_array("turns")), trained_role)
        )
        .select(
            "conv_id",
            "segment",
            array_join(formatted_parts, "").alias("text"),
            _compute_loss_spans(col("parts")).alias("loss_spans"),
        )
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a formatted transcript back into the ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role = substring_index(message, ROLE_END, 1)
        body = substr(message, F.length(role) + len(ROLE_END) + 1)
        role = _unescape(substr(role, lit(len(ROLE_START) + 1)))
        return transform(
            split(body, PART_END),
            lambda text: struct(role.alias("role"), _unescape(text).alias("text")),
        )

    return flatten(
        transform(array_remove(split(transcript, TURN_END), ""), parse_message)
    )


def extract_trained_text(transcript: Column, loss_spans: Column) -> Column:
    """Return the text in ``loss_spans``, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(substr(transcript, span.start + 1, span.end - span.start))

    return array_join(transform(loss_spans, extract_span), "")


def _collect_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect a ``turns`` array per conversation and ``segment``."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_turns = turns.withColumn("key", struct("conv_id"))
    skewed_keys = skew.find_skewed_keys(keyed_turns, "key", max_turns)
    unskewed_turns = (
        turns
        if skewed_keys is None
        else keyed_turns.join(skewed_keys, "key", "left_anti")
    )
    single_segments = unskewed_turns.groupBy("conv_id").agg(
        lit(0).cast("bigint").alias("segment"), collect_list("turn").alias("turns")
    )
    if skewed_keys is None:
        return single_segments
    return single_segments.unionByName(
        _split_conversations(
            keyed_turns.join(skewed_keys, "key", "left_semi"), max_turns
        )
    )


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into segments by turn rank, computed with a distributed prefix sum.

    Range partitioning cannot separate identical turns, so they are collapsed into one row with a
    ``copies`` count.
    """
    turn_counts = turns.groupBy("key", "turn").agg(count("*").alias("copies"))
    range_slices = materialize_range_slices(turn_counts, "key", "turn")
    start = col("before")
    end = expr("before + copies")
    segment_start = col("segment") * max_turns
    first_segment, last_segment = (
        call_function("div", rank, lit(max_turns)) for rank in (start, end - 1)
    )
    copies_in_segment = least(end, segment_start + max_turns) - greatest(
        start, segment_start
    )
    return (
        with_prefix_sum(range_slices, ["key"], ["turn"], col("copies"))
        .withColumn("segment", explode(sequence(first_segment, last_segment)))
        .select(
            "key.conv_id",
            "segment",
            "turn",
            copies_in_segment.cast("int").alias("copies"),
        )
        .repartition("conv_id", "segment")
        .groupBy("conv_id", "segment")
        .agg(flatten(collect_list(array_repeat("turn", col("copies")))).alias("turns"))
    )


def _merge_same_role(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (``role``, ``texts``) messages."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))

        def append_message(preceding: Column, texts: Column) -> Column:
            return array_append(
                preceding, struct(turn.role.alias("role"), texts.alias("texts"))
            )

        all_but_last = F.slice(messages, 1, size(messages) - 1)
        with_merged_turn = append_message(
            all_but_last, array_append(last_message.texts, turn.text)
        )
        with_new_message = append_message(messages, array(turn.text))
        return when(last_message.role == turn.role, with_merged_turn).otherwise(
            with_new_message
        )

    empty_messages = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty_messages, add_turn)


def _build_parts(messages: Column, trained_role: str) -> Column:
    """Build each turn's escaped ``text``, ``before`` and ``after`` markup, and ``trained`` flag."""

    def build_message_parts(message: Column) -> Column:
        header = concat(
            lit(ROLE_START), _escape(message.role, _ROLE_ESCAPE_PATTERN), lit(ROLE_END)
        )
        last_index = size(message.texts) - 1
        return transform(
            message.texts,
            lambda text, index: struct(
                when(index == 0, header).otherwise("").alias("before"),
                _escape(text, _TEXT_ESCAPE_PATTERN).alias("text"),
                when(index == last_index, TURN_END).otherwise(PART_END).alias("after"),
                (message.role == trained_role).alias("trained"),
            ),
        )

    return flatten(transform(messages, build_message_parts))


def _compute_loss_spans(parts: Column) -> Column:
    def build_state(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def add_part(acc: Column, part: Column) -> Column:
        start = acc.length + F.length(part.before)
        end = start + F.length(part.text)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return build_state(
            end + F.length(part.after),
            when(part.trained, updated_spans).otherwise(acc.spans),
        )

    initial_state = build_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(parts, initial_state, add_part, lambda acc: acc.spans)


def _escape(text: Column, pattern: str) -> Column:
    return regexp_replace(text, pattern, r"$0\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")
