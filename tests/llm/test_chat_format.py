"""Tests for formatting and parsing conversations. All chat turns here are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col

from clickrank.llm import chat_format
from clickrank.llm.chat_format import format_chats, parse_turns
from clickrank.llm.queries import chat_digests
from tests.comparing import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        (2, "assistant", "🙂 Yes"),
        (0, "user", "1 < 2?"),
        (1, "user", "Be brief."),
        (3, "assistant", "&"),
    ]
    rows = [(1, *turn) for turn in turns]
    chat = format_chats(table(spark, rows, TURNS_SCHEMA)).first()
    assert chat.formatted == (
        '<turn role="user">1 &lt; 2?<break/>Be brief.</turn>\n<turn role="assistant">🙂 Yes<break/>&amp;</turn>\n'
    )
    assert chat.n_blocks == 2
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["🙂 Yes", "&amp;"]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    special_tokens = [
        chat_format.OPEN,
        chat_format.OPENED,
        chat_format.BREAK,
        chat_format.CLOSE,
        "&lt;",
        "&amp;",
        "\\",
        '"',
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(special_tokens, k=3)) for _ in range(40)),
    ]
    roles = ["user", "assistant", "assistant", None, '">', "<assistant>"]
    rows = [
        tuple(map(rng.choice, ([None, *range(60)], [None, *range(6)], roles, texts)))
        for _ in range(400)
    ]
    rows += rows[:30] + [(70, 0, "assistant", "<long> " * 200_000)]
    rows += [(71, turn, rng.choice(roles), f"turn {turn}") for turn in range(1500)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = (row[1:] for row in rows if row[0] == conv_id)
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    digests = chat_digests(with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)))
    assert_rows(digests.drop("formatted_chars", "n_blocks"), expected)


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(7)]
    parts = format_chats(table(spark, rows, TURNS_SCHEMA), turns_per_row=3)
    texts = parts.select("part", parse_turns(col("formatted"))["text"])
    assert_rows(texts, [(0, ["0", "1", "2"]), (1, ["3", "4", "5"]), (2, ["6"])])


def test_blocks_span_parts_and_turn_number_gaps(spark):
    roles = ["user"] * 5 + ["assistant", "user", "assistant", "assistant"]
    steps = {1: 1, None: 1_000_000}
    rows = [
        (conv_id, step * turn, role, str(turn))
        for conv_id, step in steps.items()
        for turn, role in enumerate(roles)
    ]
    parts = sorted(
        format_chats(table(spark, rows, TURNS_SCHEMA), turns_per_row=2).collect(),
        key=lambda part: part.part,
    )
    for conv_id in steps:
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert "".join(part.formatted for part in conv_parts) == (
            '<turn role="user">0<break/>1<break/>2<break/>3<break/>4</turn>\n<turn role="assistant">5</turn>\n'
            '<turn role="user">6</turn>\n<turn role="assistant">7<break/>8</turn>\n'
        )
        assert [part.n_blocks for part in conv_parts] == [1, 0, 1, 2, 0]
        assert [
            part.formatted[start : start + length]
            for part in conv_parts
            for start, length in part.loss_spans
        ] == ["5", "7", "8"]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    turns = table(spark, [(1, 0, "user", "hello")], TURNS_SCHEMA)
    assert get_physical_plan(format_chats(turns)).count("Exchange") == 1
    assert not any(
        keyword in get_physical_plan(chat_digests(turns))
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(chat_digests(table(spark, [], TURNS_SCHEMA)))
