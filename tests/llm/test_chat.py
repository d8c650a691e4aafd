"""Round-trip tests for prefix-target chat examples. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, get_sample_dir, read_sample_rows
from tests.support.compare import assert_same_rows, group_by_key, collect_rows
from tickloom.llm.chat import (
    TURNS_PER_TASK,
    parse_turns,
    build_prefix_examples,
    extract_trained_text,
)
from tickloom.llm.corpus import read_table
from tickloom.llm.reports import chat_round_trip

CONTROL_FRAGMENTS = [
    *"#\\</:\n ",
    "###",
    "</turn>",
    "turn>",
    ": ",
    "assistant",
    "$1",
    "\U0001f600",
]


def create_conversations_df(spark, rows):
    df = create_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return df.withColumns(
        dict.fromkeys(["turns", "n_turns", "first", "total"], F.lit("extra"))
    )


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) turns of each conversation."""
    turns = sorted(
        (row[0], row[1] is None, row[1], row[2] or "", row[3] or "")
        for row in rows
        if row[0] is not None
    )
    return {
        conv_id: [turn[3:] for turn in group]
        for conv_id, group in group_by_key(turns, lambda turn: turn[0]).items()
    }


def expected_round_trip_digests(rows):
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, trained_text)
        ]
        yield conv_id, len(turns), digests[0], len(trained_text), digests[1]


def make_adversarial_rows():
    rng = Random(0)

    def make_text():
        return "".join(rng.choices(CONTROL_FRAGMENTS, k=rng.randint(0, 8)))

    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 3, None]),
            rng.choice(["user", "assistant", make_text(), None]),
            make_text(),
        )
        for conv_id in range(60)
        for turn in range(rng.randint(1, 12))
    ]
    return [
        *rows,
        *rows[:9],
        (None, 0, "assistant", "a"),
        (70, 0, "assistant", None),
        (70, 1, "user", "#\\" * 200_000),
    ]


def test_loss_mask_selects_only_last_reply(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "é"),
        (1, 2, "assistant", "###"),
        (1, 3, "user", "Bye"),
    ]
    first_example = "### user: Hi</turn>\n### assistant: é</turn>\n"
    expected = [
        (1, 2, False, first_example, 35, 36),
        (1, 3, False, first_example + "### assistant: ##\\#</turn>\n", 59, 63),
    ]
    assert_same_rows(
        build_prefix_examples(create_conversations_df(spark, rows)), expected
    )


@pytest.mark.parametrize("turns_per_task", [3, 64])
def test_examples_parse_back_to_conversation_prefixes(spark, turns_per_task):
    examples = build_prefix_examples(
        create_conversations_df(spark, make_adversarial_rows()),
        turns_per_task=turns_per_task,
    )
    expected = [
        (
            conv_id,
            [{"role": role, "text": text} for role, text in turns[: turn_index + 1]],
            reply,
        )
        for conv_id, turns in group_turns_by_conversation(
            make_adversarial_rows()
        ).items()
        for turn_index, (speaker, reply) in enumerate(turns)
        if speaker == "assistant"
    ]
    assert_same_rows(
        examples.select("conv_id", parse_turns("text"), extract_trained_text()),
        expected,
    )
    for text, n_turns in collect_rows(examples.select("text", "n_turns")):
        assert text.count("###") == text.count("</turn>") == n_turns


def test_round_trip_preserves_unanswered_turns(spark):
    result = chat_round_trip(create_conversations_df(spark, make_adversarial_rows()))
    assert_same_rows(
        (row[:5] for row in collect_rows(result)),
        expected_round_trip_digests(make_adversarial_rows()),
    )


def test_round_trip_at_and_above_turns_per_task_limit(spark):
    lengths = (TURNS_PER_TASK, TURNS_PER_TASK + 1, 3 * TURNS_PER_TASK)
    rows = [
        (n, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for n in lengths
        for turn in range(n)
    ]
    result = chat_round_trip(create_conversations_df(spark, rows))
    assert_same_rows(
        (row[:5] for row in collect_rows(result)), expected_round_trip_digests(rows)
    )


def test_sample_conversations_are_formatted_natively(spark, assert_native):
    result = assert_native(
        chat_round_trip(read_table(spark, get_sample_dir(), "conversations"))
    )
    expected = expected_round_trip_digests(
        read_sample_rows("conversations", "conv_id", "turn", "role", "text")
    )
    assert_same_rows((row[:5] for row in collect_rows(result)), expected)


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(create_conversations_df(spark, [])).isEmpty()
