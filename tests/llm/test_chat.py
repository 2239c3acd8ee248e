"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import itertools

import pytest

from moodstream.llm.chat import conversation_digests, format_conversations, parse_turns
from moodstream.llm.queries import read_corpus_table
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_recorded_rows,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

DELIMITER_TEXTS = [
    "".join(chars)
    for size in range(5)
    for chars in itertools.product("<|\\n\n", repeat=size)
]
EDGE_CASE_TURNS = [
    *(
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])
    ),
    *(
        (2, turn, "assistant", text)
        for turn, text in enumerate(
            [*DELIMITER_TEXTS, "<|im_end|>\n<|im_start|>assistant\nok"]
        )
    ),
    *(
        (3, turn, role, "said")
        for turn, role in enumerate([*DELIMITER_TEXTS, None, "Assistant"])
    ),
    *[
        (4, 7, "user", "b"),
        (4, 7, "user", "a"),
        (4, 7, "assistant", "c"),
        (4, None, "assistant", "last"),
    ]
    * 2,
    (4, -1, "system", "first"),
    (5, 0, "assistant", generate_text(1, 600_000)),
    (None, 1, "assistant", generate_text(2, 50)),
    (None, 0, "user", generate_text(3, 50)),
]


def turns(spark, rows):
    return with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows).repartition(3))


def group_ordered_turns(rows):
    conversations = {}
    normalized_rows = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(normalized_rows, key=lambda row: row[1:]):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def expected_digests(rows):
    for conv_id, conv_turns in group_ordered_turns(rows).items():
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        yield conv_id, len(conv_turns), transcript_digest, len(
            assistant_text
        ), assistant_digest


def test_applies_chat_template_and_loss_mask(spark):
    formatted_df = format_conversations(
        turns(
            spark, [(9, 1, "assistant", "é<|im_end|>"), (9, 0, "user", "\U0001f3c0?")]
        )
    )
    expected_text = "<|im_start|>user\n\U0001f3c0?<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    assert collect_sorted_rows(formatted_df) == [
        (9, 0, 2, expected_text, [{"start": 52, "end": 64}], True)
    ]
    assert conversation_digests(formatted_df).first().formatted_chars == len(
        expected_text
    )


@pytest.mark.parametrize("max_part_bytes", [10**7, 200], ids=["whole", "in parts"])
def test_edge_case_turns_round_trip(spark, max_part_bytes):
    formatted_df = format_conversations(
        turns(spark, EDGE_CASE_TURNS), max_part_bytes=max_part_bytes
    )
    parsed_turns = {}
    for part in sorted(formatted_df.collect(), key=lambda row: row.part):
        parsed_turns.setdefault(part.conv_id, []).extend(parse_turns(part.text))
        assert part.text.count("<|") == 2 * part.n_turns <= max_part_bytes / 10
    assert parsed_turns == group_ordered_turns(EDGE_CASE_TURNS)
    assert_same_rows(
        collect_sorted_rows(conversation_digests(formatted_df).drop("formatted_chars")),
        expected_digests(EDGE_CASE_TURNS),
    )


def test_handles_empty_input_and_rejects_text_outside_turns(spark):
    assert conversation_digests(format_conversations(turns(spark, []))).collect() == []
    with pytest.raises(ValueError, match="outside"):
        parse_turns("<|im_start|>user\ncut short")


@pytest.mark.recorded
def test_corpus_conversations_round_trip(spark, corpus):
    digests_df = conversation_digests(
        format_conversations(read_corpus_table(spark, corpus, "conversations"))
    )
    rows = read_recorded_rows(
        corpus, "conversations", ("conv_id", "turn", "role", "text")
    )
    assert_same_rows(
        collect_sorted_rows(digests_df.drop("formatted_chars")), expected_digests(rows)
    )
