"""Tests for conversation deduplication. All chat turns are synthetic."""

import random

import pytest

from gapwise.llm.chat import ChatTemplate, find_maximal_conversations

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[", "]", ";")


@pytest.mark.parametrize("part_turns", [2, 4096])
def test_removes_prefix_and_duplicate_conversations(spark, part_turns):
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a"), ("usera", "")]
    chats = {
        conv_id: tuple(rng.choices(messages, k=rng.randint(1, 6)))
        for conv_id in range(400)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in zip(sorted(rng.sample(range(-5, 12), len(chat))), chat)
    ]
    turns_df = spark.createDataFrame(
        rng.sample(rows + rows[::7], len(rows + rows[::7])), TURN_SCHEMA
    )
    expected = {}
    prefixes = {chat[:n] for chat in chats.values() for n in range(len(chat))}
    for chat in set(chats.values()) - prefixes:
        matching_ids = [conv_id for conv_id in chats if chats[conv_id] == chat]
        expected[min(matching_ids)] = len(matching_ids)
    assert dict(find_maximal_conversations(turns_df, part_turns).collect()) == expected
