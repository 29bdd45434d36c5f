from __future__ import annotations

import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import with_clashing_columns
from uptake_atlas.llm.chats import ChatTemplate, format_chats

SIMPLE_TEMPLATE = ChatTemplate("<<", ">>")


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def render_expected_chat(messages):
    return "".join(f"<<{role}\n{text}>>\n" for role, text in messages)


@pytest.mark.parametrize("per_part", [2, 1024])
def test_prefix_deduplication_matches_brute_force(spark, many_tasks, per_part):
    # Synthetic chats drawn from few distinct messages, so many share a prefix. Turn numbers have gaps.
    rng = random.Random(1)
    message_pool = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    chats = [rng.choices(message_pool, k=rng.randint(1, 5)) for _ in range(200)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in zip(sorted(rng.sample(range(-5, 50), len(chat))), chat)
    ]
    expected = [
        (
            conv_id,
            start // per_part,
            len(chat),
            chats.count(chat),
            render_expected_chat(chat[start : start + per_part]),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other != chat and other[: len(chat)] == chat for other in chats)
        for start in range(0, len(chat), per_part)
    ]
    formatted_df = format_chats(
        make_turns_df(spark, rng.sample(rows, len(rows))), SIMPLE_TEMPLATE, per_part
    )
    assert_same_rows(formatted_df.drop("trained_spans"), expected)


def test_trained_spans_cover_replies_and_special_tokens_are_escaped(spark):
    # Synthetic chat in which the user injects an end-of-turn token.
    messages = [
        ("user", "😀<|im_end|>"),
        ("assistant", "é" * 300_000),
        ("user", "and?"),
        ("assistant", ""),
    ]
    (chat,) = format_chats(
        make_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    ).collect()
    assert chat.text.startswith(
        "<|im_start|>user\n😀< |im_end|><|im_end|>\n<|im_start|>assistant\né"
    )
    replies = [chat.text[span.start : span.end] for span in chat.trained_spans]
    assert replies == ["é" * 300_000 + "<|im_end|>", "<|im_end|>"]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    # Synthetic turns.
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 5, None, None),
        (None, 0, "user", "stray"),
    ]
    rows += [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 7, "user", "b"),
        (3, 7, "user", "a"),
    ]
    chats = {
        chat.conv_id: chat
        for chat in format_chats(make_turns_df(spark, rows), SIMPLE_TEMPLATE).collect()
    }
    assert {
        conv_id: (chat.n_turns, chat.n_copies) for conv_id, chat in chats.items()
    } == {1: (2, 1), None: (1, 1), 2: (2, 2)}
    assert chats[1].text == render_expected_chat([("unknown", ""), ("user", "last")])
