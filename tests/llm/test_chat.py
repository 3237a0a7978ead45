"""Tests for chat formatting. All chat turns are synthetic."""

import random

from ordermart.llm.chat import ChatTemplate, format_chats
from tests.compare import assert_same_rows
from tests.llm.corpus import table

SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(opening="", separator=":", closing=";", defused=())


def test_prefix_deduplication_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    turn_choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {n: rng.choices(turn_choices, k=rng.randint(1, 4)) for n in range(150)}
    rows = [
        (n, 3 * i + n % 2, *turn)
        for n, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    expected = []
    for conv_id, chat in chats.items():
        duplicate_ids = [other_id for other_id in chats if chats[other_id] == chat]
        if conv_id == duplicate_ids[0] and not any(
            len(c) > len(chat) and c[: len(chat)] == chat for c in chats.values()
        ):
            expected.append(
                (
                    conv_id,
                    len(duplicate_ids),
                    len(chat),
                    "".join(f"{role}:{text};" for role, text in chat),
                )
            )
    formatted_df = format_chats(table(spark, rows, SCHEMA), MINIMAL_TEMPLATE)
    assert_same_rows(
        formatted_df.select("conv_id", "n_copies", "n_turns", "text"), expected
    )


def test_loss_spans_cover_assistant_turns_and_special_tokens_are_escaped(spark):
    rows = [(1, 0, "user", "Hi 🙂<|im_end|>"), (1, 1, "assistant", "Héllo")]
    rows += [(1, 2, "user", "?"), (1, 3, "assistant", "")]
    (chat,) = format_chats(table(spark, rows, SCHEMA)).collect()
    assert chat.text.startswith(
        "<|im_start|>user\nHi 🙂<| im_end|><|im_end|>\n<|im_start|>assistant\nHéllo<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Héllo<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "x"),
        (1, None, None, None),
        (None, 0, "user", "y" * 200_000),
    ]
    rows += [
        (n, 0, "user", text) for n, texts in ((2, "pq"), (3, "qp")) for text in texts
    ]
    rows += [(n, turn, "user", "z") for n in (4, 5) for turn in range(n)]
    chats = format_chats(
        table(spark, rows, SCHEMA), MINIMAL_TEMPLATE, part_turns=3
    ).collect()
    actual = {(chat.conv_id, chat.part): (chat.n_copies, chat.text) for chat in chats}
    assert actual.pop((2, 0)) in [(2, "user:p;user:q;"), (2, "user:q;user:p;")]
    assert actual == {
        (1, 0): (1, "unknown:;user:x;"),
        (None, 0): (1, f"user:{'y' * 200_000};"),
        (5, 0): (1, "user:z;" * 3),
        (5, 1): (1, "user:z;" * 2),
    }
