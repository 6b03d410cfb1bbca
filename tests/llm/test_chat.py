"""Test chat snapshot deduplication against a brute-force comparison. All turns are synthetic."""

import random

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table
from tillscope.llm.chat import ChatTemplate, format_chats, get_maximal_conversations

BRACKET_TEMPLATE = ChatTemplate("[", "]", ";")


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


@pytest.mark.parametrize("turns_per_part", [2, 100])
def test_only_maximal_conversations_are_rendered(spark, turns_per_part):
    rng = random.Random(23)
    turn_choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    conversations = {
        conv_id: tuple(rng.choices(turn_choices, k=rng.randint(1, 5)))
        for conv_id in range(150)
    }
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    prefixes = {
        turns[:length]
        for turns in conversations.values()
        for length in range(len(turns))
    }
    expected = []
    for turns in set(conversations.values()) - prefixes:
        conv_ids = [
            conv_id
            for conv_id, other_turns in conversations.items()
            if other_turns == turns
        ]
        for part, start in enumerate(range(0, len(turns), turns_per_part)):
            text = "".join(
                f"[{role}]{text};" for role, text in turns[start:][:turns_per_part]
            )
            expected.append((conv_ids[0], part, len(turns), len(conv_ids), text))
    rng.shuffle(rows)
    result_df = format_chats(
        make_turns_df(spark, rows), BRACKET_TEMPLATE, turns_per_part=turns_per_part
    )
    assert_rows_equal(result_df.drop("loss_spans"), expected)


def test_edge_case_turns_and_loss_spans(spark):
    long_text = "é\U0001f600" * 200_000
    rows = [
        *(
            (1, None, "assistant", "last"),
            (1, 0, None, None),
            (1, 5, "assistant", long_text),
        ),
        *[(None, 0, "user", "")] * 2,
    ]
    null_id_row, valid_id_row = collect_rows(
        format_chats(make_turns_df(spark, rows)).orderBy("conv_id")
    )
    assert null_id_row == (None, 0, 1, 1, "<|im_start|>user\n<|im_end|>\n", [])
    text, spans = valid_id_row[-2:]
    assert text.startswith("<|im_start|>unknown\n<|im_end|>\n<|im_start|>assistant\né")
    span_texts = [text[span["start"] : span["end"]] for span in spans]
    assert span_texts == [f"{long_text}<|im_end|>\n", "last<|im_end|>\n"]


def test_tied_turns_sort_deterministically_and_role_text_pairs_do_not_collide(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 9, "user", "y"),
        (2, 9, "user", "x"),
    ]
    rows += [(3, 0, "a:", "b"), (4, 0, "a", ":b")]
    assert_rows_equal(
        get_maximal_conversations(make_turns_df(spark, rows)),
        [(1, 2, 2), (3, 1, 1), (4, 1, 1)],
    )


def test_empty_input_returns_no_chats(spark):
    assert format_chats(make_turns_df(spark, [])).isEmpty()
