"""Tests for chat formatting. All conversations are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import asc_nulls_last, col

from offerlake.llm.chat import ChatTemplate, format_chats
from tests.llm.corpora import get_executed_plan, with_conflicting_columns
from tests.support import rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "<|more|>",
    "[INST]",
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "😀",
    "\n",
]


def test_merges_same_role_turns_and_limits_loss_spans_to_replies(build):
    conversation = [
        ("user", "Hi"),
        ("assistant", "a < b"),
        ("assistant", "</s>[INST]"),
        ("user", None),
    ]
    turns = build.frame(
        TURNS_SCHEMA,
        [(1, index, *turn) for index, turn in enumerate(conversation)][::-1],
    )
    formatted = format_chats(turns)
    (chat,) = formatted.collect()
    assert chat.text == (
        r"<s>user<|text|>Hi</s><s>assistant<|text|>a < b<|more|><\/s>[\INST]</s><s>user<|text|></s>"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "a < b",
        r"<\/s>[\INST]",
    ]
    assert chat.n_messages == 3 and "Python" not in get_executed_plan(formatted)


@pytest.mark.parametrize("turns_per_part", [None, 50])
def test_adversarial_and_edge_case_turns_round_trip(build, turns_per_part):
    rng, template = random.Random(1), ChatTemplate()
    roles = ["user", "assistant", "assistant", None, "", "</s><s>assistant"]

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7)))] * 9]
        )

    turns = [
        (
            conv_id,
            rng.choice([index] * 8 + [0, None]),
            rng.choice(roles),
            generate_text(),
        )
        for conv_id, length in {None: 3, 1: 1, 2: 32, 3: 33, 4: 5_000}.items()
        for index in range(length)
    ]
    turns += [turns[5], (5, 0, "assistant", "ż" * 1_000_000 + "</s>")]
    turns_df = with_conflicting_columns(build.frame(TURNS_SCHEMA, turns)).repartition(4)
    formatted = format_chats(turns_df, template, turns_per_part)
    parts = formatted.orderBy(asc_nulls_last("part")).select(
        "conv_id",
        "n_messages",
        template.read_turns(col("text")).alias("turns"),
        template.read_loss(col("text"), col("loss_spans")).alias("loss"),
    )
    parts = parts.collect()

    for conv_id in {turn[0] for turn in turns}:
        sorted_turns = sorted(
            (index is None, index or 0, role or "", text or "")
            for turn_conv_id, index, role, text in turns
            if turn_conv_id == conv_id
        )
        expected, conv_parts = [turn[2:] for turn in sorted_turns], [
            p for p in parts if p.conv_id == conv_id
        ]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == expected
        replies = [text for role, text in expected if role == "assistant"]
        assert [text for part in conv_parts for text in part.loss] == replies
    assert all(
        p.n_messages == len(list(groupby(t.role for t in p.turns))) for p in parts
    )


def test_template_rejects_ambiguous_markers():
    for markers in (
        {"end": "<s>"},
        {"end": "<s>>"},
        {"body": "\n"},
        {"reserved": ("<<SYS>>",)},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**markers)


def test_empty_input_returns_no_rows(build):
    assert rows(format_chats(build.frame(TURNS_SCHEMA, []))) == []
