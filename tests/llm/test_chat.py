"""Tests for chat formatting round trips, loss masking and the state machine, on synthetic turns."""

from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from hirevault.llm.chat import (
    CHATML,
    format_conversations,
    parse_turns,
    validate_conversations,
)
from hirevault.llm.queries import chat_digests
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = [
    *CHATML.control_strings,
    "<",
    "|im_end|>",
    "<\\|im_end|>",
    "\\",
    "\n",
    "$1",
    "😀",
    "a",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = Random(13)

    def make_random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (turn, rng.choice(["assistant", make_random_text()]), make_random_text())
            for turn in range(1 + conv_id % 5)
        ]
        for conv_id in range(80)
    }
    conversations[80] = [
        (0, "user", "\\<" * 100_000),
        (1, "assistant", "long " * 100_000),
    ]
    conversations[None] = [
        (0, None, None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
    ]
    conversations[None] += [
        (1, "assistant", "b"),
        (1, "user", "a"),
        (None, "assistant", "last"),
    ]
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    turns = table(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))).selectExpr(
        "*", "1 AS segments"
    )
    assert_same_rows([row[:5] for row in chat_digests(turns).collect()], expected)


def test_template_controls_delimiters_and_loss_mask(spark):
    template = replace(
        CHATML,
        turn_start="[[",
        role_end=":",
        turn_end="]]",
        control_strings=("[[", "]]"),
    )
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, 0, "user", "[[[x]"), (1, 1, "assistant", "ok")]
    )
    formatted_df = format_conversations(turns_df, replace(template, loss_on_end=True))
    [row] = formatted_df.selectExpr(
        "*", f"{parse_turns('text', template)} AS turns"
    ).collect()
    assert row.text == "[[user:[\\[\\[x]]][[assistant:ok]]"
    assert [segment.text for segment in row.segments if segment.loss] == ["ok", "]]"]
    assert list(map(tuple, row.turns)) == [("user", "[[[x]"), ("assistant", "ok")]


@pytest.mark.parametrize("block_turns", [2, 1024])
def test_validation_matches_reference_state_machine_on_all_short_sequences(
    spark, block_turns
):
    roles = ("system", "user", "assistant", "tool", None)
    sequences = [
        sequence for size in range(1, 6) for sequence in product(roles, repeat=size)
    ]
    expected = []
    for conv_id, sequence in enumerate(sequences):
        state, first_invalid = "start", None
        for turn, role in enumerate(sequence):
            if state and not (state := CHATML.transitions[state].get(role)):
                first_invalid = turn
        expected.append(
            (
                conv_id,
                len(sequence),
                first_invalid,
                first_invalid is None,
                state == "answered",
            )
        )
    rows = [
        (conv_id, turn, role, "")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    validated_df = validate_conversations(
        table(spark, TURNS_SCHEMA, rows), block_turns=block_turns
    )
    assert_same_rows(validated_df.collect(), expected)


@pytest.mark.parametrize(
    "fault",
    [{"final_states": ("nowhere",)}, {"turn_end": "\n\n"}, {"control_strings": ("<",)}],
)
def test_rejects_invalid_template(fault):
    with pytest.raises(ValueError):
        replace(CHATML, **fault)
