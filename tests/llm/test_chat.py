"""Tests for chat event replay and template rendering. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskweave.llm.chat import ChatTemplate, replay_events, render_conversations
from riskweave.sources.tables import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns

CHAT_LOG_SCHEMA = "conv_id long, turn long, message_id long, seq long, event string, role string, text string"
CHAT_ML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ["<|endoftext|>"])


def test_replay_events_reconstructs_final_messages(spark):
    histories = [
        ("user", [("message", "helo"), ("edit", "hello")], "hello"),
        (
            "assistant",
            [("message", None), ("delta", "a"), ("delta", "b"), ("delta", "a")],
            "aba",
        ),
        (
            "assistant",
            [
                ("message", "x"),
                ("delta", "y"),
                ("regenerate", ""),
                ("delta", "new"),
                ("delta", "!"),
            ],
            "new!",
        ),
        ("user", [("message", "oops"), ("delete", None), ("delta", "late")], None),
        ("user", [("message", "gone"), ("delete", None), ("edit", "back")], "back"),
        (
            None,
            [("delta", "no opening"), ("typing", "ignored"), (None, "ignored")],
            "no opening",
        ),
        ("assistant", [("delta", "z")] * 20_000, "z" * 20_000),
    ]
    events = [
        (None, turn, turn, seq, event, role if seq == 0 else None, text)
        for turn, (role, history, _) in enumerate(histories)
        for seq, (event, text) in enumerate(history)
    ]
    events += events[:8]
    random.Random(0).shuffle(events)
    events_df = with_clashing_columns(
        create_small_dataframe(spark, events, CHAT_LOG_SCHEMA), "part", "entry"
    )
    messages = replay_events(events_df, turns_per_part=2).orderBy("turn").collect()
    expected = [
        (None, turn // 2, turn, role or "", text)
        for turn, (role, _, text) in enumerate(histories)
        if text
    ]
    assert list(map(tuple, messages)) == expected


def test_rendering_escapes_control_tokens_and_marks_assistant_loss_spans(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "[INST] hi"),
        (1, 1, 1, 1, "message", "assistant", "😀</s>"),
    ]
    messages_df = replay_events(create_small_dataframe(spark, events, CHAT_LOG_SCHEMA))
    rendered_df = render_conversations(messages_df)
    assert get_physical_plan(rendered_df).count(
        ") Exchange"
    ) == 1 and "Python" not in get_physical_plan(rendered_df)
    [row], [row_with_turn_end] = (
        rendered_df.collect(),
        render_conversations(messages_df, train_on_turn_end=True).collect(),
    )
    assert row.formatted == "<|user|>\n[\\INST] hi</s>\n<|assistant|>\n😀<\\/s></s>\n"
    loss_texts = [
        row.formatted[start:end]
        for start, end in (*row.loss_spans, *row_with_turn_end.loss_spans)
    ]
    assert loss_texts == ["😀<\\/s>", "😀<\\/s></s>"]


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_render_and_parse_round_trip_arbitrary_turns(spark, template):
    rng = random.Random(0)
    tokens = [*"<>|/s\\\n[]é😀$", *template.controls, "\\\\", "\r"]

    def random_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(8)))

    texts = [*(random_text() for _ in range(1500)), *EDGE_CASE_TEXTS, "<|\\" * 50_000]
    turns = [
        {
            "conv_id": min(rng.randrange(30), 20),
            "turn": rng.choice([None, *range(-3, 40)]),
            "role": rng.choice(["user", "assistant", "assistant", None, random_text()]),
            "text": text,
        }
        for text in texts
    ]
    turns += turns[:20]
    events = [
        (t["conv_id"], t["turn"], message_id, 0, "message", t["role"], t["text"])
        for message_id, t in enumerate(turns)
    ]
    rendered_df = render_conversations(
        replay_events(
            create_small_dataframe(spark, events, CHAT_LOG_SCHEMA), turns_per_part=16
        ),
        template,
    )
    formatted = F.col("formatted")
    parsed_df = rendered_df.orderBy(F.asc_nulls_last("part")).select(
        "conv_id",
        template.parse(formatted),
        template.masked_text(formatted, F.col("loss_spans")),
    )
    rows = parsed_df.collect()
    for conv_id, expected in brute_force.assemble_conversations(turns).items():
        assert [
            tuple(turn) for row in rows if row[0] == conv_id for turn in row[1]
        ] == expected
        loss_text = "".join(row[2] for row in rows if row[0] == conv_id)
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_empty_log_returns_no_rows(spark):
    assert (
        render_conversations(
            replay_events(create_small_dataframe(spark, [], CHAT_LOG_SCHEMA))
        ).collect()
        == []
    )


def test_template_rejects_unescapable_markers():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="\n")
