"""Convert chat event logs to training text with a loss mask, using only built-in DataFrame functions.

A log has one row per event: ``conv_id``, ``turn`` (the message's position in the conversation), ``message_id``,
``seq``, ``event``, ``role`` and ``text``. The event types are:

- ``message`` creates a message with its role and initial text;
- ``delta`` appends streamed text;
- ``edit`` and ``regenerate`` replace all previous text, and may be followed by deltas;
- ``delete`` removes the message, unless a later event replaces it.

Conversations are split into parts of ``turns_per_part`` turn numbers, so no task has to hold an unbounded one.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.expressions import extract_substrings, let, prefix_scan, make_span
from riskweave.llm.frames import text_or_empty

_REPLACING_EVENTS = ("message", "edit", "regenerate")


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format: ``role_start``, role, ``role_end``, newline, text, ``turn_end``, newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker
    and ``reserved`` token. This prevents text from injecting a turn, and ``unescape`` restores the original exactly.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        token_start_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(
            F.replace(text, F.lit("\\"), F.lit("\\\\")), token_start_pattern, r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped (role, text) turns."""
        start, end, turn_end = (
            re.escape(marker)
            for marker in (self.role_start, self.role_end, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){start}(.*?){end}\n(.*?){turn_end}\n")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, unescaped and concatenated."""
        return F.array_join(
            F.transform(
                extract_substrings(formatted, loss_spans),
                lambda text: self.unescape(text),
            ),
            "",
        )


def replay_events(events: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Replay an event log and return its final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Each message's events are applied in ``seq`` order, nulls first, with ties broken by content. The last non-null
    role is used. Events are deduplicated, and null or unknown event types are ignored. Null texts and roles become
    empty strings; null IDs and turns are valid grouping keys. An empty log returns no rows, and other columns are
    ignored.
    """
    valid_events = events.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        "message_id",
        F.struct("seq", "event", "role", text_or_empty("text").alias("text")).alias(
            "entry"
        ),
    ).where(F.col("entry.event").isin("delta", "delete", *_REPLACING_EVENTS))
    return (
        valid_events.repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(
            let(F.sort_array(F.collect_set("entry")), _resolve_final_message).alias(
                "message"
            )
        )
        .select("conv_id", "part", "turn", F.inline("message"))
    )


def _resolve_final_message(history: Column) -> Column:
    """Return the final message as a single-element array, or an empty array if it was deleted.

    Text is concatenated only once, after the aggregation.
    """

    def make_state(
        event_count: Column, start_index: Column, role: Column, deleted: Column
    ) -> Column:
        return F.struct(
            event_count.alias("seen"),
            start_index.alias("since"),
            role.alias("role"),
            deleted.alias("deleted"),
        )

    def apply_event(state: Column, entry: Column) -> Column:
        replaces_text = entry["event"].isin(*_REPLACING_EVENTS)
        return make_state(
            state["seen"] + 1,
            F.when(replaces_text, state["seen"] + 1).otherwise(state["since"]),
            F.coalesce(entry["role"], state["role"]),
            (entry["event"] == "delete") | (state["deleted"] & ~replaces_text),
        )

    def build_message(state: Column) -> Column:
        text = F.array_join(F.slice(history["text"], state["since"], state["seen"]), "")
        message = F.struct(state["role"].alias("role"), text.alias("text"))
        return F.when(state["deleted"], F.array()).otherwise(F.array(message))

    return F.aggregate(
        history,
        make_state(F.lit(0), F.lit(1), F.lit(""), F.lit(False)),
        apply_event,
        build_message,
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    train_on_turn_end: bool = False,
) -> DataFrame:
    """Render ``replay_events`` output as ``formatted`` text and ``loss_spans``, one row per ``conv_id`` and ``part``.

    Concatenating the parts in order gives the full conversation. Spans are the code point offsets of each text from
    ``trained_roles``. Messages are sorted by turn, nulls last (in the null part), then by role and text. Duplicates
    are kept, null roles and texts become empty strings, and other columns are ignored.
    """
    message = F.struct(
        F.isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )

    def render_turn(message: Column) -> Column:
        header = F.concat(
            F.lit(template.role_start),
            template.escape(message["role"]),
            F.lit(f"{template.role_end}\n"),
        )
        turn_text = F.concat(
            header, template.escape(message["text"]), F.lit(f"{template.turn_end}\n")
        )
        is_trained = message["role"].isin(*trained_roles)
        return F.struct(
            turn_text.alias("whole"),
            F.length(header).alias("head_chars"),
            is_trained.alias("trained"),
        )

    def build_loss_spans(offsets: Column) -> Column:
        excluded_suffix_chars = 1 if train_on_turn_end else 1 + len(template.turn_end)

        def build_turn_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + turn["head_chars"]
            end = offsets[index + 1] - excluded_suffix_chars
            return F.when(turn["trained"], make_span(start, end))

        return F.array_compact(F.transform("turns", build_turn_span))

    offsets = prefix_scan(
        F.transform("turns", lambda turn: F.length(turn["whole"])), operator.add
    )
    return (
        messages.groupBy("conv_id", "part")
        .agg(
            F.transform(F.sort_array(F.collect_list(message)), render_turn).alias(
                "turns"
            )
        )
        .select(
            "conv_id",
            "part",
            F.array_join("turns.whole", "").alias("formatted"),
            let(offsets, build_loss_spans).alias("loss_spans"),
        )
    )
