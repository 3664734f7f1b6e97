"""Render each conversation once per participant, with that participant as the assistant.

A conversation with n participants produces n training examples. Other participants become named
users, system turns keep their role, and the loss mask covers only the assistant's messages.

Null text is treated as an empty message and a null speaker defaults to ``unknown``. Null turn
numbers sort last, and ties are broken by speaker and text. Duplicate rows are all rendered. Rows
with a null ``conv_id`` form one conversation. A conversation with no participants is rendered once,
with a null assistant and an empty mask. Text is never truncated. Other columns are ignored, and
empty input produces an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from genelean.llm.texts import sanitize_text
from genelean.operators.blocks import map_blocks
from genelean.operators.joins import LookupTable, lookup
from genelean.operators.ordered import with_running_sums

_SYSTEM_ROLE = "system"
_TURN_SORT_COLUMNS = ("no_turn", "turn", "speaker", "text")
# Estimated per-turn overhead beyond text and speaker, so empty turns also count toward part size.
_TURN_CHARS = 40
_RENDERED_SCHEMA = """text string, loss_spans array<struct<start: long, end: long>>,
    n_turns long, n_loss_chars long"""


@dataclass(frozen=True)
class ChatTemplate:
    """The start and end markers that delimit a turn. Defaults to the ChatML format."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def render(
        self, messages: Iterable[Mapping[str, str]], assistant: str | None
    ) -> dict:
        """Render messages from one perspective, with loss spans as code point offsets.

        Each span covers a message and its end marker, so the model also learns when to stop.
        """
        rendered_turns, spans, offset = [], [], 0
        for message in messages:
            header = f"{self.start}{self._role(message['speaker'], assistant)}\n"
            body = self._defused(message["text"]) + self.end
            start = offset + len(header)
            if message["speaker"] == assistant:
                spans.append({"start": start, "end": start + len(body)})
            rendered_turns.append(f"{header}{body}\n")
            offset += len(rendered_turns[-1])
        return {
            "text": "".join(rendered_turns),
            "loss_spans": spans,
            "n_turns": len(rendered_turns),
            "n_loss_chars": sum(span["end"] - span["start"] for span in spans),
        }

    def _role(self, speaker: str, assistant: str | None) -> str:
        if speaker == _SYSTEM_ROLE:
            return _SYSTEM_ROLE
        if speaker == assistant:
            return "assistant"
        return "user name=" + re.sub(r"\s", "_", self._defused(speaker))

    def _defused(self, text: str) -> str:
        """Escape literal markers by inserting a space, so they cannot start or end a turn."""
        for marker in (self.start, self.end):
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render each conversation once per participant.

    Returns ``(conv_id, assistant, part, text, loss_spans, n_turns, n_loss_chars)``.

    ``turns`` must contain ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``.
    A conversation longer than ``part_chars`` is never collected in a single task. It is split at
    turn boundaries into parts, which form the full text when concatenated in ``part`` order. Span
    offsets are relative to the start of their part.
    """
    speaker_name = make_valid_utf8(col(speaker_col).cast("string"))
    messages = turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("no_turn"),
        "turn",
        coalesce(speaker_name, lit("unknown")).alias("speaker"),
        sanitize_text(),
    ).withColumn("chars", length("text").cast("long") + length("speaker") + _TURN_CHARS)
    sizes = messages.groupBy("conversation").agg(F.sum("chars").alias("total"))
    oversized = LookupTable(
        sizes.where(col("total") > part_chars), "conversation", count=count("*")
    )

    single_part = _group_messages(
        oversized.join(messages, "left_anti").withColumn("part", lit(0).cast("long"))
    )
    participants = array_except("messages.speaker", array(lit(_SYSTEM_ROLE)))
    examples = single_part.withColumn("assistant", explode_outer(participants))
    if oversized.measured["count"]:
        examples = examples.unionByName(
            _build_perspective_parts(oversized.join(messages, "left_semi"), part_chars)
        )
    examples = examples.select("conversation.conv_id", "assistant", "part", "messages")

    def render_batch(batch):
        perspectives = zip(batch["messages"], batch["assistant"])
        rendered = [
            template.render(msgs.as_py(), assistant.as_py())
            for msgs, assistant in perspectives
        ]
        key_columns = {name: batch[name] for name in ("conv_id", "assistant", "part")}
        yield key_columns | {
            name: [row[name] for row in rendered] for name in rendered[0]
        }

    key_schema = examples.drop("messages").schema.toNullable().toDDL()
    return map_blocks(examples, render_batch, f"{key_schema}, {_RENDERED_SCHEMA}")


def _build_perspective_parts(messages: DataFrame, part_chars: int) -> DataFrame:
    # Collapse duplicate rows until their offsets are computed, so the sort order has no ties.
    deduped = (
        messages.groupBy(*messages.columns)
        .count()
        .selectExpr("*", "chars * count AS span")
    )
    with_offsets = with_running_sums(
        deduped, ["conversation"], _TURN_SORT_COLUMNS, ["span"]
    )
    exploded = with_offsets.withColumn("from_end", expr("explode(sequence(1L, count))"))
    parts = exploded.withColumn(
        "part", expr(f"(span_so_far - from_end * chars) div {part_chars}")
    )
    non_system = messages.where(col("speaker") != _SYSTEM_ROLE)
    participants = non_system.select(
        "conversation", col("speaker").alias("assistant")
    ).distinct()
    return lookup(_group_messages(parts), participants, "conversation")


def _group_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias(
        "messages"
    )
    return messages.groupBy("conversation", "part").agg(sorted_messages)
