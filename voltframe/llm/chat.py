"""Render conversations with a chat template from each speaker's perspective, using only DataFrame functions.

A multi-speaker conversation produces one training example per participant. In each example, that participant is the
assistant, the others are named users, and the loss mask covers only the assistant's messages.

Each example contains the full conversation. Messages are separate rows whose offsets are computed with distributed
prefix sums, so no row or task has to hold an entire conversation, regardless of its length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common.documents import deduplicate_by_key
from voltframe.llm.common.prefix_sums import with_prefix_sums
from voltframe.workspace import temporary_tables

UNKNOWN_SPEAKER = "unknown"
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat message format, ChatML by default. Each message consists of `begin`, the role, `name_prefix` and the name
    (if there is one), a newline, the content, `end` and a newline.

    To prevent turn injection, markers inside contents and names are escaped with a zero-width space, and whitespace in
    names is replaced with underscores.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_prefix: str = " name="

    def __post_init__(self) -> None:
        if min(len(self.begin), len(self.end)) < 2:
            raise ValueError(
                "markers need at least two characters, so that they can be told from content"
            )

    def header(self, role: Column, name: Column) -> Column:
        """Render the part of a message that precedes its content."""
        name_part = F.concat(
            F.lit(self.name_prefix), self._defused(F.regexp_replace(name, r"\s", "_"))
        )
        return F.concat_ws("", F.lit(self.begin), role, name_part, F.lit("\n"))

    def body(self, content: Column) -> Column:
        """Render a message's content and end marker, which form the training target for assistant messages."""
        return F.concat(self._defused(content), F.lit(self.end))

    def _defused(self, text: Column) -> Column:
        marker_start = "|".join(
            f"{re.escape(x[0])}(?={re.escape(x[1:])})" for x in (self.begin, self.end)
        )
        escaped = F.regexp_replace(text, marker_start, f"$0{_ZERO_WIDTH_SPACE}")
        return F.when(
            text.contains(self.begin) | text.contains(self.end), escaped
        ).otherwise(text)


def render_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Return (conv_id, perspective, position, role, name, text, start, loss_span) for each participant and turn.

    `turns` must have the columns conv_id, turn, text and `speaker_col`. In the output, `text` is the message rendered
    with the participant in `perspective` as the assistant. Concatenating the messages by zero-based `position` gives
    the example, and `start` is each message's code point offset within it. `loss_span` is the loss mask: the half-open
    code point range of the message body within the example, or null for non-assistant messages.

    Turns from `system_speaker` keep the system role and produce no perspective; a conversation with only system turns
    gets a null perspective. Turns are ordered by turn number (nulls last), speaker and text hash, and are deduplicated
    on that key. A null speaker becomes "unknown", null text becomes empty, and all rows with a null conv_id are treated
    as one conversation.
    """
    text = F.coalesce("text", F.lit(""))
    speaker = F.coalesce(speaker_col, F.lit(UNKNOWN_SPEAKER)).alias("speaker")
    key = F.struct(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        speaker,
        F.xxhash64(text).alias("hash"),
    )
    bodies = turns.select(key.alias("key"), template.body(text).alias("text"))
    with temporary_tables(turns.sparkSession) as store:
        sizes = store(
            bodies.select("key", F.char_length("text").alias("size")).distinct(),
            "turns",
        )
        expanded = _expand_turns_by_perspective(sizes, system_speaker).withColumn(
            "header", template.header(F.col("role"), F.col("name"))
        )
        increments = {
            "position": F.lit(1),
            "start": F.char_length("header") + F.col("size") + 1,
        }
        offsets = with_prefix_sums(
            expanded, increments, ["key"], groups=["conv_id", "perspective"]
        )

    # The texts are shuffled only here. Casting to the materialized key type lets deduplication and join share a shuffle.
    bodies = deduplicate_by_key(
        bodies.withColumn("key", F.col("key").cast(offsets.schema["key"].dataType)),
        "key",
    )
    body_start = F.col("start") + F.char_length("header")
    span = F.struct(
        body_start.alias("start"), (body_start + F.col("size")).alias("end")
    )
    return offsets.join(bodies, "key").select(
        *("conv_id", "perspective", "position", "role", "name"),
        F.concat("header", "text", F.lit("\n")).alias("text"),
        "start",
        F.when(F.col("role") == "assistant", span).alias("loss_span"),
    )


def assemble_examples(messages: DataFrame) -> DataFrame:
    """Aggregate `render_speaker_perspectives` output to one (conv_id, perspective, n_turns, text, loss_spans) per example.

    Intended for consumers that load whole examples into memory. Use `start` to filter out oversized examples first.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("position", "text", "loss_span"))
    ).alias("parts")
    return (
        messages.groupBy("conv_id", "perspective")
        .agg(parts)
        .select(
            "conv_id",
            "perspective",
            F.size("parts").alias("n_turns"),
            F.array_join("parts.text", "").alias("text"),
            F.array_compact("parts.loss_span").alias("loss_spans"),
        )
    )


def _expand_turns_by_perspective(turns: DataFrame, system_speaker: str) -> DataFrame:
    """Return one row per turn and `perspective`, with the turn's `role` and `name` from that perspective."""
    speaker = F.col("key.speaker")
    turns = turns.withColumn("conversation", F.struct("key.conv_id"))
    participants = (
        turns.where(speaker != system_speaker)
        .select("conversation", speaker.alias("perspective"))
        .distinct()
    )
    role = (
        F.when(speaker == system_speaker, "system")
        .when(speaker == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    return turns.join(participants, "conversation", "left").select(
        "key",
        "size",
        "key.conv_id",
        "perspective",
        role.alias("role"),
        F.when(role == "user", speaker).alias("name"),
    )
