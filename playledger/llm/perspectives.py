"""Build chat training examples from multi-party conversations, one from each participant's perspective.

That participant is rendered as the assistant and all others as named users, so a model can learn from every side of a
conversation. Implemented entirely with native Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.columns import let, text_or_empty
from playledger.operators.joins import lookup
from playledger.operators.ordering import OrderedRows
from playledger.scratch import materialize, materialize_observed

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, a header line, the text, `closing` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant_header: str = "assistant"
    user_header: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space into each, so that a speaker cannot inject a message."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame, max_messages: int = 512, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the `turns` (conv_id, turn, role, text) once for each participant. The role identifies the speaker.

    - `conv_id`, `part`, `participant`: the key of the example. Every role except `system` is a participant.
    - `n_messages` and the rendered `text`
    - `mask`: the loss mask, as end-exclusive code point spans over the participant's own texts, including their
      closing markers. `n_trained_chars` is the total length of these spans.

    Longer conversations are split into parts of up to `max_messages`, numbered from 0, each rendered for its own
    speakers. This avoids truncation, and no task has to hold more than one part at a time.

    Messages are ordered by turn (nulls last), then by speaker and text hash. Duplicate rows are removed.
    A null role becomes `unknown`, a null text becomes empty, and rows with a null id form one conversation. Parts
    with only system messages produce no rows, and neither does empty input. Other columns are ignored.
    """
    speaker = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
        "speaker"
    )
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        speaker,
        F.xxhash64(text_or_empty()).alias("hash"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    messages = turns.select(
        F.struct("conv_id").alias("key"),
        sort_key.alias("place"),
        text_or_empty().alias("text"),
    )
    conversations = (
        _with_part(messages, max_messages)
        .groupBy("key", "part")
        .agg(F.sort_array(F.collect_set(F.struct("place", "text"))).alias("messages"))
    )
    participants = F.array_remove(
        F.array_distinct("messages.place.speaker"), SYSTEM_ROLE
    )
    return conversations.withColumn("participant", F.explode(participants)).select(
        "key.conv_id",
        "part",
        "participant",
        F.size("messages").alias("n_messages"),
        F.inline(
            F.array(_render_example(F.col("messages"), F.col("participant"), template))
        ),
    )


def _with_part(messages: DataFrame, max_messages: int) -> DataFrame:
    """Add each message's `part`. Only long conversations get row numbers, by range partition and without the text."""
    long_conversations, metrics = materialize_observed(
        messages.groupBy("key").count().where(F.col("count") > max_messages)
    )
    if not metrics["rows"]:
        return messages.withColumn("part", F.lit(0).cast("long"))
    message_keys = lookup(
        messages.select("key", "place"), long_conversations, "key", how="left_semi"
    ).distinct()
    numbered = materialize(
        OrderedRows.of(message_keys, ["key", "place"])
        .with_running_sums({"number": F.lit(1)})
        .rows
    )
    start_offsets = numbered.groupBy("key").agg(F.min("number").alias("first"))
    part = F.floor((F.col("number") - F.col("first")) / max_messages)
    parts = materialize(
        lookup(numbered, start_offsets, "key").select(
            "key", "place", part.alias("part")
        )
    )
    return lookup(messages, parts, "key", "place").fillna(0, "part")


def _render_example(
    messages: Column, participant: Column, template: ChatTemplate
) -> Column:
    def render_segment(message: Column) -> Column:
        speaker = message.place.speaker
        name = template.defused(F.regexp_replace(speaker, r"\s+", "_"))
        header = (
            F.when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
            .when(speaker == participant, template.assistant_header)
            .otherwise(F.concat(F.lit(template.user_header), name))
        )
        return F.struct(
            F.concat(F.lit(template.opening), header, F.lit("\n")).alias("head"),
            F.concat(template.defused(message.text), F.lit(template.closing)).alias(
                "body"
            ),
            (speaker == participant).alias("is_own"),
        )

    def accumulate_mask(acc: Column, segment: Column) -> Column:
        start = acc.length + F.length(segment["head"])
        end = start + F.length(segment.body)
        extended_mask = F.array_append(
            acc["mask"], F.struct(start.alias("start"), end.alias("end"))
        )
        mask = F.when(segment.is_own, extended_mask).otherwise(acc["mask"])
        return F.struct((end + 1).alias("length"), mask.alias("mask"))

    def build_example(segments: Column, mask: Column) -> Column:
        text = F.array_join(
            F.transform(segments, lambda s: F.concat(s["head"], s.body, F.lit("\n"))),
            "",
        )
        trained_chars = F.aggregate(
            mask, zero, lambda total, span: total + span.end - span.start
        )
        return F.struct(
            text.alias("text"),
            mask.alias("mask"),
            trained_chars.alias("n_trained_chars"),
        )

    zero = F.lit(0).cast("long")
    initial_state = F.struct(
        zero.alias("length"),
        F.array().cast("array<struct<start bigint, end bigint>>").alias("mask"),
    )
    return let(
        F.transform(messages, render_segment),
        lambda segments: F.aggregate(
            segments,
            initial_state,
            accumulate_mask,
            lambda acc: build_example(segments, acc["mask"]),
        ),
    )
