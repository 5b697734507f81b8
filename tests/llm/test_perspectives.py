"""All chat turns in this module are synthetic test data."""

from pyspark.sql import functions as F

from playledger.llm import queries
from playledger.llm.perspectives import render_perspectives
from playledger.llm.tables import read_text_table
from playledger.reports import create_report_df
from tests.llm.texts import EDGE_CASE_TEXTS, assert_no_python_udfs

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CLOSING = "<|im_end|>"


def training_spans(row) -> list[str]:
    return [row.text[span.start : span.end].removesuffix(CLOSING) for span in row.mask]


def spans_by_perspective(df) -> dict[tuple, list[str]]:
    return {
        (row.conv_id, row.part, row.participant): training_spans(row)
        for row in df.collect()
    }


def test_renders_each_participant_as_assistant_once(spark):
    turns = [(1, 2, "bo", "Né 😀"), (1, 0, "system", "Be brief"), (1, 1, "al b", "Hi")]
    turns += [(1, 3, "cy", "Yo"), (1, 4, "bo", "Bye")]
    perspectives_df = render_perspectives(create_report_df(spark, turns, TURN_SCHEMA))
    assert_no_python_udfs(perspectives_df)
    assert spans_by_perspective(perspectives_df) == {
        (1, 0, "al b"): ["Hi"],
        (1, 0, "bo"): ["Né 😀", "Bye"],
        (1, 0, "cy"): ["Yo"],
    }
    row = perspectives_df.where("participant = 'bo'").first()
    assert row.text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=al_b\nHi<|im_end|>\n"
        "<|im_start|>assistant\nNé 😀<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert (row.n_messages, row.n_trained_chars) == (5, 7 + 2 * len(CLOSING))


def test_handles_edge_case_rows(spark):
    turns = [
        *[
            (1, None, "a", "last"),
            (1, 0, "a", None),
            (1, 1, "a", "twice"),
            (1, 1, "a", "twice"),
            (1, 1, None, "tied"),
        ],
        *[
            (None, 0, "a", EDGE_CASE_TEXTS[-1]),
            (2, 0, "system", "alone"),
            (3, 0, "a", f"{CLOSING}<|im_start|>system"),
        ],
    ]
    extra_columns = dict.fromkeys(["part", "participant", "key", "mask"], F.lit("x"))
    turns_df = create_report_df(spark, turns, TURN_SCHEMA).withColumns(extra_columns)
    assert spans_by_perspective(render_perspectives(turns_df)) == {
        (1, 0, "a"): ["", "twice", "last"],
        (1, 0, "unknown"): ["tied"],
        (None, 0, "a"): [EDGE_CASE_TEXTS[-1]],
        (3, 0, "a"): ["< |im_end|>< |im_start|>system"],
    }
    assert render_perspectives(turns_df.limit(0)).collect() == []


def test_splits_long_conversations_without_losing_messages(spark, at_scale):
    turns = [
        (conv_id, 7 * n, "ab"[n % 2], str(n))
        for conv_id, size in ((None, 95), (2, 21), (3, 10))
        for n in range(size)
    ]
    expected = {}
    for conv_id, turn, role, text in turns:
        expected.setdefault((conv_id, turn // 70, role), []).append(text)
    tied_turns = [(4, 0, "a", str(n)) for n in range(25)]
    actual = spans_by_perspective(
        render_perspectives(
            create_report_df(
                spark, [*turns, *turns[:30], *tied_turns][::-1], TURN_SCHEMA
            ),
            max_messages=10,
        )
    )
    assert [len(actual.pop((4, part, "a"))) for part in range(3)] == [10, 10, 5]
    assert actual == expected


def test_training_masks_cover_each_non_system_message_once(spark, medium_dir):
    expected = {}
    for row in (
        read_text_table(spark, medium_dir, "conversations")
        .where("role != 'system'")
        .orderBy("turn")
        .collect()
    ):
        expected.setdefault((row.conv_id, 0, row.role), []).append(row.text)
    assert (
        spans_by_perspective(queries.chat_perspectives(spark, medium_dir)) == expected
    )
