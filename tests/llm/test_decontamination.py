import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import queries
from playledger.llm.decontamination import drop_contaminated, find_contamination
from playledger.llm.suffix_array import SuffixArray
from playledger.reports import create_report_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    collect_sorted_by_id,
    documents,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def reference_matches(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, dict]:
    """Return the matched word count and each item's longest match as (length, text offset, item offset) in words."""
    words = split_words(text)
    matched_positions = set()
    longest_matches = {}
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for text_pos in range(len(words)):
            for item_pos in (
                i for i, word in enumerate(item_words) if word == words[text_pos]
            ):
                length = max(
                    n
                    for n in range(len(item_words) - item_pos + 1)
                    if words[text_pos : text_pos + n]
                    == item_words[item_pos : item_pos + n]
                )
                if length >= min(window, len(item_words)):
                    matched_positions.update(range(text_pos, text_pos + length))
                    if length > longest_matches.get(str(item_id), (0,))[0]:
                        longest_matches[str(item_id)] = length, text_pos, item_pos
    return len(matched_positions), longest_matches


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffixes_are_sorted(word_ids):
    tokens = [*word_ids, 0]
    assert SuffixArray(np.array(tokens)).order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "block_chars": 150}])
def test_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(5)

    def generate_random_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "B, ", "é\n", "É-", "b_"], k=n_words))

    items = [
        *enumerate(generate_random_text(size) for size in (3, 6, 7, 12, 20, 30)),
        (10, None),
        (11, "?"),
        (12, "Again " * 8),
    ]
    items += [(None, "two three"), (13, EDGE_CASE_TEXTS[-1][-70:])]
    texts = [*EDGE_CASE_TEXTS, *(generate_random_text(size) for size in range(60))]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts),
            create_report_df(spark, items, ITEM_SCHEMA),
            window=6,
            **sizes
        )
    )
    for text, row in zip(texts, rows, strict=True):
        n_hit, longest_matches = reference_matches(text, items, 6)
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(split_words(text)),
            n_hit,
            n_hit > 0,
        )
        assert {
            str(m.item_id): (m.n_words, m.first_word, m.item_word) for m in row.matches
        } == longest_matches
        for m in row.matches:
            assert (
                split_words(text[m.start : m.end])
                == split_words(text)[m.first_word : m.first_word + m.n_words]
            )


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    benchmark_df = create_report_df(
        spark, [(1, "a b c"), (1, "a b c"), (2, "d e f")], ITEM_SCHEMA
    )
    docs_df = documents(spark, ["a b", "c", "b c d", "A, b; C.", None])
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            drop_contaminated(docs_df, benchmark_df, window=3)
        )
    ] == [0, 1, 2, 4]


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a", None]), create_report_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 2
    )


def test_find_contamination_only_adds_columns(spark):
    benchmark_df = create_report_df(spark, [(1, "b c")], ITEM_SCHEMA)
    assert_only_adds_columns(
        spark, lambda docs_df: find_contamination(docs_df, benchmark_df), "a b c d"
    )
