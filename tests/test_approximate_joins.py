"""Tests for approximate joins, using randomly generated strings."""

import random
from string import ascii_lowercase

import pytest

from playledger.operators import edit_distance
from playledger.operators.components import connected_components
from playledger.reports import create_report_df
from tests import brute_force
from tests.compare import assert_same_rows, rows_of
from tests.shuffles import count_shuffled_rows


def generate_random_strings(
    seed: int, count: int, alphabet: str, lengths: range, template: str = "{}"
) -> set[str]:
    rng = random.Random(seed)
    return {
        template.format("".join(rng.choices(alphabet, k=rng.choice(lengths))))
        for _ in range(count)
    }


def create_text_df(spark, values):
    return create_report_df(spark, zip(sorted(values)), "text string")


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force_on_small_alphabet(spark, max_edits):
    left_texts, right_texts = (
        generate_random_strings(seed, 700, "aé🎲", range(9)) for seed in (1, 2)
    )
    result_df = edit_distance.edit_distance_join(
        create_text_df(spark, left_texts), create_text_df(spark, right_texts), max_edits
    )
    assert_same_rows(
        rows_of(result_df), brute_force.close_pairs(left_texts, right_texts, max_edits)
    )


def test_common_prefix_does_not_inflate_shuffle(spark):
    left_texts, right_texts = (
        generate_random_strings(seed, 300, ascii_lowercase, range(12, 13), "sunny {}")
        for seed in (20, 21)
    )
    original_by_typo = {
        text[:-3] + "!" + text[-2:]: text for text in sorted(left_texts)[::30]
    }
    right_texts |= original_by_typo.keys()
    result_df = edit_distance.edit_distance_join(
        create_text_df(spark, left_texts), create_text_df(spark, right_texts), 2
    )
    assert (
        0
        < count_shuffled_rows(result_df)
        < 1.05 * (3 * len(left_texts) + 19 * len(right_texts))
    )
    assert_same_rows(
        rows_of(result_df), [(text, typo, 1) for typo, text in original_by_typo.items()]
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    values = generate_random_strings(12, 500, "abé🎲", range(8))
    values |= {
        "z" * (edit_distance.MAX_WILDCARD_LENGTH + offset)
        for offset in (-2, -1, 0, 1, 2, 9)
    }
    edges = rows_of(edit_distance.single_edit_edges(create_text_df(spark, values)))
    expected = brute_force.components(
        values, brute_force.close_pairs(values, values, 1)
    )
    assert brute_force.components(values, edges) == expected
    assert 1 < len(set(expected.values())) < len(values)


def test_edit_distance_join_does_not_truncate_long_texts(spark):
    (long_text,) = generate_random_strings(3, 1, ascii_lowercase, range(2_000, 2_001))
    right_texts = [long_text[1:-1], long_text[:-1] + "!", long_text[:-3] + "!!!"]
    result_df = edit_distance.edit_distance_join(
        create_text_df(spark, [long_text]), create_text_df(spark, right_texts), 2
    )
    assert_same_rows(
        rows_of(result_df),
        [(long_text, right_texts[0], 2), (long_text, right_texts[1], 1)],
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(11)
    shuffled = rng.sample(range(100, 200), 100)
    edges = [(node, node + 1) for node in range(60)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(399, node) for node in range(300, 399)] + [
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    components = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_report_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        rows_of(result_df),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )
