import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playledger.llm import queries, subsets
from playledger.llm.chosen_path import Forest
from playledger.llm.minhash import symmetric_difference_lower_bound, compute_sketches
from playledger.llm.near_duplicates import (
    SearchConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from playledger.reports import create_report_df
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)


def reference_groups(texts: dict[int, str | None]) -> list[tuple]:
    """Group near-duplicates using the exact Jaccard similarity of all pairs that share a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, 1) if words else 0)
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), n_shared in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * n_shared
            >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
            and groups[a] is not groups[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force_with_large_nodes(spark, at_scale, monkeypatch):
    monkeypatch.setattr(subsets, "MAX_BROADCAST_IDS", 0)
    variants_without_original = [
        apply_random_edits(generate_prose(1, 150), seed, 1 + seed % 5)
        for seed in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_prose(2, 100)} {generate_prose(100 + seed, 10 + seed // 2)}"
        for seed in range(80)
    ]
    chained_texts = [
        numbered_words("c", 9 * step, 9 * step + 100) for step in range(12)
    ]
    at_and_below_threshold = [
        numbered_words("t", 0, 34),
        numbered_words("t", 0, 44),
        numbered_words("u", 0, 34),
        numbered_words("u", 0, 45),
    ]
    short_texts = ["one  TWO\nthree", "one two", "ÄB", "äb", "again " * 5]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 500),
        *short_texts,
        *at_and_below_threshold,
        *chained_texts,
    ]
    texts += variants_without_original + shared_prefix_texts
    random.Random(0).shuffle(texts)
    groups_df = group_near_duplicates(
        documents(spark, texts), SearchConfig(small_node=4, max_depth=8, recall=0.999)
    )
    assert collect_sorted_by_id(groups_df) == reference_groups(dict(enumerate(texts)))


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference(spark):
    lengths = [0, 105, 106, 140, 600, 9_000]
    sketches_df = compute_sketches(
        documents(
            spark, (numbered_words("w", 0, length) for length in lengths)
        ).repartition(6),
        5,
    )
    base_parity = F.lit(sketches_df.where("doc_id = 1").first().parity).cast(
        "array<bigint>"
    )
    bounds = [
        row[1]
        for row in collect_sorted_by_id(
            sketches_df.select(
                "doc_id", symmetric_difference_lower_bound(base_parity, F.col("parity"))
            )
        )
    ]
    assert all(
        bound <= exact
        for bound, exact in zip(bounds, [101, 0, 1, 35, 495, 8_895], strict=True)
    )
    assert bounds[3] > 30


@pytest.mark.parametrize(("depth", "recall"), [(4, 0.6), (8, 0.95)])
def test_collision_rate_at_threshold_matches_target_recall(spark, depth, recall):
    n_pairs = 1_000
    texts = [
        numbered_words(f"p{pair_id}x", 0, size)
        for pair_id in range(n_pairs)
        for size in (34, 44)
    ]
    forest = Forest.for_recall(0.75, recall, depth)
    nodes_df = forest.descend(
        forest.roots(compute_sketches(documents(spark, texts), 5)), depth
    )
    collisions_df = (
        nodes_df.groupBy("node", F.floor(F.col("doc_id") / 2).alias("pair"))
        .count()
        .where("count = 2")
    )
    assert (
        recall - 0.03
        < collisions_df.select("pair").distinct().count() / n_pairs
        < recall + 0.25
    )


def test_keeps_one_row_per_group_and_preserves_extra_columns(spark):
    rows = [(3, "a b"), (3, "a b"), (4, "A B"), (5, "x"), (5, "longer y"), (6, "x")]
    rows += [(None, "a b"), (7, None), (8, None)]
    extra_columns = dict.fromkeys(["kept", "count", "row", "node", "a.b"], "untouched")
    docs_df = create_report_df(spark, rows, DOCUMENT_SCHEMA).select(
        *(F.lit(v).alias(name) for name, v in extra_columns.items()), "*"
    )
    expected = [(3, "a b"), (5, "longer y"), (None, "a b"), (7, None), (8, None)]
    assert Counter(drop_near_duplicates(docs_df).collect()) == Counter(
        (*extra_columns.values(), *row) for row in expected
    )
