"""Pure Python reference implementations for testing the distributed approximate joins."""

from collections.abc import Hashable, Iterable


def edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance, capped at `max_distance + 1`."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        if min(row) > max_distance:
            return max_distance + 1
        prev_row = row
    return min(prev_row[-1], max_distance + 1)


def close_pairs(
    left_texts: Iterable[str], right_texts: Iterable[str], max_distance: int
) -> list[tuple[str, str, int]]:
    scored_pairs = (
        (left, right, edit_distance(left, right, max_distance))
        for left in left_texts
        for right in right_texts
    )
    return [pair for pair in scored_pairs if pair[2] <= max_distance]


def similar_pairs(
    left_texts: Iterable[str], right_texts: Iterable[str], threshold: float
) -> dict[tuple[str, str], float]:
    def with_trigrams(texts: Iterable[str]) -> list[tuple[str, set[str]]]:
        return [
            (text, {text[i : i + 3] for i in range(len(text) - 2)})
            for text in texts
            if len(text) > 2
        ]

    right_trigrams = with_trigrams(right_texts)
    scored_pairs = (
        ((left, right), len(a & b) / len(a | b))
        for left, a in with_trigrams(left_texts)
        for right, b in right_trigrams
    )
    return {
        pair: similarity for pair, similarity in scored_pairs if similarity >= threshold
    }


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst, *_ in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node
