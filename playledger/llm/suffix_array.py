"""A suffix array over one shard of token ids (Manber and Myers, 1993)."""

from collections.abc import Iterator

import numpy as np

SEPARATOR = 0
END_OF_QUERY = -1


class SuffixArray:
    """A suffix array over `tokens`, where `order` holds the suffix offsets in sorted order.

    Word ids must be positive and `tokens` must end with `SEPARATOR`. Matches never cross a `SEPARATOR`.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def matches(
        self, queries: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run a vectorized search for the suffixes of `queries` at `starts`, extending matches one token at a time.

        Yields arrays of (search_ids, start, stop, length): the suffixes in `order[start:stop]` share a prefix of
        exactly `length` tokens with that search. Matches shorter than the search's entry in `min_lengths` are
        skipped. Each query must end with `END_OF_QUERY`.
        """
        search_ids = np.arange(len(starts))
        start = np.zeros_like(search_ids)
        stop = np.full_like(search_ids, len(self.order))
        length = 0
        while len(search_ids):
            targets = queries[starts[search_ids] + length]
            new_start = self._first_not_below(targets, start, stop, length)
            new_stop = self._first_not_below(targets + 1, new_start, stop, length)
            for low, high in ((start, new_start), (new_stop, stop)):
                is_match = (low < high) & (length >= min_lengths[search_ids])
                if is_match.any():
                    yield search_ids[is_match], low[is_match], high[is_match], np.full(
                        is_match.sum(), length
                    )
            is_active = new_start < new_stop
            search_ids = search_ids[is_active]
            start = new_start[is_active]
            stop = new_stop[is_active]
            length += 1

    def _first_not_below(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary search for each target's lower bound at `depth`, in ranges that share a prefix of that length."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling: each pass re-sorts the tied suffixes on twice as many tokens."""
    size = len(tokens)
    order, rank = np.empty((2, size), np.int64)
    positions = suffixes = np.arange(size)
    # Separators get unique keys that sort before all words, so every tie is resolved by the next separator.
    keys = np.where(tokens == SEPARATOR, suffixes, tokens.astype(np.int64) + size)
    prefix_length = 1
    while len(positions):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        order[positions] = suffixes
        is_group_start = np.diff(keys, prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
