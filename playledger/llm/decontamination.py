"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is then looked up by binary search to find exact matches, their lengths and their positions. Documents
are never shuffled. Text is tokenized on ASCII punctuation and whitespace, and A-Z is lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.batches import (
    LOWERCASE_PUNCTUATION_TABLE,
    Words,
    to_code_point_offsets,
    group_by_text,
    apply_text_udf,
    concat_ranges,
    split_by_size,
    struct_array,
)
from playledger.llm.columns import filter_by_text, with_struct_fields
from playledger.llm.suffix_array import SEPARATOR, END_OF_QUERY, SuffixArray
from playledger.scratch import materialize

_RESULT_SCHEMA = (
    "n_words bigint, hits array<struct<first_word bigint, stop_word bigint>>, matches array<struct<"
    "item_id string, n_words bigint, item_word bigint, first_word bigint, start bigint, end bigint>>"
)
_OCCURRENCE_BATCH_SIZE = 1 << 19


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    shard_bytes: int = 1 << 22,
    block_chars: int = 1 << 24,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark `items` (item_id, text).

    A match is at least `window` consecutive words of an item, or the entire item if it is shorter.

    - `n_words`: the document's word count
    - `hits`: the word spans covered by matches
    - `n_hit`: the number of words in those spans
    - `matches`: the longest match per item (earliest on ties), with its length, its word offsets in the item and
      in the document, and its `start` and `end` in code points
    - `contaminated`: whether the document has any match

    Null and empty texts have no words and no matches. Rows of `items` with the same id, including null, are treated
    as parts of one item. Each document is searched in full and independently, so duplicate rows get the same result.
    Empty input yields empty output, and existing columns with the same names as the output columns are replaced.

    The benchmark is sent to the executors in blocks of `block_chars`, with one pass over the documents per block.
    An item whose parts span multiple blocks gets one longest match per block.
    """
    result_df = None
    for block in _iter_item_blocks(items, block_chars):
        block_result = apply_text_udf(
            docs.sparkSession, _BlockSearch(block, window), _RESULT_SCHEMA, shard_bytes
        )
        if result_df is None:
            result_df = with_struct_fields(docs, block_result)
        else:
            result_df = materialize(result_df).withColumns(
                {c: F.concat(c, block_result[c]) for c in ("hits", "matches")}
            )
    summary = F.struct(
        _count_covered_words(F.col("hits")).alias("n_hit"),
        (F.size("hits") > 0).alias("contaminated"),
    )
    return with_struct_fields(result_df, summary)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    return filter_by_text(
        docs, lambda df: find_contamination(df, items, window).where("NOT contaminated")
    )


def _iter_item_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield at least one block of items. Only a single-item block can exceed `block_chars`."""
    block, size = [], 0
    for item_id, text in (
        items.select(F.col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .toLocalIterator()
    ):
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block


def _count_covered_words(hits: Column) -> Column:
    def merge_hit(acc: Column, hit: Column) -> Column:
        stop = F.greatest(acc.stop, hit.stop_word)
        return F.struct(
            (acc.n + stop - F.greatest(acc.stop, hit.first_word)).alias("n"),
            stop.alias("stop"),
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.sort_array(hits), F.struct(zero.alias("n"), zero.alias("stop")), merge_hit
    ).n


class _BlockSearch:
    """Searches document shards for a block of items, querying every item suffix long enough to contain a match."""

    def __init__(self, block: list[tuple[str | None, str]], window: int):
        ids = pa.array(
            [item_id for item_id, _ in block], pa.string()
        ).dictionary_encode(null_encoding="encode")
        words = Words.of(
            pa.array([text for _, text in block], pa.large_string()),
            LOWERCASE_PUNCTUATION_TABLE,
        )
        word_counts = np.diff(words.bounds)
        min_lengths = np.clip(word_counts, 1, window)
        suffix_counts = word_counts - min_lengths + 1
        self._item_ids = ids.dictionary
        self._vocabulary = words.vocabulary
        self._tokens = np.insert(words.codes + 1, words.bounds[1:], END_OF_QUERY)
        self._starts = concat_ranges(
            words.bounds[:-1] + np.arange(len(block)), suffix_counts
        )
        self._item_word = concat_ranges(np.zeros_like(word_counts), suffix_counts)
        self._item = np.repeat(ids.indices.to_numpy(), suffix_counts)
        self._least = np.repeat(min_lengths, suffix_counts)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, LOWERCASE_PUNCTUATION_TABLE)
        # Out-of-vocabulary words terminate a match, just like document boundaries.
        token_ids = (
            pc.add(pc.index_in(words.vocabulary, self._vocabulary), 1)
            .fill_null(SEPARATOR)
            .to_numpy()
        )
        index = SuffixArray(
            np.insert(token_ids[words.codes], words.bounds[1:], SEPARATOR)
        )
        doc_starts = words.bounds + np.arange(len(texts) + 1)
        match_ends = np.zeros(len(index.tokens), np.int64)
        longest = np.empty((4, 0), np.int64)
        for query_idx, position, length in self._occurrences(index):
            np.maximum.at(match_ends, position, position + length)
            doc_idx = np.searchsorted(doc_starts, position, "right") - 1
            longest = self._longest_per_item(
                np.hstack((longest, (doc_idx, query_idx, position, length)))
            )

        is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        hit_start, hit_stop = (
            np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        )
        hit_doc = np.searchsorted(doc_starts, hit_start, "right") - 1
        hits = struct_array(
            first_word=hit_start - doc_starts[hit_doc],
            stop_word=hit_stop - doc_starts[hit_doc],
        )

        doc_idx, query_idx, position, length = longest
        word_idx = position - doc_idx
        start, end = to_code_point_offsets(
            texts,
            doc_idx,
            np.stack((words.starts[word_idx], words.ends[word_idx + length - 1])),
        )
        matches = struct_array(
            item_id=self._item_ids.take(self._item[query_idx]),
            n_words=length,
            item_word=self._item_word[query_idx],
            first_word=position - doc_starts[doc_idx],
            start=start,
            end=end,
        )
        return struct_array(
            n_words=np.diff(words.bounds),
            hits=group_by_text(hit_doc, len(texts), hits),
            matches=group_by_text(doc_idx, len(texts), matches),
        )

    def _occurrences(
        self, index: SuffixArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all matches as (query index, position, length), in batches because repetitive text has very many."""
        match_ranges = [
            np.stack(arrays)
            for arrays in index.matches(self._tokens, self._starts, self._least)
        ]
        query_idx, start, stop, length = np.hstack(
            [np.empty((4, 0), np.int64), *match_ranges]
        )
        for batch in split_by_size(stop - start, _OCCURRENCE_BATCH_SIZE):
            counts = stop[batch] - start[batch]
            positions = index.order[concat_ranges(start[batch], counts)]
            yield np.repeat(query_idx[batch], counts), positions, np.repeat(
                length[batch], counts
            )

    def _longest_per_item(self, matches: np.ndarray) -> np.ndarray:
        doc_idx, query_idx, position, length = matches
        group_key = doc_idx * len(self._item_ids) + self._item[query_idx]
        sort_idx = np.lexsort(
            (self._item_word[query_idx], position, -length, group_key)
        )
        return matches[:, sort_idx[np.diff(group_key[sort_idx], prepend=-1) > 0]]
