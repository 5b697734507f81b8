"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a tree of byte contexts. A byte is encoded in the longest matching context. If it was never seen
in that context, the model encodes an escape and backs off to the next shorter one, excluding the bytes already ruled
out. Counts are not updated during encoding. The predicted language is the one that encodes the text in the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.batches import (
    find_sorted,
    apply_text_udf,
    get_bytes_and_offsets,
    slice_texts,
    struct_array,
)
from playledger.llm.columns import text_or_empty, with_struct_fields
from playledger.operators.joins import lookup
from playledger.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

# Map ASCII digits, punctuation and whitespace to spaces, since they carry little information about the language.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class ContextTree:
    """Static PPM counts for one language.

    An n-gram is packed into one integer, with the most recent byte least significant. A context of k bytes also has
    bit 8k set to mark its length. Every context's parent (the context without its oldest byte) is in the tree.
    """

    def __init__(
        self, contexts: np.ndarray, next_bytes: np.ndarray, counts: np.ndarray
    ):
        sort_idx = np.lexsort((next_bytes, contexts))
        contexts = contexts[sort_idx]
        next_bytes = next_bytes[sort_idx]
        self._counts = counts[sort_idx]
        self._entries = contexts << 8 | next_bytes
        self._contexts, node, self._escapes = np.unique(
            contexts, return_inverse=True, return_counts=True
        )
        self._totals = np.bincount(node, self._counts)
        markers = 1 << 8 * np.arange(MAX_ORDER + 1)
        parent_marker = markers[
            np.maximum(np.searchsorted(markers, contexts, "right") - 2, 0)
        ]
        parent_entry = np.searchsorted(
            self._entries, (contexts % parent_marker + parent_marker) << 8 | next_bytes
        )
        self._totals_in_parent = np.bincount(node, self._counts[parent_entry])

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding `order` bytes."""
        bits, excluded = np.zeros((2, len(ngrams)))
        pending = np.arange(len(ngrams))
        for length in range(order, -1, -1):
            marker = 1 << 8 * length
            context = (ngrams[pending] >> 8) & (marker - 1) | marker
            node, has_context = find_sorted(self._contexts, context)
            entry, has_byte = find_sorted(
                self._entries, context << 8 | ngrams[pending] & 255
            )
            idx = pending[has_context]
            node = node[has_context]
            entry = entry[has_context]
            weight = np.where(
                has_byte[has_context], self._counts[entry], self._escapes[node]
            )
            bits[idx] += np.log2(
                (self._totals[node] - excluded[idx] + self._escapes[node]) / weight
            )
            excluded[idx] = self._totals_in_parent[node]
            pending = pending[~has_byte]
        bits[pending] += np.log2(256 - self._escapes[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with shape (languages, texts). Each distinct n-gram is scored only once."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        ngram_bits = (
            tree.code_lengths(distinct_ngrams, self.order)
            for tree in self.trees.values()
        )
        return np.array(
            [np.add.reduceat(bits[codes], offsets[:-1]) for bits in ngram_bits]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(texts) if self.trees else np.zeros((1, len(texts)))
        min_bits = bits.min(axis=0)
        can_predict = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        return struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.trees]).take(
                (bits.argmin(axis=0) + 1) * can_predict
            ),
            score=can_predict / np.exp2(min_bits - bits).sum(axis=0),
            code_bits=pa.array(min_bits, mask=~can_predict),
        )


def fit_languages(
    docs: DataFrame, order: int = 3, max_contexts: int = 200_000
) -> LanguageModel:
    """Fit a model by counting the bytes that follow each context of up to `order` bytes.

    Counts are exact and cover the full text of every row with a `lang`. To keep the model small enough to send to
    the executors, it is pruned to `max_contexts` contexts in total, ranked by relative frequency within their
    language. Pruned contexts back off to shorter ones.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    train_df = (
        docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
        .dropna()
        .where("text != ''")
    )
    partial_counts_df = train_df.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram bigint, n bigint"
    )
    ngrams_df = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    markers = (1 << 8 * length for length in range(order + 1))
    context = F.explode(
        F.array(*(F.shiftright("gram", 8) % marker + marker for marker in markers))
    )
    nodes_df = (
        ngrams_df.withColumn("context", context)
        .groupBy("lang", "context", (F.col("gram") % 256).alias("byte"))
        .agg(F.sum("n").alias("n"))
        .groupBy("lang", "context")
        .agg(
            F.sum("n").alias("total"),
            F.collect_list(F.struct("byte", "n")).alias("followers"),
        )
    )
    with_size_df = lookup(
        nodes_df, ngrams_df.groupBy("lang").agg(F.sum("n").alias("size")), "lang"
    )
    # A parent is at least as frequent as its child and has a smaller packed value, so it always sorts first.
    top_df = with_size_df.orderBy(
        F.desc(F.col("total") / F.col("size")), "context", "lang"
    ).limit(max_contexts)
    entries = top_df.select("lang", "context", F.inline("followers")).toArrow()
    trees = {}
    for language in sorted(entries["lang"].unique().to_pylist()):
        language_entries = entries.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            *(language_entries[name].to_numpy() for name in ("context", "byte", "n"))
        )
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (`lang_pred`), its probability (`score`) and the text's code length (`code_bits`).

    Scores are normalized over the model's languages. Predictions use the full text and nothing else, so duplicate
    rows get the same result. Ties are broken by language name. Null texts and texts without letters are labelled
    `und` with score 0, as are all texts if the model is empty. No shuffle is required.
    Empty input yields empty output, and existing columns with the same names as the output columns are replaced.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            docs.sparkSession, model, "lang_pred string, score double, code_bits double"
        ),
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte, and the offsets delimiting each text's n-grams.

    Texts are lowercased, normalized to one space after each run of letters, and left-padded with spaces.
    """
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = get_bytes_and_offsets(padded)
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    is_space = data == ord(" ")
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    data = data[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    ngrams = np.zeros(len(data), np.int64)
    byte_view = ngrams.view(np.uint8).reshape(-1, 8)
    for lag in range(order + 1):
        byte_view[:, lag] = data
        data = np.roll(data, 1)
        data[offsets[:-1]] = ord(" ")
    return ngrams, offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in slice_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                ngrams, counts = np.unique(
                    _extract_ngrams(texts, order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )
