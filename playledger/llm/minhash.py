"""MinHash sketches and exact Jaccard comparison for sets of word shingles.

Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle size
produces a single shingle containing all of its words.
"""

import operator
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.batches import (
    LOWERCASE_WHITESPACE_TABLE,
    Words,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    struct_array,
)
from playledger.llm.columns import with_struct_fields

NUM_PERMUTATIONS = 256
BITS_COMPARED = 4
PARITY_BITS = 2048

_TOKEN_BYTES = 2
_LONGS_PER_BIT = NUM_PERMUTATIONS // 64
_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(NUM_PERMUTATIONS)],
    np.uint32,
)
_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature binary, bits array<bigint>, parity array<bigint>"
# A slice's shingles are scanned once per permutation, so they should fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `doc_id`, `text` and `n_shingles`, along with sketches of its shingle set.

    - `fingerprint`: a 128-bit hash of the set
    - `signature`: `NUM_PERMUTATIONS` MinHash tokens, each matching with probability equal to the Jaccard similarity
    - `bits`: the lowest bits of those tokens, packed for bit counting
    - `parity`: a bitmap in which each shingle flips one bit
    """
    sketch = apply_text_udf(
        docs.sparkSession,
        partial(_sketch_batch, shingle_words=shingle_words),
        _SKETCH_SCHEMA,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs.select("doc_id", "text"), sketch)


def token_at(signature: Column, index: Column) -> Column:
    return F.substring(signature, (index * _TOKEN_BYTES + 1).cast("int"), _TOKEN_BYTES)


def count_matching_tokens(left_bits: Column, right_bits: Column) -> Column:
    """Count the tokens whose lowest `BITS_COMPARED` bits match between two sketches."""

    def mismatch_mask(offset: int) -> Column:
        indices = range(offset, BITS_COMPARED * _LONGS_PER_BIT, _LONGS_PER_BIT)
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            (left_bits[i].bitwiseXOR(right_bits[i]) for i in indices),
        )

    return NUM_PERMUTATIONS - reduce(
        operator.add,
        (F.bit_count(mismatch_mask(offset)) for offset in range(_LONGS_PER_BIT)),
    )


def symmetric_difference_lower_bound(
    left_parity: Column, right_parity: Column
) -> Column:
    """Return a lower bound on the size of the symmetric difference (the bitmap filter of Sandes et al., 2020).

    The bound is nearly exact for small differences, where MinHash cannot distinguish a near miss from a match.
    """
    # Unrolling this into one expression per long would generate a method too large for the JVM to compile.
    mismatch_counts = F.zip_with(
        left_parity,
        right_parity,
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    return F.aggregate(mismatch_counts, F.lit(0), lambda total, count: total + count)


def are_similar(
    left_text: Column, right_text: Column, shingle_words: int, threshold: float
) -> Column:
    """Check whether the exact Jaccard similarity is at least `threshold`, comparing shingles rather than hashes."""
    min_similarity = Fraction(str(threshold))

    def extract_shingles(data: bytes) -> set[tuple[bytes, ...]]:
        words = data.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        )

    def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
        left_set = extract_shingles(left.as_py())
        right_set = extract_shingles(right.as_py())
        overlap = len(left_set & right_set)
        return overlap > 0 and overlap >= min_similarity * (
            len(left_set) + len(right_set) - overlap
        )

    @F.arrow_udf("boolean")
    def compare(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return pa.array(map(is_similar, texts, other_texts), pa.bool_())

    return compare(left_text.cast("binary"), right_text.cast("binary"))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every shingle and the offsets that delimit each text's hashes."""
    words = Words.of(texts, LOWERCASE_WHITESPACE_TABLE)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    word_counts = np.diff(words.bounds)
    padding = shingle_words - 1
    padded = np.insert(
        vocab_hashes[words.codes], np.repeat(words.bounds[1:], padding), 0
    )
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(shingle_words):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    return hashes[
        concat_ranges(
            words.bounds[:-1] + padding * np.arange(len(texts)), shingle_counts
        )
    ], sizes_to_offsets(shingle_counts)


def _sketch_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    shingle_sets = [np.sort(hashes[start:stop]) for start, stop in pairwise(offsets)]
    shingle_sets = [
        np.append(values[:1], values[1:][values[1:] != values[:-1]])
        for values in shingle_sets
    ]

    nonempty_rows = np.flatnonzero(np.diff(offsets))
    shingles = hashes.astype(np.uint32)
    starts = offsets[nonempty_rows]
    permuted = np.empty_like(shingles)
    tokens = np.zeros((len(texts), NUM_PERMUTATIONS), "<u2")
    for i, multiplier in enumerate(_MULTIPLIERS):
        tokens[nonempty_rows, i] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    set_sizes = np.fromiter(map(len, shingle_sets), np.int64)
    bit_indices = (
        np.repeat(np.arange(len(texts)) * PARITY_BITS, set_sizes)
        + np.concatenate(shingle_sets).view(np.int64) % PARITY_BITS
    )
    return struct_array(
        n_shingles=set_sizes,
        fingerprint=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        signature=pa.array(map(np.ndarray.tobytes, tokens), pa.binary()),
        bits=_pack_bits(np.hstack([tokens >> bit & 1 for bit in range(BITS_COMPARED)])),
        parity=_pack_bits(
            _parity_bitmap(bit_indices, len(texts) * PARITY_BITS).reshape(
                len(texts), -1
            )
        ),
    )


def _parity_bitmap(bit_indices: np.ndarray, size: int) -> np.ndarray:
    counts = np.zeros(size, np.uint8)
    np.add.at(counts, bit_indices, np.uint8(1))
    return counts & 1


def _pack_bits(bits: np.ndarray) -> pa.ListArray:
    """Pack each row of bits into a list of longs."""
    longs = np.packbits(bits, axis=1).view("<i8")
    return pa.ListArray.from_arrays(
        np.arange(len(longs) + 1) * longs.shape[1], longs.ravel()
    )
