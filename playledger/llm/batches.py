"""Executor-side text utilities: size-bounded slicing of Arrow batches and vectorized word splitting."""

import pickle
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playledger.llm.columns import NOT_ALPHANUMERIC, text_or_empty

SLICE_BYTES = 1 << 21
BATCH_BYTES = 1 << 22


class _PickleByValue:
    """Wrapper that serializes a value and its class definitions with cloudpickle, and unpickles as the value itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to the `text` column as an Arrow UDF, in slices of whole texts. Nulls become empty strings.

    As a side effect, this lowers the session's Arrow batch size, because each task holds several copies of a batch off-heap.
    """
    spark.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", max(BATCH_BYTES, slice_bytes)
    )
    broadcast_func = broadcast_model(spark, func)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, slice_texts(batch, slice_bytes))
            pa.default_memory_pool().release_unused()

    return process_batches(text_or_empty())


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, so that memory use scales with `slice_bytes` plus the longest text."""
    for row_slice in split_by_size(
        np.diff(get_bytes_and_offsets(texts)[1]), slice_bytes
    ):
        yield texts[row_slice]


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices that each total less than `target_size`, excluding their last element."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert offsets into the `get_bytes_and_offsets` buffer to code point offsets within the given texts."""
    data, text_offsets = get_bytes_and_offsets(texts)
    continuations = np.flatnonzero(data >> 6 == 2)
    starts = text_offsets[text_indices]
    return (
        byte_offsets
        - starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, starts)
        )
    )


def find_sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted, non-empty `keys`, returning each value's index and whether it was found."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_by_text(
    text_indices: np.ndarray, num_texts: int, elements: pa.Array
) -> pa.ListArray:
    """Group elements into one list per text. The elements must be sorted by text index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(num_texts + 1)), elements
    )


def _make_translation_table(separators: str, lower_case: bool) -> bytes:
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Translation tables for word splitting. Each maps its separators to a space; the lowercase ones also map A-Z to a-z.
WHITESPACE_TABLE = _make_translation_table(string.whitespace, lower_case=False)
LOWERCASE_WHITESPACE_TABLE = _make_translation_table(string.whitespace, lower_case=True)
LOWERCASE_PUNCTUATION_TABLE = _make_translation_table(NOT_ALPHANUMERIC, lower_case=True)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded as `codes` into `vocabulary`.

    The words of text i are `codes[bounds[i]:bounds[i + 1]]`. `starts` and `ends` are offsets into the
    `get_bytes_and_offsets` buffer.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        data, text_offsets = get_bytes_and_offsets(texts)
        normalized = data.tobytes().translate(translation_table)
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(normalized.translate(None, b" ")),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )
