"""Byte-pair encoding (BPE) in a single traversal of a trie of the distinct words.

Removing the last token from an encoding leaves the encoding of the remaining prefix, so the last token of every
prefix determines all encodings. That token is the only one ending at that position that no merge would join with the
preceding token. A depth-first traversal finds it once per trie node, so common prefixes are processed only once.

Each task builds tries from its own texts, so no shuffle is needed. The `tokenizers` library is used only for
normalization and pre-tokenization, as configured in the tokenizer file.
"""

import json
import math
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playledger.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    broadcast_model,
    struct_array,
)
from playledger.llm.chunk_cache import (
    SYMBOL_OF_BYTE,
    ChunkCache,
    load_tokenizer,
    pack_ids,
)
from playledger.llm.columns import with_struct_fields

_BYTE_OF_SYMBOL = {symbol: byte for byte, symbol in SYMBOL_OF_BYTE.items()}
# In models with an end-of-word suffix, a word's last symbol is marked by adding this offset to its code point.
_WORD_END_SHIFT = 0x200
_ENCODED_SCHEMA = "token_ids array<int>, n_tokens bigint"


def encode_texts(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text, adding `token_ids`, `n_tokens` and optionally the round-tripped text as `decoded`.

    The ids match those of the `tokenizers` library, without added special tokens, truncation or padding. A special
    token that appears literally in a text is encoded as its id. Null and empty texts produce no ids. Each row is
    encoded whole and independently. Raises `ValueError` unless the file describes a byte-level BPE model.
    Empty input gives empty output, and existing columns with the same names as the added ones are replaced.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    encode = ChunkCache(
        MergeTable(json.loads(tokenizer.to_str())["model"]).encode, tokenizer
    )
    decode = _Decoder(tokenizer) if with_decoded else None

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        fields = {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
        return (
            struct_array(**fields, decoded=decode(ids))
            if decode
            else struct_array(**fields)
        )

    return_type = (
        f"{_ENCODED_SCHEMA}, decoded string" if with_decoded else _ENCODED_SCHEMA
    )
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, encode_batch, return_type)
    )


def decode_tokens(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. If the tokenizer has no decoder,
    the raw tokens are joined with spaces.
    """
    decoder = broadcast_model(df.sparkSession, _Decoder(load_tokenizer(tokenizer_file)))

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return decoder.value(ids)

    return df.withColumn("decoded", decode_batch("token_ids"))


class MergeTable:
    """A byte-level BPE model, indexed for finding the last token of a prefix."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        has_unsupported_options = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        symbols = {
            symbol + ending for symbol in _BYTE_OF_SYMBOL for ending in ("", suffix)
        }
        if (
            model["type"] != "BPE"
            or has_unsupported_options
            or not symbols <= vocabulary.keys()
        ):
            raise ValueError("Only plain byte-level BPE models are supported.")
        self._word_end = {
            symbol: chr(ord(symbol) + _WORD_END_SHIFT * bool(suffix))
            for symbol in _BYTE_OF_SYMBOL
        }
        token_strings = {vocabulary[symbol]: symbol for symbol in _BYTE_OF_SYMBOL}
        token_strings |= {
            vocabulary[symbol + suffix]: end_symbol
            for symbol, end_symbol in self._word_end.items()
        }
        vocab_size = max(vocabulary.values()) + 1
        self._made_at = [-1] * vocab_size
        self._parts = [None] * vocab_size
        self._merged_at = {}
        for rank, (first, second) in enumerate(model["merges"]):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if self._parts[token] or not all(
                part in token_strings or self._parts[part] for part in (left, right)
            ):
                raise ValueError(
                    "Each token must come from one merge, after the merges of its parts."
                )
            # A token is reachable only if no earlier merge crosses the boundary between its two parts.
            if (
                left in token_strings
                and right in token_strings
                and self._stay_apart(left, right)
            ):
                token_strings[token] = token_strings[left] + token_strings[right]
            self._made_at[token], self._parts[token], self._merged_at[left, right] = (
                rank,
                (left, right),
                rank,
            )
        self._tokens_ending = _build_suffix_token_index(token_strings)

    def encode(self, words: list[str]) -> list[bytes]:
        """Return the token ids of each word, packed as 32-bit integers."""
        suffix_index = self._tokens_ending
        is_valid_pair = cache(self._stay_apart)
        encoded = {}
        # For each prefix of the current path: its last token and that token's start offset.
        path = [(-1, 0)]
        stack = [(symbol, child, 1, "") for symbol, child in self._trie(words).items()]
        while stack:
            symbol, node, depth, suffix = stack.pop()
            suffix += symbol
            while suffix not in suffix_index:
                suffix = suffix[1:]
            for token, length in suffix_index[suffix]:
                if length == depth or is_valid_pair(path[depth - length][0], token):
                    break
            path[depth:] = [(token, depth - length)]
            for symbol, child in node.items():
                if symbol:
                    stack.append((symbol, child, depth + 1, suffix))
                else:
                    encoded[child] = _backtrack_tokens(path)
        return [encoded[word] for word in words]

    def _trie(self, words: Iterable[str]) -> dict:
        """Build a trie of nested dicts keyed by symbol. Each word is stored in its terminal node under the empty string."""
        root = {}
        for word in words:
            node = root
            for symbol in word[:-1] + self._word_end[word[-1]]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node[""] = word
        return root

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenation of two tokens encodes to the same two tokens.

        Their merges are undone in reverse order. At each step, the pair at the boundary must not have a merge that
        takes priority, meaning one of lower rank, or of equal rank and further left.
        """
        token_ranks = self._made_at
        merge_ranks = self._merged_at
        rank_limit = math.inf
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = self._parts[left][1]
            elif token_ranks[right] >= 0:
                rank_limit = token_ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


def _build_suffix_token_index(
    token_strings: dict[int, str],
) -> dict[str, tuple[tuple[int, int], ...]]:
    """Map each token prefix to the (token, length) of every token that is a suffix of it, longest first."""
    exact_matches = {
        text: ((token, len(text)),) for token, text in token_strings.items()
    }
    prefixes = {
        text[:length] for text in exact_matches for length in range(1, len(text) + 1)
    }
    suffix_index = {"": ()}
    for prefix in sorted(prefixes, key=len):
        suffix = prefix[1:]
        while suffix not in suffix_index:
            suffix = suffix[1:]
        suffix_index[prefix] = exact_matches.get(prefix, ()) + suffix_index[suffix]
    return suffix_index


def _backtrack_tokens(path: list[tuple[int, int]]) -> bytes:
    ids, depth = [], len(path) - 1
    while depth:
        token, depth = path[depth]
        ids.append(token)
    return pack_ids(ids[::-1])


class _Decoder:
    def __init__(self, tokenizer: Tokenizer):
        decoder = json.loads(tokenizer.to_str())["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError("Only the byte-level decoder is supported.")
        tokens = [
            tokenizer.id_to_token(token_id)
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        to_bytes = _token_bytes if decoder else str.encode
        self._tokens = pa.array(
            [*(token and to_bytes(token) for token in tokens), None], pa.large_binary()
        )
        self._separator = b"" if decoder else b" "

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(
            np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False)), offsets
        )
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(
            token_lists, pa.scalar(self._separator, pa.large_binary())
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _token_bytes(token: str) -> bytes:
    if all(symbol in _BYTE_OF_SYMBOL for symbol in token):
        return bytes(map(_BYTE_OF_SYMBOL.get, token))
    return token.encode()
