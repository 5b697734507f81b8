"""Tokenization cache that avoids re-encoding repeated chunks of text."""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playledger.llm.batches import WHITESPACE_TABLE, Words, get_bytes_and_offsets

WORD_TOKENIZER = "word_bpe_49k.json"

MEMO_BYTES = 24 << 20

# Byte-level vocabularies map these bytes to the same code points, and all others to code points from U+0100 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOL_OF_BYTE = {byte: chr(byte) for byte in _VISIBLE_BYTES} | {
    byte: chr(0x100 + index)
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}

# Matches most chunks of Latin-script prose: one lowercase word with optional trailing punctuation.
_PLAIN_CHUNK = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?]*)")

Encode = Callable[[list[str]], Iterable[bytes]]


def word_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-level tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. The file is read only on the driver."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_ids(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class MemoizedEncoder:
    """Encodes batches of texts to packed token ids, caching up to `MEMO_BYTES` of results."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._texts = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        # Build the hash table on the input texts, so that it fits in the CPU cache, and probe it with the cached texts.
        matches = pc.index_in(self._texts, texts)
        cache_indices = np.full(len(texts), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_texts = texts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(matches) + np.arange(len(new_texts))
        new_ids = pa.array(
            self._encode(new_texts.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        self._texts, self._ids = pa.concat_arrays(
            [self._texts, new_texts]
        ), pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(cache_indices)
        while self._texts.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Evict the newest entries, since frequent texts tend to be seen first.
            retained = slice(len(self._texts) * 3 // 4)
            self._texts, self._ids = self._texts[retained], self._ids[retained]
        return ids


class ChunkCache:
    """Encodes texts as lists of token ids, given a function from pre-tokenized words to packed ids (see `pack_ids`).

    If the tokenizer ignores whitespace, texts are split into chunks on whitespace; otherwise each text is one chunk.
    Uncached chunks are split into special tokens and words by the tokenizer's own rules, and uncached words are encoded.
    """

    def __init__(self, encode_words: Encode, tokenizer: Tokenizer):
        self._words, self._chunks = MemoizedEncoder(encode_words), MemoizedEncoder(
            self._encode_chunks
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        non_literal = (
            t.single_word or t.lstrip or t.rstrip or (t.normalized and self._normalizer)
            for t in added_tokens.values()
        )
        if any(non_literal) or self._pre_tokenizer is None:
            raise ValueError(
                "The tokenizer must cut text into words, and match its added tokens literally."
            )
        self._special = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first or '(?!)'})")

        self._ignores_spacing = self._pieces(" a \t\n\v\f\rb ") == self._pieces(
            "a"
        ) + self._pieces("b")
        probes = [
            *self._special,
            *(
                f"A{chr(code) * 2}{suffix}"
                for code in range(256)
                for suffix in ("", "b", ".,;:!?")
            ),
        ]
        self._cuts_plainly = all(
            list(filter(None, fast_split)) == self._pieces(probe)
            for probe in probes
            if (fast_split := _split_plain_chunk(probe))
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._ignores_spacing:
            chunks = Words.of(texts, WHITESPACE_TABLE)
            ids, offsets = get_bytes_and_offsets(
                self._chunks(chunks.vocabulary.cast(pa.large_string())).take(
                    chunks.codes
                )
            )
            offsets = offsets[chunks.bounds]
        else:
            ids, offsets = get_bytes_and_offsets(
                self._chunks(texts.cast(pa.large_string()))
            )
        return pa.ListArray.from_arrays(offsets // 4, ids.view(np.int32))

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        pieces = [
            self._cuts_plainly and _split_plain_chunk(chunk) or self._pieces(chunk)
            for chunk in chunks
        ]
        encoded = {"": b""} | {
            token_id: pack_ids([token_id]) for token_id in self._special.values()
        }
        words = list(set().union(*pieces).difference(encoded))
        ids = self._words(pa.array(words, pa.large_string()))
        encoded.update(zip(words, ids.to_numpy(zero_copy_only=False), strict=True))
        return (
            b"".join(map(encoded.__getitem__, chunk_pieces)) for chunk_pieces in pieces
        )

    def _pieces(self, chunk: str) -> list[str | int]:
        """Split a chunk into normalized, pre-tokenized words and special token ids, in order."""
        pieces = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                pieces.append(self._special[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pieces += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pieces


def _split_plain_chunk(chunk: str) -> Sequence[str] | None:
    """Split a plain chunk with a regex. This fast path is used only if it agrees with the tokenizer on all probe strings."""
    match = _PLAIN_CHUNK.fullmatch(chunk.lower())
    if match is None or chunk.isascii():
        return match and match.groups()
    return match[1].encode().decode("latin-1").translate(SYMBOL_OF_BYTE), match[2]
