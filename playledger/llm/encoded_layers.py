"""Decode nested encodings one layer at a time, mapping decoded bytes back to their source offsets."""

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

Locator = Callable[[int, int], tuple[int, int]]

_PERCENT_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")
_BACKSLASH_ESCAPE = re.compile(
    rb"""\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|x([0-9A-Fa-f]{2})|u\{([0-9A-Fa-f]{1,6})\}|(?P<itself>[\\"'/]))"""
)
_CHARACTER_ENTITY = re.compile(
    rb"&(?:#[xX](?P<hex>[0-9A-Fa-f]{1,6})|#(?P<decimal>[0-9]{1,7})|(quot|apos|amp));"
)
_NAMED_ENTITIES = {b"quot": b'"', b"apos": b"'", b"amp": b"&"}

# Matches the standard and URL-safe alphabets. Long values may wrap across lines, as in MIME and PEM.
_BASE64 = re.compile(
    rb"[\w+/-][\w+/-]{19}(?:[\w+/-]{40,}(?:\r?\n[\w+/-]{60,})*\r?\n)?[\w+/-]*={0,2}"
)
_TO_STANDARD_ALPHABET = bytes.maketrans(b"-_", b"+/")
_LINE_BREAK = re.compile(rb"\r?\n")
_LINE = re.compile(rb"[^\r\n]{20,}")

# Magic bytes and decompressor factory for each format.
_COMPRESSIONS = {
    "gzip": (re.compile(rb"\x1f\x8b\x08"), lambda: zlib.decompressobj(31)),
    "zlib": (re.compile(rb"\x78[\x01\x5e\x9c\xda]"), zlib.decompressobj),
    "bzip2": (re.compile(rb"BZh[1-9]"), bz2.BZ2Decompressor),
    "xz": (
        re.compile(rb"\xfd7zXZ\x00"),
        lambda: lzma.LZMADecompressor(memlimit=1 << 27),
    ),
}


class Layer:
    """Bytes decoded from an `outer` layer (None for the original document). `locate` maps spans back to that layer."""

    def __init__(
        self,
        data: bytes,
        encoding: str = "",
        outer: "Layer | None" = None,
        locate: Locator | None = None,
    ):
        self.data = data
        self._encoding = encoding
        self._outer = outer
        self._locate = locate
        self.origin = self.in_original(0, len(data))

    @property
    def is_decoded(self) -> bool:
        return self._outer is not None

    def _outwards(self) -> Iterator["Layer"]:
        layer = self
        while layer.is_decoded:
            yield layer
            layer = layer._outer

    def in_original(self, start: int, end: int) -> tuple[int, int]:
        for layer in self._outwards():
            start, end = layer._locate(start, end)
        return start, end

    def encodings(self) -> list[str]:
        return [layer._encoding for layer in self._outwards() if layer._encoding][::-1]


def inner_layers(layer: Layer, remaining_bytes: Callable[[], int]) -> Iterator[Layer]:
    """Yield every layer produced by one decoding step. Decompressed size is capped at `remaining_bytes() + 1`."""
    yield from _unescape_layer(
        layer, "url", _PERCENT_ESCAPE, lambda escape: binascii.unhexlify(escape[1])
    )
    yield from _unescape_layer(
        layer, "unicode", _BACKSLASH_ESCAPE, _decode_backslash_escape
    )
    yield from _unescape_layer(layer, "html", _CHARACTER_ENTITY, _decode_entity)
    for match in _BASE64.finditer(layer.data):
        yield from _iter_base64_layers(_slice_layer(layer, *match.span()))
    if layer.is_decoded:
        yield from _decompress_layer(layer, remaining_bytes)


def _slice_layer(layer: Layer, offset: int, stop: int) -> Layer:
    return Layer(
        layer.data[offset:stop],
        "",
        layer,
        lambda start, end: (offset + start, offset + end),
    )


def _unescape_layer(
    layer: Layer, encoding: str, pattern: re.Pattern, decode: Callable
) -> Iterator[Layer]:
    """Unescape the layer as a whole, so that a plain-text key still precedes its decoded value."""
    chunks, starts, escapes = [], [], []
    consumed = decoded_size = 0
    for escape in pattern.finditer(layer.data):
        literal = layer.data[consumed : escape.start()]
        decoded = decode(escape)
        chunks += literal, decoded
        starts.append(decoded_size + len(literal))
        consumed = escape.end()
        decoded_size = decoded_size + len(literal) + len(decoded)
        escapes.append((decoded_size, escape.start(), consumed))

    def get_source_span(position: int) -> tuple[int, int]:
        idx = bisect_right(starts, position)
        stop, source_start, source_stop = escapes[idx - 1] if idx else (0, 0, 0)
        if position < stop:
            return source_start, source_stop
        return source_stop + position - stop, source_stop + position - stop + 1

    if escapes:
        data = b"".join([*chunks, layer.data[consumed:]])
        yield Layer(
            data,
            encoding,
            layer,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _encode_code_point(code_point: int) -> bytes:
    return chr(min(code_point, 0x10FFFF)).encode(errors="replace")


def _decode_backslash_escape(escape: re.Match) -> bytes:
    return escape["itself"] or _encode_code_point(int(escape[escape.lastindex], 16))


def _decode_entity(entity: re.Match) -> bytes:
    if entity.lastgroup:
        return _encode_code_point(
            int(entity[entity.lastgroup], 16 if entity["hex"] else 10)
        )
    return _NAMED_ENTITIES[entity[entity.lastindex]]


def _iter_base64_layers(layer: Layer) -> Iterator[Layer]:
    """Yield candidate base64 decodings. Multiline input is tried as one wrapped value and as one value per line."""
    if b"\n" in layer.data:
        lines = (
            _slice_layer(layer, *line.span()) for line in _LINE.finditer(layer.data)
        )
        for candidate in (
            *_unescape_layer(layer, "", _LINE_BREAK, lambda _: b""),
            *lines,
        ):
            yield from _iter_base64_layers(candidate)
        return
    # The value may be directly preceded by letters or a path, so try all four alignments.
    for offset in range(4):
        yield _decode_base64(_slice_layer(layer, offset, len(layer.data)))


def _decode_base64(layer: Layer) -> Layer:
    encoded = layer.data.rstrip(b"=").translate(_TO_STANDARD_ALPHABET)
    data = binascii.a2b_base64(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + b"=="
    )

    def locate(start: int, end: int) -> tuple[int, int]:
        return start * 4 // 3, len(layer.data) if end == len(data) else -(-end * 4 // 3)

    return Layer(data, "base64", layer, locate)


def _decompress_layer(
    layer: Layer, remaining_bytes: Callable[[], int]
) -> Iterator[Layer]:
    for encoding, (signature, make_decompressor) in _COMPRESSIONS.items():
        for match in signature.finditer(layer.data):
            decompressor = make_decompressor()
            try:
                data = decompressor.decompress(
                    memoryview(layer.data)[match.start() :], remaining_bytes() + 1
                )
            except (zlib.error, lzma.LZMAError, OSError):
                continue
            if data:
                span = match.start(), len(layer.data) - len(decompressor.unused_data)
                yield Layer(data, encoding, layer, lambda start, end, span=span: span)
