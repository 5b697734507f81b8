"""Detect credentials in text, including those under nested encodings.

The scan is a breadth-first search starting from the document. Each layer is scanned, and any decodable content is
queued as a new layer until no unseen layers remain. Every finding is mapped back to its span in the original text.
"""

import hashlib
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.batches import apply_text_udf
from playledger.llm.columns import with_struct_fields
from playledger.llm.encoded_layers import Layer, inner_layers


class Detector(NamedTuple):
    """A detection rule. The pattern's last group captures the secret, which must have at least `min_length` characters.

    The reported span is that group. With `whole_match` it is the full match, including e.g. the variable name.
    """

    kind: str
    pattern: re.Pattern[bytes]
    min_length: int
    whole_match: bool = False


class Secret(NamedTuple):
    """A secret's span in the original text, with its encodings ordered from outermost to innermost."""

    kind: str
    start: int
    end: int
    encodings: list[str]


DETECTORS = (
    Detector(
        "assign",
        re.compile(
            rb"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    Detector("access", re.compile(rb"(AKIA[A-Z0-9]+)"), 18),
    Detector("hex", re.compile(rb"([0-9a-f][0-9a-f]{15,})"), 16),
)

# The kind reported when a span's decoded size exceeds the budget. It cannot be verified, so it is treated as a secret.
OVERSIZED = "oversized"
BASE_BUDGET_BYTES = 1 << 24
BUDGET_PER_BYTE = 32

_RESULT_SCHEMA = "secrets array<struct<kind string, start bigint, end bigint, encodings array<string>>>"
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encodings": pa.list_(pa.string()),
    }
)


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a `secrets` column with each finding's kind, end-exclusive code point span and `encodings`.

    Findings are sorted by start, detector order and end. A secret inside compressed data gets the span of the
    entire compressed payload. Null and empty texts have no findings. Each row is scanned independently and in full.
    Empty input produces an empty result. An existing `secrets` column is overwritten.

    To guard against decompression bombs, a text's total decoded size is limited to `BASE_BUDGET_BYTES` plus
    `BUDGET_PER_BYTE` times its size. Any layer that would exceed the limit is reported with the kind `oversized`.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            docs.sparkSession, partial(_scan_batch, detectors=detectors), _RESULT_SCHEMA
        ),
    )


def redact_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans `find_secrets` detects in `text` with `mask`, merging overlaps. Other texts are unchanged."""
    redacted = apply_text_udf(
        docs.sparkSession,
        partial(_redact_batch, detectors=detectors, mask=mask.encode()),
        "string",
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _scan(data: bytes, detectors: Sequence[Detector]) -> list[Secret]:
    """Return one text's secrets with byte offsets, deduplicated across layers by keeping the outermost."""
    layer_by_span = {}
    for kind, layer, start, end in _iter_findings(data, detectors):
        layer_by_span.setdefault((kind, *layer.in_original(start, end)), layer)
    kind_order = {detector.kind: i for i, detector in enumerate(detectors)}
    secrets = (
        Secret(*span, layer.encodings()) for span, layer in layer_by_span.items()
    )
    return sorted(
        secrets,
        key=lambda secret: (
            secret.start,
            kind_order.get(secret.kind, len(kind_order)),
            secret.end,
        ),
    )


def _iter_findings(
    data: bytes, detectors: Sequence[Detector]
) -> Iterator[tuple[str, Layer, int, int]]:
    budget = BASE_BUDGET_BYTES + BUDGET_PER_BYTE * len(data)
    queue, seen = deque([Layer(data)]), set()
    while queue:
        layer = queue.popleft()
        for kind, pattern, min_length, whole_match in detectors:
            for match in pattern.finditer(layer.data):
                start, end = match.span(pattern.groups)
                if end - start >= min_length:
                    yield kind, layer, *(match.span() if whole_match else (start, end))
        for inner in inner_layers(layer, lambda: budget):
            # Deduplicate by content and origin, since a cycle or a different decoding order can repeat a layer.
            layer_key = hashlib.blake2b(inner.data).digest(), inner.origin
            if layer_key in seen:
                continue
            seen.add(layer_key)
            if len(inner.data) > budget:
                yield OVERSIZED, inner, 0, len(inner.data)
            else:
                queue.append(inner)
            budget = max(budget - len(inner.data), 0)


def _scan_batch(texts: pa.Array, detectors: Sequence[Detector]) -> pa.Array:
    findings = [
        _to_code_point_offsets(data, _scan(data, detectors))
        for data in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.StructArray.from_arrays(
        [pa.array(findings, pa.list_(_SECRET_ARROW_TYPE))], ["secrets"]
    )


def _to_code_point_offsets(data: bytes, secrets: list[Secret]) -> list[Secret]:
    if not secrets or data.isascii():
        return secrets
    char_offsets = np.concatenate(
        ([0], np.cumsum(np.frombuffer(data, np.uint8) >> 6 != 2))
    )
    return [
        secret._replace(start=char_offsets[secret.start], end=char_offsets[secret.end])
        for secret in secrets
    ]


def _redact_batch(
    texts: pa.Array, detectors: Sequence[Detector], mask: bytes
) -> pa.Array:
    """Return the redacted texts, with null for texts that contain no secrets."""
    byte_strings = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_redact(data, _scan(data, detectors), mask) for data in byte_strings],
        pa.string(),
    )


def _redact(data: bytes, secrets: list[Secret], mask: bytes) -> str | None:
    if not secrets:
        return None
    clean_segments, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            clean_segments.append(data[cursor : secret.start])
        cursor = max(cursor, secret.end)
    return mask.join([*clean_segments, data[cursor:]]).decode(errors="replace")
