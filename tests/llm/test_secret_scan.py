"""All credentials in this module are fake test values."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib

from playledger.llm import queries, secret_scan
from playledger.llm.encoded_layers import Layer
from playledger.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    collect_sorted_by_id,
    documents,
)

FAKE_AWS_KEY = "AKIA" + "MADEUP00" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def plain_spans(text: str | None, whole_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def b64(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def percent_encode(text: str) -> str:
    return "".join(f"%{byte:02X}" for byte in text.encode())


def test_plaintext_secrets_match_reference_regexes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'é😀 API_KEY\' :  "0123456789abcdef0" {FAKE_AWS_KEY}x {FAKE_AWS_KEY[:17]} {FAKE_AWS_KEY[:18]}',
        "token=short token=exactly12345 token=token:hidden-by-the-first toKen=0123456789ABC",
        f"{'f' * 15} {'f' * 16}G{'0' * 17} passwd\t=tab-is-not-a-space",
        f"{EDGE_CASE_TEXTS[-1]} {FAKE_AWS_KEY}",
    ]
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts)))
    assert [[tuple(secret)[:3] for secret in row.secrets] for row in rows] == list(
        map(plain_spans, texts)
    )


def test_encoded_secrets_map_to_source_spans(spark):
    escaped = "".join(f"\\u{ord(char):04x}" for char in FAKE_AWS_KEY)
    multiline_base64 = (
        base64.encodebytes(
            gzip.compress(f"{EDGE_CASE_TEXTS[-1][:900]} {FAKE_AWS_KEY}".encode())
        )
        .decode()
        .strip()
    )
    cases = [
        (percent_encode(FAKE_AWS_KEY), ["url"]),
        (percent_encode(percent_encode(FAKE_AWS_KEY)), ["url", "url"]),
        (escaped, ["unicode"]),
        ("&#65;&#x4B;" + FAKE_AWS_KEY[2:], ["html"]),
        (b64(FAKE_AWS_KEY), ["base64"]),
        (b64(b64(b64(FAKE_AWS_KEY))), ["base64"] * 3),
        (
            percent_encode(b64(gzip.compress(escaped.encode()))),
            ["url", "base64", "gzip", "unicode"],
        ),
        (
            b64(zlib.compress(bz2.compress(FAKE_AWS_KEY.encode()))),
            ["base64", "zlib", "bzip2"],
        ),
        (
            base64.urlsafe_b64encode(
                lzma.compress(f"{FAKE_AWS_KEY} ".encode() * 9)
            ).decode(),
            ["base64", "xz"],
        ),
        (multiline_base64, ["base64", "gzip"]),
    ]
    rows = collect_sorted_by_id(
        find_secrets(documents(spark, [f"ñ😀 {encoded} end" for encoded, _ in cases]))
    )
    assert [row.secrets for row in rows] == [
        [("access", 3, 3 + len(encoded), encodings)] for encoded, encodings in cases
    ]


def test_redacts_all_occurrences_and_preserves_surrounding_text(spark):
    cases = {
        f'password = "{percent_encode("made-up-value")}" ok': 'password = "[SECRET]" ok',
        f"{b64(FAKE_AWS_KEY)} é {b64(FAKE_AWS_KEY)}": "[SECRET] é [SECRET]",
        b64(
            f"12 bytes in {FAKE_AWS_KEY}Z and after"
        ): f"{b64('12 bytes in ')}[SECRET]{b64(' and after')}",
        f"example.org/go/{b64(FAKE_AWS_KEY)}": "example.org/go/[SECRET]",
        "token=0123456789abcdef-tail, more": "token=[SECRET], more",
        "100% plain \\ text & a_rather_long_identifier_name": "100% plain \\ text & a_rather_long_identifier_name",
        "": "",
        None: None,
    }
    assert [
        row.text
        for row in collect_sorted_by_id(redact_secrets(documents(spark, cases)))
    ] == list(cases.values())


def test_reports_decompression_bomb_as_oversized(spark):
    bomb = b64(bz2.compress(b" " * 20_000_000))
    assert find_secrets(documents(spark, [bomb])).first().secrets == [
        ("oversized", 0, len(bomb), ["base64", "bzip2"])
    ]


def test_stops_recursing_when_layer_decodes_to_itself(monkeypatch):
    visited_layers = []

    def fake_inner_layers(layer: Layer, budget) -> list[Layer]:
        visited_layers.append(layer)
        return [Layer(layer.data, "quine", layer, lambda start, end: (start, end))]

    monkeypatch.setattr(secret_scan, "inner_layers", fake_inner_layers)
    assert secret_scan._scan(FAKE_AWS_KEY.encode(), secret_scan.DETECTORS) == [
        ("access", 0, len(FAKE_AWS_KEY), [])
    ]
    assert len(visited_layers) == 2


def test_find_secrets_only_adds_columns(spark):
    assert_only_adds_columns(spark, find_secrets, f"a {FAKE_AWS_KEY}")


def test_sample_document_spans_match_reference(spark, medium_dir, corpus):
    for row in queries.secret_spans(spark, medium_dir).collect():
        spans = plain_spans(corpus[row.doc_id], whole_match=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row == (
            row.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = ['é token = "0123456789abcdef" ok', "password: too-short", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = ["assign:2:27,hex:11:27", "", ""]
    expected = [
        (n, 0, n, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for n, spans in zip([1, 0, 0], serialized_spans)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.secret_spans(spark, str(tmp_path)))
    ] == expected
