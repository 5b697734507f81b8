import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playledger.llm import queries
from playledger.llm.license_rules import RULES, parse_rules
from playledger.llm.licenses import scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    assert_no_python_udfs,
    collect_sorted_by_id,
    documents,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    "Released UNDER THE MIT LICENSE.": ["mit"],
    "# Licensed under the Apache License,\n# Version 2.0": ["apache-2", "apache-2"],
    "See www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "under the GNU Lesser General Public License, version 3": ["lgpl-3"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License, version 3. All rights reserved.": [
        "gpl-3",
        "proprietary",
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "Tous droits réservés": ["proprietary"],
    "Er kam mit dem Apache; the public had a license, cc by mail.": [],
    "écc by nc, cc by ncé, UNDER THE MİT LICENSE": [],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def plain_scan(text: str) -> list[tuple]:
    """Detect licenses by brute force: apply every rule and resolve overlapping detections pairwise."""
    normalized = f" {' '.join(split_words(text.lower()))} "
    ranked_rules = sorted(RULES, key=lambda rule: -rule.score)
    detections = [
        (
            normalized.count(" ", 1, match.start()),
            normalized.count(" ", 0, match.end()),
            rank,
        )
        for rank, rule in enumerate(ranked_rules)
        for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", normalized, re.ASCII)
    ]

    def contains(outer: tuple, inner: tuple) -> bool:
        return (
            outer[0] <= inner[0]
            and inner[1] <= outer[1]
            and (outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    outermost = [
        d for d in detections if not any(contains(other, d) for other in detections)
    ]
    top_ranked = [
        d
        for d in outermost
        if not any(o[0] < d[1] and d[0] < o[1] and o[2] < d[2] for o in outermost)
    ]
    return [
        (*d[:2], ranked_rules[d[2]].label)
        for d in sorted(detections)
        if d in top_ranked or ranked_rules[d[2]].is_base
    ]


def test_assigns_most_specific_label_to_notices(spark):
    scanned_df = scan_licenses(documents(spark, NOTICES))
    assert_no_python_udfs(scanned_df)
    assert [
        [detection.label for detection in row.licenses]
        for row in collect_sorted_by_id(scanned_df)
    ] == list(NOTICES.values())


def test_containment_takes_precedence_over_rule_priority(spark):
    rules = [
        *parse_rules("inner <b>\nright <c> d", 0.9),
        *parse_rules("outer <a> b c\ntwin a <b> c", 0.5),
    ]
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, ["a b c", "a b c d", "b a b c x c d"]), rules)
    )
    labels = [[detection.label for detection in row.licenses] for row in rows]
    assert labels == [["outer"], ["right"], ["inner", "outer", "right"]]


@settings(
    max_examples=2,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.tuples(
        *(
            st.from_regex(rule.pattern, fullmatch=True, alphabet=f"{rule.pattern}0x")
            for rule in RULES
        )
    )
)
def test_keyword_prefilter_has_no_false_negatives(spark, samples):
    texts = [
        " ".join(samples[start : start + 5]) for start in range(0, len(samples), 5)
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [
        [tuple(detection)[:3] for detection in row.licenses] for row in rows
    ] == list(map(plain_scan, texts))


def test_scan_licenses_only_adds_columns(spark):
    assert_only_adds_columns(spark, scan_licenses, "CC BY-SA")


def test_counts_base_phrases_at_any_position(spark, tmp_path, corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        *corpus.values(),
        "cc_by_NC " * 5_000,
        f"{EDGE_CASE_TEXTS[-1]} Apache License Version 2",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.license_labels(spark, str(tmp_path))),
        strict=True,
    ):
        words = split_words(text)
        label_by_pos = {
            pos: label
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        labels = ",".join(sorted(set(label_by_pos.values())))
        assert row[1:6] == (
            len(words),
            len(label_by_pos),
            min(label_by_pos, default=None),
            max(label_by_pos, default=None),
            labels,
        )
        assert set(label_by_pos.values()) <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0
