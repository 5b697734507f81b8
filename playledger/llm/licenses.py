"""Detect license notices with prioritized regex rules, using only native Spark expressions.

Text is normalized to lowercase words separated by single spaces, so rules can ignore punctuation, comment markers and
line breaks. A single set intersection finds the keywords in the text, and only the rules for those keywords are
evaluated. Overlapping detections are then resolved by containment and priority.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.text import lower_case
from playledger.llm.columns import (
    NOT_ALPHANUMERIC,
    constant,
    let,
    split_at,
    text_or_empty,
    with_struct_fields,
)
from playledger.llm.license_rules import RULES, Rule

_RULE_TYPE = "array<struct<label string, keyword string, pattern string, score double, is_base boolean, rank int>>"
# Marks the start of a match. This character never appears in normalized text.
_MATCH_MARKER = "<"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `n_words` and the detected `licenses`, ordered by position in the text.

    Each detection has a `label`, a `score`, a word span [`first_word`, `stop_word`) and its rule's `is_base` flag.
    Rules are prioritized by score, then by position in `rules`. Detections contained in another are suppressed
    first, followed by any that overlap a remaining detection of higher priority. Detections from base rules are
    always reported.

    Null and empty texts have no words and no detections. Each row is scanned in full and independently, in
    near-linear time, so duplicate rows get the same result. No shuffle is required.
    Empty input yields empty output, and existing columns with the same names as the output columns are replaced.
    """
    sorted_rules = sorted(rules, key=lambda rule: -rule.score)
    rule_table = constant(
        [
            rule._asdict() | {"pattern": f"(?<= )(?:{rule.pattern})(?= )", "rank": rank}
            for rank, rule in enumerate(sorted_rules)
        ],
        _RULE_TYPE,
    )
    all_keywords = constant(sorted({rule.keyword for rule in rules}), "array<string>")

    def detect(words: Column, keywords: Column) -> Column:
        candidate_rules = F.filter(
            rule_table, lambda rule: F.array_contains(keywords, rule.keyword)
        )
        padded = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return let(
            padded,
            lambda text: F.flatten(
                F.transform(
                    candidate_rules, lambda rule: _find_rule_matches(text, rule)
                )
            ),
        )

    def scan(words: Column) -> Column:
        licenses = let(
            F.array_intersect(words, all_keywords),
            lambda keywords: F.when(
                F.size(keywords) > 0, let(detect(words, keywords), _resolve_overlaps)
            ).otherwise(F.array()),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), licenses.alias("licenses")
        )

    return with_struct_fields(
        docs, let(split_at(lower_case(text_or_empty()), NOT_ALPHANUMERIC), scan)
    )


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Return a rule's detections. Spark doesn't expose match offsets, so mark each first word and find its index."""
    marked_words = F.split(
        F.trim(F.regexp_replace(text, rule.pattern, F.lit(f"{_MATCH_MARKER}$0"))), " "
    )
    starts = F.array_compact(
        F.transform(
            marked_words, lambda word, i: F.when(word.startswith(_MATCH_MARKER), i)
        )
    )

    def build_detection(start: Column, match: Column) -> Column:
        stop = start + F.size(F.split(match, " "))
        rule_fields = (
            rule[name].alias(name) for name in ("rank", "label", "score", "is_base")
        )
        return F.struct(
            start.alias("first_word"), stop.alias("stop_word"), *rule_fields
        )

    detections = F.zip_with(
        starts, F.regexp_extract_all(text, rule.pattern, 0), build_detection
    )
    return F.when(F.regexp_like(text, rule.pattern), detections).otherwise(F.array())


def _resolve_overlaps(detections: Column) -> Column:
    def containment_key(detection: Column) -> Column:
        return F.array(-detection.stop_word, detection.first_word, detection["rank"])

    # A detection is contained in any other that covers its first word and ends no earlier.
    outermost = _suppress_overlaps(detections, containment_key, at_first_word_only=True)
    resolved = let(
        outermost,
        lambda spans: _suppress_overlaps(
            spans, lambda d: d["rank"], at_first_word_only=False
        ),
    )
    reported = F.concat(
        F.filter(detections, lambda d: d.is_base),
        F.filter(resolved, lambda d: ~d.is_base),
    )
    return F.transform(F.sort_array(reported), lambda d: d.dropFields("rank"))


def _suppress_overlaps(
    detections: Column, order: Callable[[Column], Column], at_first_word_only: bool
) -> Column:
    """Keep the detections that rank first by `order` at every word they cover.

    With `at_first_word_only`, only a detection's first word is checked. Sorting one entry per covered word avoids
    comparing all pairs of detections.
    """

    def expand_to_words(detection: Column, idx: Column) -> Column:
        return F.transform(
            F.sequence(detection.first_word, detection.stop_word - 1),
            lambda word: F.struct(
                word.alias("word"), order(detection).alias("order"), idx.alias("number")
            ),
        )

    def get_unsuppressed_indices(entries: Column) -> Column:
        def is_suppressed(entry: Column, i: Column) -> Column:
            outranked = F.get(entries, i - 1).word == entry.word
            return (
                outranked & (entry.word == detections[entry.number].first_word)
                if at_first_word_only
                else outranked
            )

        return F.array_except(entries.number, F.filter(entries, is_suppressed).number)

    indices = let(
        F.sort_array(F.flatten(F.transform(detections, expand_to_words))),
        get_unsuppressed_indices,
    )
    return F.transform(indices, lambda idx: detections[idx])
