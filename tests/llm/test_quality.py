import math
import random
import re
from collections import Counter

import pytest

from playledger.llm import queries
from playledger.llm.quality import (
    drop_low_quality,
    fit_log_ratios,
    score_quality,
    sample_trusted_documents,
)
from playledger.llm.tables import read_text_table
from playledger.reports import create_report_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    assert_no_python_udfs,
    collect_sorted_by_id,
    documents,
    generate_prose,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "\n", "#|", " "], k=size))
        for size in range(120)
    ]
    at_repetition_threshold = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        at_repetition_threshold,
        "x\n \nx\n \nx\r\n",
    ]
    scored_df = score_quality(documents(spark, texts), [0])
    assert_no_python_udfs(scored_df)
    rows = collect_sorted_by_id(scored_df)
    assert [tuple(row[name] for name in MEASURES) for row in rows] == list(
        map(plain_measures, texts)
    )
    assert all(row.kept != row.base_failed for row in rows)


def test_log_ratio_is_mean_over_unigrams_bigrams_and_punctuation(spark):
    target_df = documents(spark, ["a a", None])
    raw_df = documents(spark, ["a a", "(b!", ""])
    log_ratios = fit_log_ratios(target_df, raw_df, smoothing=1)
    # After scaling to the target, the raw counts are 1 for "a" and 0.5 each for "a a", "(b!", "(" and "!".
    expected = [(2 * math.log(3 / 2) + math.log(2 / 1.5)) / 3, math.log(1 / 1.5), 0]
    assert [
        row.log_ratio for row in collect_sorted_by_id(score_quality(raw_df, log_ratios))
    ] == pytest.approx(expected, abs=1e-6)


def test_drops_texts_dissimilar_to_trusted_documents(spark):
    low_quality_texts = [
        generate_prose(seed, 60).replace(" ", "@@ ") for seed in range(100, 110)
    ]
    docs_df = documents(
        spark,
        [*(generate_prose(seed, 60) for seed in range(40)), *low_quality_texts, None],
    )
    labels = [
        *((doc_id, 1) for doc_id in range(15)),
        (3, 1),
        (40, 0),
        (41, None),
        (None, 1),
    ]
    trusted_df = sample_trusted_documents(
        docs_df, create_report_df(spark, labels, "doc_id bigint, quality int")
    )
    assert (
        collect_sorted_by_id(
            drop_low_quality(docs_df, fit_log_ratios(trusted_df, docs_df))
        )
        == collect_sorted_by_id(docs_df)[:40]
    )


def test_log_ratios_are_zero_without_trusted_documents(spark):
    assert fit_log_ratios(
        documents(spark, []), documents(spark, ["a b"]), buckets=4
    ) == [0, 0, 0, 0]


def test_score_quality_only_adds_columns(spark):
    assert_only_adds_columns(
        spark, lambda docs_df: score_quality(docs_df, [5, -5]), generate_prose(1, 20)
    )


def test_sample_document_verdicts_match_labels(spark, medium_dir, corpus):
    rows = queries.quality_verdicts(spark, medium_dir).collect()
    expected = {doc_id: plain_measures(text) for doc_id, text in corpus.items()}
    assert {
        row.doc_id: tuple(row[name] for name in MEASURES) for row in rows
    } == expected
    labels = dict(
        read_text_table(spark, medium_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    matches_label = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches_label) > 0.99 * len(matches_label)
