import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from playledger.llm import queries
from playledger.llm.language import fit_languages, identify_languages
from playledger.llm.tables import read_text_table
from playledger.reports import create_report_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    collect_sorted_by_id,
    documents,
    generate_prose,
)

LABELLED_SCHEMA = "lang string, text string"
OTHER_SYLLABLES = ("schö", "keit", "ung", "pf", "ie", "ka")
EXAMPLES = [
    *(("aa", generate_prose(seed, 80)) for seed in range(6)),
    *(("bb", generate_prose(seed, 80, OTHER_SYLLABLES)) for seed in range(4)),
    ("bb", "Pf, 12 PF!"),
    ("bb", "Pf, 12 PF!"),
    (None, "zzz"),
    ("cc", None),
]


def byte_ngrams(text: str, order: int) -> list[tuple[bytes, int]]:
    data = b" " * order + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", f"{text.lower()} ".encode()
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_code_length(
    training_texts: list[str], text: str, order: int, contexts: set[bytes] | None = None
) -> float:
    counts = defaultdict(Counter)
    for example in training_texts:
        for context, byte in byte_ngrams(example, order):
            for backoff in range(order + 1):
                if contexts is None or context[backoff:] in contexts:
                    counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in byte_ngrams(text, order):
        excluded = set()
        for byte_counts in filter(
            None, (counts.get(context[backoff:]) for backoff in range(order + 1))
        ):
            total = sum(
                n for next_byte, n in byte_counts.items() if next_byte not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte_counts[byte]:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(create_report_df(spark, EXAMPLES, LABELLED_SCHEMA))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    model = fit_languages(create_report_df(spark, EXAMPLES, LABELLED_SCHEMA), order)
    texts = [
        "",
        " Kalo",
        generate_prose(50, 30),
        generate_prose(51, 30, OTHER_SYLLABLES),
        "Unseen: жук 42",
    ]
    assert list(model.trees) == ["aa", "bb"]
    for language, bits in zip(
        model.trees, model.code_lengths(pa.array(texts)), strict=True
    ):
        training_texts = [text for lang, text in EXAMPLES if lang == language]
        assert bits == pytest.approx(
            [reference_code_length(training_texts, text, order) for text in texts]
        )


def test_pruned_tree_backs_off_to_shorter_contexts(spark):
    model = fit_languages(
        create_report_df(spark, [("aa", "aaaaab")], LABELLED_SCHEMA), max_contexts=3
    )
    expected = reference_code_length(
        ["aaaaab"], "baaac", 3, contexts={b"", b"a", b"aa"}
    )
    assert model.code_lengths(pa.array(["baaac"]))[0, 0] == pytest.approx(expected)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, [*EDGE_CASE_TEXTS, "Schöung pfie"]), model)
    )
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert all(
        row.lang_pred in ("aa", "bb") and 0.5 <= row.score <= 1 for row in rows[4:]
    )
    assert [row.lang_pred for row in rows[-2:]] == ["aa", "bb"]


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([("y", "same"), ("x", "same")], ("x", 0.5)), ([], ("und", 0))],
)
def test_handles_ties_and_empty_training_data(spark, examples, expected):
    model = fit_languages(create_report_df(spark, examples, LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, ["some"]), model)
        .select("lang_pred", "score")
        .first()
        == expected
    )


def test_identify_languages_only_adds_columns(spark, model):
    assert_only_adds_columns(
        spark, lambda docs_df: identify_languages(docs_df, model), "Kalo mi."
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.language_predictions(spark, medium_dir).where("held_out")
    labelled_df = predictions_df.join(
        read_text_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
