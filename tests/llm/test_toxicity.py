import random
import zlib

import pytest

from playledger.llm import queries
from playledger.llm.tables import read_text_table
from playledger.llm.toxicity import fit_toxicity, score_toxicity
from playledger.reports import create_report_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    collect_sorted_by_id,
    documents,
    generate_prose,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic words that stand in for insults.
INSULTS = ["grumbar", "grumbel", "grumbot", "zorkwit"]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    insults = [f" {rng.choice(INSULTS)} " * (seed % 4 == 0) for seed in range(400)]
    texts = [
        f"{generate_prose(seed, 40)} {insults[seed]}{generate_prose(-seed, 40)}"
        for seed in range(400)
    ]
    labels = [(seed, int(bool(insults[seed]))) for seed in range(400)]
    labels += [(0, 1), (None, 1), (1, None), (400, 1), (999, 0)]
    return documents(spark, [*texts, None]), create_report_df(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    texts = [
        "Käse ñu 😀. Kalo ZORKWIT mi! Rasi tu.\nNupe grumbix lo",
        "Kalo mi. Rasi tu.",
    ]
    toxic, clean = collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    flagged_sentences = [
        texts[0][span.start : span.end] for span in toxic.toxic_sentences
    ]
    assert flagged_sentences == ["Kalo ZORKWIT mi", "Nupe grumbix lo"]
    assert toxic.score > 0.9
    assert clean.score < 0.1 and clean.toxic_sentences == []


def test_sentence_scores_combine_by_noisy_or(spark, model):
    texts = ["Kalo grumbar.", "Mi nu.", "Kalo grumbar. Mi nu."]
    first, second, combined = (
        row.score
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    )
    assert 1 - combined == pytest.approx((1 - first) * (1 - second))


def test_edge_case_texts_are_not_flagged_and_long_texts_are_not_truncated(spark, model):
    *edge_case_rows, long_row = collect_sorted_by_id(
        score_toxicity(
            documents(spark, [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} zorkwit"]),
            model,
        )
    )
    assert [row.score for row in edge_case_rows[:4]] == [0, 0, 0, 0]
    assert all(
        0 <= row.score <= 1 and not row.toxic_sentences for row in edge_case_rows
    )
    assert long_row.toxic_sentences[-1].end == len(long_row.text)


def test_scores_are_independent_of_other_rows_and_columns(spark, model):
    assert_only_adds_columns(
        spark, lambda docs: score_toxicity(docs, model), "Kalo zorkwit."
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(400, 1)]])
def test_score_is_zero_without_toxic_training_examples(spark, examples, labels):
    model = fit_toxicity(examples[0], create_report_df(spark, labels, LABEL_SCHEMA))
    assert score_toxicity(documents(spark, ["zorkwit"]), model).first().score == 0


def test_training_sample_is_independent_of_partitioning(examples):
    docs, labels = examples
    limits = {"max_documents": 200, "max_bytes": 60_000}
    baseline, repartitioned = (
        fit_toxicity(df, labels, **limits) for df in (docs, docs.repartition(5))
    )
    assert (baseline.features.tolist(), baseline.weights.tolist()) == (
        repartitioned.features.tolist(),
        repartitioned.weights.tolist(),
    )


def test_true_positives_outnumber_errors_on_held_out_documents(
    spark, medium_dir, corpus
):
    scored = queries.toxicity_scores(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in scored} == {
        i: zlib.crc32(b"%d" % i) % 5 == 0 for i in corpus
    }
    labels = dict(
        read_text_table(spark, medium_dir, "labels").select("doc_id", "toxic").collect()
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) > outcomes.count((0, 1)) + outcomes.count((1, 0))
