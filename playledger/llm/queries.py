"""Queries that run each text operator on a directory of tables and summarize the results as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.bpe import encode_texts
from playledger.llm.chunk_cache import word_tokenizer_file
from playledger.llm.decontamination import find_contamination
from playledger.llm.language import fit_languages, identify_languages
from playledger.llm.licenses import scan_licenses
from playledger.llm.near_duplicates import group_near_duplicates
from playledger.llm.perspectives import render_perspectives
from playledger.llm.quality import (
    fit_log_ratios,
    score_quality,
    sample_trusted_documents,
)
from playledger.llm.secret_scan import DETECTORS, find_secrets
from playledger.llm.subsets import is_held_out
from playledger.llm.tables import read_text_table
from playledger.llm.token_store import ids_crc32, write_tokens
from playledger.llm.toxicity import fit_toxicity, score_toxicity
from playledger.scratch import new_folder

END_OF_DOCUMENT_ID = 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences. Training excludes the 20% holdout set."""
    docs = read_text_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        docs, read_text_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_sentences",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept as the representative."""
    return group_near_duplicates(read_text_table(spark, sf_dir, "documents"))


def bpe_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_text_table(spark, sf_dir, "documents"),
        word_tokenizer_file(),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with separate counts and positions for the three base phrases."""
    detections = F.col("licenses")
    base_detections = F.filter(detections, lambda detection: detection.is_base)
    return scan_licenses(read_text_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections.first_word).cast("long").alias("first_word"),
        F.array_max(base_detections.first_word).cast("long").alias("last_word"),
        _join_sorted_distinct(base_detections.label).alias("base_labels"),
        _join_sorted_distinct(detections.label).alias("labels"),
        F.coalesce(F.array_max(detections.score), F.lit(0.0)).alias("score"),
    )


def stored_token_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids to Parquet, then read them back and return each document's offset and checksum."""
    docs = read_text_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    store = write_tokens(
        docs,
        output_dir,
        word_tokenizer_file(),
        END_OF_DOCUMENT_ID,
        metadata=["lang", "source"],
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of each document's secrets, with counts and a digest of the plaintext findings.

    The span of an assignment runs from its name to the end of its value.
    """
    detectors = [detector._replace(whole_match=True) for detector in DETECTORS]
    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret.encodings) == 0
    )

    def count_plaintext(kind: str) -> Column:
        return F.size(
            F.filter(plaintext_secrets, lambda secret: secret.kind == kind)
        ).cast("long")

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    return find_secrets(read_text_table(spark, sf_dir, "documents"), detectors).select(
        "doc_id",
        *(
            count_plaintext(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
        ),
        _sha256(format_spans(plaintext_secrets)).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: matched word count, matched items and longest match."""
    docs, benchmark_items = (
        read_text_table(spark, sf_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(F.array_distinct("matches.item_id")).cast("long").alias("n_items"),
        _sha256(_join_sorted_distinct(F.col("matches.item_id"))).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the 20% holdout set."""
    docs = read_text_table(spark, sf_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.where(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes a filter fitted to documents labelled good."""
    docs, labels = (
        read_text_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(sample_trusted_documents(docs, labels), docs)
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return score_quality(docs, log_ratios).select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation as a chat example for each participant, with its loss mask."""
    return render_perspectives(read_text_table(spark, sf_dir, "conversations"))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")
