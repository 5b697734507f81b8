"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage takes the previous stage's output and the input table directory. All stages except the last preserve
their input columns, regardless of column names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.bpe import encode_texts
from playledger.llm.chunk_cache import word_tokenizer_file
from playledger.llm.decontamination import drop_contaminated
from playledger.llm.near_duplicates import drop_near_duplicates
from playledger.llm.quality import (
    drop_low_quality,
    fit_log_ratios,
    sample_trusted_documents,
)
from playledger.llm.secret_scan import redact_secrets
from playledger.llm.tables import read_text_table
from playledger.scratch import materialize
from playledger.session import get_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, very short and repetitive texts, and those dissimilar to the documents labelled good."""
    trusted_docs = sample_trusted_documents(
        docs, read_text_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, fit_log_ratios(trusted_docs, docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with each group's lowest id. Texts without words are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and recompute `n_chars`. All rows are kept; null texts are unchanged."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and a SHA-256 hash of the decoded text. Null and empty texts have no tokens."""
    encoded = encode_texts(docs, word_tokenizer_file(), with_decoded=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared checkpoint directory."""
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
