"""Quality filtering by a likelihood ratio of hashed n-grams (as in Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023), plus a few heuristic rules. Implemented with native Spark expressions.

Unigrams, bigrams and punctuation runs are hashed into buckets. One multinomial over the buckets models trusted
text, and another models the raw corpus. A document's mean log ratio is near zero if it is equally likely under both,
and well below zero if its features occur only in the raw corpus.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.columns import (
    char_class,
    constant,
    filter_by_text,
    let,
    split_at,
    text_or_empty,
    with_struct_fields,
)
from playledger.llm.subsets import sample_by_id

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MIN_LOG_RATIO = -0.3

# Weights are fixed-point integers (millionths of a nat), so results do not depend on summation order.
_LOG_RATIO_SCALE = 1_000_000
_SYMBOLS = "#*$%&|<>"


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> DataFrame:
    """Return documents whose `quality` label is 1, sampling at most `max_documents` ids by hash."""
    trusted_ids = sample_by_id(
        labels.where(F.col("quality") == 1).select("doc_id").distinct(), max_documents
    )
    return docs.join(F.broadcast(trusted_ids), "doc_id", "left_semi")


def fit_log_ratios(
    target_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = 1 << 15,
    smoothing: float = 5.0,
) -> list[int]:
    """Return each bucket's log probability ratio of `target_docs` to `raw_docs`, in millionths of a nat.

    All n-grams in both corpora are counted. Raw counts are scaled to the target size, and `smoothing` is added to
    both, so low-count buckets stay near zero. If the target has no words, all ratios are zero.
    """
    features = let(
        _hash_words(_words()),
        lambda hashes: _extract_features(hashes, _extract_punctuation()),
    ).alias("features")

    def count_by_bucket(df: DataFrame, count_col: str) -> DataFrame:
        # A plain `explode` would add a filter that recomputes the features.
        exploded = (
            df.select(features)
            .select(F.explode_outer("features").alias("feature"))
            .dropna()
        )
        return (
            exploded.groupBy(_bucket(F.col("feature"), buckets))
            .count()
            .toDF("bucket", count_col)
        )

    counts = (
        count_by_bucket(target_docs, "target")
        .join(count_by_bucket(raw_docs, "raw"), "bucket", "full")
        .fillna(0)
    )
    global_window = Window.partitionBy()
    scale = F.sum("target").over(global_window) / F.greatest(
        F.sum("raw").over(global_window), F.lit(1)
    )
    log_ratio = F.log(
        (F.col("target") + smoothing) / (F.col("raw") * scale + smoothing)
    )
    weights = dict(
        counts.select(
            "bucket", F.round(log_ratio * _LOG_RATIO_SCALE).cast("int")
        ).collect()
    )
    return [weights.get(bucket, 0) for bucket in range(buckets)]


def score_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each row. Text is split into words on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters among `#*$%&|<>`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text
    - `base_failed`: the text has fewer than 10 words, or more than 20% of them are in repeated 5-grams
    - `log_ratio`: the mean of `log_ratios` over unigrams, bigrams and punctuation runs, in nats
    - `kept`: the base rules pass, and `log_ratio` is at least `min_log_ratio`

    Null and empty texts score zero on every metric and are not kept. Each row is scored independently on its full
    text, so duplicate rows get the same result. No shuffle is required.
    Empty input produces an empty result. Existing columns with the same names are overwritten.
    """
    weights = constant(list(log_ratios), "array<bigint>")

    def mean_weight(features: Column) -> Column:
        total = F.aggregate(
            features,
            F.lit(0).cast("long"),
            lambda acc, x: acc + weights[_bucket(x, len(log_ratios))],
        )
        return total / F.greatest(F.size(features), F.lit(1)) / _LOG_RATIO_SCALE

    def compute_metrics(words: Column, hashes: Column, punctuation: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(
                F.array_join(punctuation, ""), F.lit(char_class(_SYMBOLS))
            ),
            "n_dup_lines": _count_duplicate_lines(),
            "n_repeat_words": let(
                _hash_ngrams(hashes, REPEAT_WINDOW), _count_repeated_words
            ),
        }
        log_ratio = let(_extract_features(hashes, punctuation), mean_weight).alias(
            "log_ratio"
        )
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            log_ratio,
        )

    def score_words(words: Column) -> Column:
        return let(
            _hash_words(words),
            lambda hashes: let(
                _extract_punctuation(),
                lambda runs: compute_metrics(words, hashes, runs),
            ),
        )

    scored_docs = with_struct_fields(docs, let(_words(), score_words))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    passes_filters = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return with_struct_fields(
        scored_docs,
        F.struct(base_failed.alias("base_failed"), passes_filters.alias("kept")),
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows kept by `score_quality`, unchanged."""
    return filter_by_text(
        docs,
        lambda texts: score_quality(texts, log_ratios, min_log_ratio).where("kept"),
    )


def _words() -> Column:
    return split_at(text_or_empty(), string.whitespace)


def _extract_punctuation() -> Column:
    return F.regexp_extract_all(
        text_or_empty(), F.lit(f"{char_class(string.punctuation)}+"), 0
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash_ngrams(hashes: Column, ngram_size: int) -> Column:
    """Hash each n-gram by shifting and XORing its word hashes, which is much cheaper than rehashing."""

    def combine_hashes(start: Column) -> Column:
        shifted_hashes = (
            F.shiftleft(hashes[start + offset], offset)
            for offset in range(1, ngram_size)
        )
        return reduce(
            lambda acc, shifted: acc.bitwiseXOR(shifted), shifted_hashes, hashes[start]
        )

    last_start = F.size(hashes) - ngram_size
    return F.when(
        last_start >= 0, F.transform(F.sequence(F.lit(0), last_start), combine_hashes)
    ).otherwise(F.array())


def _extract_features(hashes: Column, punctuation: Column) -> Column:
    return F.concat(hashes, _hash_ngrams(hashes, 2), _hash_words(punctuation))


def _bucket(feature: Column, buckets: int) -> Column:
    return F.pmod(feature, F.lit(buckets))


def _count_duplicate_lines() -> Column:
    nonblank_lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S")
    )
    return let(
        nonblank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting by 64-bit hash makes duplicate windows adjacent."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_repeat(window: Column, i: Column) -> Column:
            return (window.hash == F.get(sorted_windows, i - 1).hash) | (
                window.hash == F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_repeat).start)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    sorted_windows = F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats, let(let(sorted_windows, find_repeat_starts), count_covered_words)
    ).otherwise(0)
