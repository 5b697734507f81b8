"""Toxicity scoring with multiple-instance learning.

Labels are only available at the document level. A logistic model scores each sentence from its words,
and a document is toxic if any sentence is (noisy-or; Maron and Lozano-Pérez, 1998). Fitting the document
labels through this rule trains the sentence model, which can then locate the toxic sentences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.batches import (
    LOWERCASE_PUNCTUATION_TABLE,
    Words,
    to_code_point_offsets,
    find_sorted,
    group_by_text,
    apply_text_udf,
    get_bytes_and_offsets,
    struct_array,
)
from playledger.llm.columns import text_or_empty, with_struct_fields
from playledger.llm.subsets import sample_by_id

# Features are the whole word plus prefixes and suffixes of these byte lengths, which generalize to unseen inflections.
PREFIX_BYTES = range(3, 11)
SUFFIX_BYTES = range(4, 7)

# A feature only gets a weight if it is at least this many times as frequent in toxic documents as in clean ones.
MIN_ENRICHMENT = 3.0
L1_PENALTY = 0.2
L2_PENALTY = 0.02
LEARNING_RATE = 0.15
TRAINING_STEPS = 200

_RESULT_SCHEMA = "score double, toxic_sentences array<struct<start bigint, end bigint, score double>>"
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level model with a bias and one weight per feature. `features` is sorted, and 0 means no feature."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        sentences = _Sentences.of(texts)
        words = sentences.words
        indices, found = find_sorted(self.features, _extract_features(words.vocabulary))
        word_weights = (self.weights[indices] * found).sum(axis=1)
        logits = self.bias + np.bincount(
            sentences.of_word, word_weights[words.codes], len(sentences.text)
        )
        hazards = np.logaddexp(0, logits)
        toxic_idx = np.flatnonzero(logits >= 0)
        spans = np.stack(
            (
                words.starts[sentences.bounds[toxic_idx]],
                words.ends[sentences.bounds[toxic_idx + 1] - 1],
            )
        )
        start, end = to_code_point_offsets(texts, sentences.text[toxic_idx], spans)
        scored_spans = struct_array(
            start=start, end=end, score=_hazard_to_probability(hazards[toxic_idx])
        )
        return struct_array(
            score=_hazard_to_probability(
                np.bincount(sentences.text, hazards, len(texts))
            ),
            toxic_sentences=group_by_text(
                sentences.text[toxic_idx], len(texts), scored_spans
            ),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 20_000_000,
) -> ToxicityModel:
    """Train a model on the documents that have an entry in `labels` (doc_id, toxic 0 or 1).

    Documents are sampled by id hash, up to `max_documents` rows and `max_bytes` of text.
    Null labels and texts without words are ignored, and examples are deduplicated. If no example is toxic,
    the model never predicts toxicity.
    """
    valid_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .distinct()
    )
    sampled_labels = F.broadcast(sample_by_id(valid_labels, max_documents))
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .where(F.octet_length("text") <= max_bytes)
        .select("text", "toxic")
        .distinct()
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.orderBy(F.xxhash64("text"), "toxic")
    )
    sample = (
        examples.withColumn("bytes", cumulative_bytes)
        .where(F.col("bytes") <= max_bytes)
        .toArrow()
    )
    return _fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that any sentence is toxic, and `toxic_sentences`, those scoring at least 0.5.

    Sentence spans run from the first word to the last, as end-exclusive code point offsets. Scores depend only on
    the full text, so duplicate rows get the same score. Text that is null, empty or has no words scores 0. No shuffle
    is required. Empty input produces empty output, and existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, model, _RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _Sentences:
    """Sentence boundaries. Sentence i spans words `bounds[i]:bounds[i + 1]`, and `text[i]` is its document index."""

    words: Words
    bounds: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        """Split texts into sentences at newlines and at `.`, `?` or `!` followed by whitespace."""
        words = Words.of(texts, LOWERCASE_PUNCTUATION_TABLE)
        data, _ = get_bytes_and_offsets(texts)
        punctuation = np.flatnonzero(
            (data[:-1] == ord(".")) | (data[:-1] == ord("?")) | (data[:-1] == ord("!"))
        )
        ends = np.concatenate(
            (
                punctuation[data[punctuation + 1] <= ord(" ")],
                np.flatnonzero(data == ord("\n")),
            )
        )
        is_boundary = np.zeros(len(words.codes) + 1, bool)
        is_boundary[np.searchsorted(words.starts, ends)] = is_boundary[words.bounds] = (
            True
        )
        bounds = np.flatnonzero(is_boundary)
        return cls(
            words, bounds, np.searchsorted(words.bounds, bounds[:-1], "right") - 1
        )

    @property
    def of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.text)), np.diff(self.bounds))


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert a hazard, -log(1 - p), back to the probability p. Noisy-or reduces to a sum of hazards."""
    return 1.0 - np.exp(-hazard)


def _extract_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of 64-bit feature hashes per word, with 0 where the word is too short for a feature."""
    data, offsets = get_bytes_and_offsets(
        pc.utf8_lower(vocabulary.cast(pa.large_string()))
    )
    starts, ends = offsets[:-1], offsets[1:]
    powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(len(data), pow(_HASH_BASE, -1, 1 << 64), np.uint64))
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * powers)))
    spans = [
        (starts, ends, 1),
        *((starts, np.minimum(starts + size, ends), size) for size in PREFIX_BYTES),
        *((np.maximum(ends - size, starts), ends, size) for size in SUFFIX_BYTES),
    ]
    return np.column_stack(
        [
            (
                (prefix_sums[stop] - prefix_sums[start]) * inverses[start]
                + np.uint64(i << 32)
            )
            * (ends - starts >= size)
            for i, (start, stop, size) in enumerate(spans)
        ]
    )


def _select_enriched_features(
    words: Words, word_features: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return 0 followed by the sorted features enriched in toxic documents. Words count once per document."""
    vocab_size = len(words.vocabulary)
    pair_keys = np.sort(
        np.repeat(np.arange(len(is_toxic)), np.diff(words.bounds)) * vocab_size
        + words.codes
    )
    doc_idx, word_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(vocab_size, 1)
    )
    toxic_freq, clean_freq = (
        np.bincount(word_idx[is_toxic[doc_idx] == label], minlength=vocab_size)
        for label in (True, False)
    )
    features = np.union1d(word_features[toxic_freq > 0], np.zeros(1, np.uint64))
    toxic_counts, clean_counts = np.zeros((2, len(features)))
    for column in word_features.T:
        indices, found = find_sorted(features, column)
        toxic_counts += np.bincount(indices, toxic_freq * found, len(features))
        clean_counts += np.bincount(indices, clean_freq * found, len(features))
    expected = clean_counts * toxic_freq.sum() / max(clean_freq.sum(), 1)
    return features[(features == 0) | (toxic_counts >= MIN_ENRICHMENT * (expected + 1))]


def _fit(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Minimize the regularized log loss with Adam. Weights are non-negative, so padding cannot lower a score."""
    sentences = _Sentences.of(texts)
    words = sentences.words
    word_features = _extract_features(words.vocabulary)
    features = _select_enriched_features(words, word_features, is_toxic)
    indices, found = find_sorted(features, word_features)
    feature_idx = indices * found
    has_features = feature_idx.any(axis=1)
    mask = has_features[words.codes]
    feature_idx = feature_idx[has_features]
    word_idx = (np.cumsum(has_features) - 1)[words.codes[mask]]
    sentence_idx = sentences.of_word[mask]

    # The parameter vector holds the weights followed by the bias.
    parameters, moment1, moment2 = np.zeros((3, len(features) + 1))
    parameters[-1] = np.log((is_toxic.sum() + 0.01) / (len(sentences.text) + 1))
    weights = parameters[:-1]
    for step in range(1, TRAINING_STEPS + 1):
        logits = parameters[-1] + np.bincount(
            sentence_idx,
            weights[feature_idx].sum(axis=1)[word_idx],
            len(sentences.text),
        )
        hazards = np.logaddexp(0, logits)
        doc_hazards = np.clip(
            np.bincount(sentences.text, hazards, len(texts)), 1e-12, 50
        )
        logit_grad = np.where(is_toxic, -1 / np.expm1(doc_hazards), 1)[
            sentences.text
        ] * _hazard_to_probability(hazards)
        word_grad = np.bincount(word_idx, logit_grad[sentence_idx], len(feature_idx))
        weight_grad = np.bincount(
            feature_idx.ravel(),
            np.repeat(word_grad, feature_idx.shape[1]),
            len(weights),
        )
        gradient = np.append(
            weight_grad + L1_PENALTY + L2_PENALTY * weights, logit_grad.sum()
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        parameters -= (
            LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-3)
        )
        weights[0] = 0
        np.maximum(weights, 0, out=weights)
    selected = (features == 0) | (weights > 0)
    return ToxicityModel(
        features[selected],
        weights[selected],
        parameters[-1] if is_toxic[sentences.text].any() else -np.inf,
    )
