"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal.

Per-feature learning rates let the model learn rare insults as fast as common words, and the L1 penalty
leaves most weights at exactly zero (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
The model is fitted on a bounded sample of the labelled documents. Its sparse weights are then broadcast, and
every text is scored in full without a shuffle.

Both words and their stems are features, so the model generalises to inflections missing from the training data.

Scores depend only on the text. Null or empty text has no features and is scored from the bias alone. Rows are scored
independently, whatever their length, so null ids and duplicates have no effect. Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.ragged import find_sorted, lengths_to_parent_indices
from stormledger.llm.tasks import map_stream, map_texts, broadcast_with_worker_cache
from stormledger.llm.words import NORMALIZED_BYTE_TABLE, HASH_MULTIPLIER, hash_words

# Distances for the word-pair features used alongside unigrams: 1 gives bigrams, larger values give skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Stems are word prefixes of these lengths in characters, so no language-specific rules are needed.
STEM_LENGTHS = (4, 6)

_FEATURE_DTYPE = np.dtype("<u4")
_MODEL_SCHEMA = "features binary, weights binary, bias double"
_PREFILTER_BITS = 20
# Additive smoothing for a feature's per-class counts, applied after scaling both to the total sample size.
_SMOOTHING = 2.0
# Roughly the value of a predictive feature, so that the bias is learned at a similar rate.
_BIAS_VALUE = 3.0


class TrainingConfig(NamedTuple):
    """Sampling limits and optimiser hyperparameters.

    The sample takes up to ``rows_per_class`` labelled ids per class, in hash order, and stops early at
    ``max_features`` features of four bytes each. This also bounds the model size.
    A feature is selected if it is at least ``exp(min_log_ratio)`` times as common in toxic text as in clean text.
    """

    rows_per_class: int = 4000
    max_features: int = 16_000_000
    min_log_ratio: float = 2.3
    epochs: int = 8
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1


class ToxicityModel(NamedTuple):
    """A sparse linear model: sorted feature hashes, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on documents joined by ``doc_id`` to their ``toxic`` labels (1 or 0) in ``labels_df``.

    Label rows with a null id or label are ignored, conflicting labels resolve to toxic, and documents are
    deduplicated. With no labelled documents, every score is 0.5. The result is independent of partitioning.
    """
    doc_labels_df = labels_df.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels_df = doc_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_counts = dict(doc_labels_df.groupBy("toxic").count().collect())
    clean_df, toxic_df = (
        doc_labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training.rows_per_class)
        for label in (False, True)
    )
    examples_df = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .distinct()
        .select(
            F.xxhash64("doc_id", "text").alias("turn"),
            "toxic",
            map_texts(_pack_feature_sets, "binary", "text"),
        )
    )
    sorted_df = examples_df.repartition(1).sortWithinPartitions("turn").drop("turn")
    model_rows = map_stream(
        sorted_df, partial(_fit_sample, training=training), _MODEL_SCHEMA
    ).collect()
    features, weights, bias = model_rows[0] if model_rows else (b"", b"", 0.0)

    # Correct the bias: sampling the classes at different rates shifts the odds by the ratio of those rates.
    clean_rate, toxic_rate = (
        min(1.0, training.rows_per_class / class_counts.get(label, 1))
        for label in (False, True)
    )
    return _deserialize_model(
        features, weights, bias + math.log(clean_rate / toxic_rate)
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with each row's probability of being toxic, replacing any existing one."""
    get_scorer = broadcast_with_worker_cache(
        docs_df.sparkSession,
        tuple(model),
        lambda fields: _make_scorer(ToxicityModel(*fields)),
    )
    return docs_df.withColumn(
        "score", map_texts(lambda texts: get_scorer()(texts), "double", "text")
    )


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model as a single Parquet row. The path must not already exist."""
    row = model.features.tobytes(), model.weights.tobytes(), model.bias
    spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_model``, for example to score unlabelled corpora."""
    return _deserialize_model(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())


def fit(
    examples: list[np.ndarray], labels: np.ndarray, training: TrainingConfig
) -> ToxicityModel:
    """Fit a model with FTRL-proximal, processing the examples (arrays of distinct features) in order.

    A feature's value is its log-count ratio between the classes (Wang and Manning, "Baselines and bigrams",
    2012). Only features that indicate toxicity are used, so no amount of clean text can offset an insult.
    """
    features, values = _select_features(examples, labels, training.min_log_ratio)
    rows = []
    for example in examples:
        indices, found = find_sorted(features, example)
        rows.append(np.append(indices[found], len(features)).astype(np.int32))
    # Treat the bias as an extra feature that is present in every example and exempt from the L1 penalty.
    values = np.append(values, _BIAS_VALUE)
    l1 = np.append(np.full(len(features), training.l1), 0.0)
    adjusted_grad_sum = np.zeros(len(values))
    squared_grad_sum = np.zeros(len(values))

    def compute_weights(index: np.ndarray | slice) -> np.ndarray:
        thresholded = np.sign(adjusted_grad_sum[index]) * np.maximum(
            np.abs(adjusted_grad_sum[index]) - l1[index], 0
        )
        return -thresholded / (
            (training.beta + np.sqrt(squared_grad_sum[index])) / training.alpha
            + training.l2
        )

    for _ in range(training.epochs):
        for row, label in zip(rows, labels):
            weights = compute_weights(row)
            prev_squared_sum = squared_grad_sum[row]
            gradient = (_sigmoid(weights @ values[row]) - label) * values[row]
            squared_grad_sum[row] = prev_squared_sum + gradient**2
            adjusted_grad_sum[row] += (
                gradient
                - (np.sqrt(squared_grad_sum[row]) - np.sqrt(prev_squared_sum))
                / training.alpha
                * weights
            )

    *final_weights, bias = compute_weights(slice(None)) * values
    nonzero_indices = np.flatnonzero(final_weights)
    return ToxicityModel(
        features[nonzero_indices], np.array(final_weights)[nonzero_indices], float(bias)
    )


def _deserialize_model(features: bytes, weights: bytes, bias: float) -> ToxicityModel:
    return ToxicityModel(
        np.frombuffer(features, _FEATURE_DTYPE), np.frombuffer(weights), bias
    )


def _select_features(
    examples: list[np.ndarray], labels: np.ndarray, min_log_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features seen in two or more toxic examples that meet ``min_log_ratio``, and their log ratios."""
    toxic_features = np.concatenate(
        [np.empty(0, _FEATURE_DTYPE), *compress(examples, labels)]
    )
    toxic_features.sort()
    features = np.unique(toxic_features[1:][toxic_features[1:] == toxic_features[:-1]])

    counts = np.zeros((2, len(features)))
    class_totals = np.ones(2)
    for example, label in zip(examples, labels):
        indices, found = find_sorted(features, example)
        counts[label, indices[found]] += 1
        class_totals[label] += len(example)
    clean_counts, toxic_counts = (
        counts / (class_totals / class_totals.sum())[:, None] + _SMOOTHING
    )
    log_ratios = np.log(toxic_counts / clean_counts)
    return (
        features[log_ratios >= min_log_ratio],
        log_ratios[log_ratios >= min_log_ratio],
    )


def _fit_sample(examples: Iterator[tuple], training: TrainingConfig) -> Iterator[tuple]:
    sample = []
    labels = []
    feature_budget = training.max_features
    for is_toxic, packed in examples:
        feature_budget -= len(packed) // _FEATURE_DTYPE.itemsize + 1
        if feature_budget >= 0:
            sample.append(np.frombuffer(packed, _FEATURE_DTYPE))
            labels.append(is_toxic)
    model = fit(sample, np.array(labels, int), training)
    yield model.features.tobytes(), model.weights.tobytes(), model.bias


def _extract_features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the text index and 32-bit hash of every occurrence."""
    words = [
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(NORMALIZED_BYTE_TABLE)
        .split()
        for text in texts
    ]
    text_indices = lengths_to_parent_indices([len(text_words) for text_words in words])
    words = list(chain.from_iterable(words))
    hashes = hash_words(words)
    yield text_indices, (hashes >> 32).astype(_FEATURE_DTYPE)
    for word_indices, stem_hashes in _hash_stems(words):
        yield text_indices[word_indices], (stem_hashes >> 32).astype(_FEATURE_DTYPE)
    for distance in PAIR_DISTANCES:
        pair_hashes = (
            (hashes[:-distance] + distance) * HASH_MULTIPLIER ^ hashes[distance:]
        ) * HASH_MULTIPLIER
        in_same_text = text_indices[:-distance] == text_indices[distance:]
        yield text_indices[distance:][in_same_text], (pair_hashes >> 32).astype(
            _FEATURE_DTYPE
        )[in_same_text]


def _hash_stems(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``STEM_LENGTHS``, yield the indices of the words at least that long and their stem hashes."""
    code_points = np.frombuffer(
        b" ".join([*words, b""]).decode().encode("utf-32-le"), "<u4"
    )
    ends = np.flatnonzero(code_points == ord(" "))
    lengths = np.diff(ends, prepend=-1) - 1
    for stem_length in STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= stem_length)
        starts = (ends - lengths)[word_indices]
        stem_hashes = np.zeros(len(word_indices), np.uint64)
        for offset in range(stem_length):
            stem_hashes = (stem_hashes + code_points[starts + offset]) * HASH_MULTIPLIER
        yield word_indices, stem_hashes


def _pack_feature_sets(texts: list[bytes]) -> list[bytes]:
    """Return each text's distinct features, sorted and packed as bytes."""
    keys = np.unique(
        np.concatenate(
            [
                text_indices << 32 | features
                for text_indices, features in _extract_features(texts)
            ]
        )
    )
    boundaries = np.searchsorted(keys, np.arange(1, len(texts)) << 32)
    return [
        text_features.tobytes()
        for text_features in np.split(keys.astype(_FEATURE_DTYPE), boundaries)
    ]


def _make_scorer(model: ToxicityModel):
    # Nearly all features have zero weight, and a lookup on their leading bits rejects them faster than a binary search.
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[model.features >> (32 - _PREFILTER_BITS)] = True

    def score(texts: list[bytes]) -> np.ndarray:
        matches = []
        for text_indices, features in _extract_features(texts):
            candidates = np.flatnonzero(prefilter[features >> (32 - _PREFILTER_BITS)])
            feature_indices, found = find_sorted(model.features, features[candidates])
            matches.append(
                text_indices[candidates[found]] << 32 | feature_indices[found]
            )
        text_indices, feature_indices = np.divmod(
            np.unique(np.concatenate(matches)), 1 << 32
        )
        return _sigmoid(
            model.bias
            + np.bincount(text_indices, model.weights[feature_indices], len(texts))
        )

    return score


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -700, 700)))
