"""Text quality classifier: a linear SVM trained on Naive Bayes features (NBSVM).

The features follow Wang and Manning, "Baselines and Bigrams" (2012). The solver follows
Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64

from tallyhouse.llm.batches import map_batches_to_column, sizes_to_offsets, expand_runs
from tallyhouse.llm.sampling import sample_within_budget
from tallyhouse.llm.words import Words, deduplicate_pairs, mix64
from tallyhouse.workspace import stage

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_FEATURES = 8_000_000

FEATURE_BITS = 20
WORD_ORDER = 2
SHAPE_ORDER = 4
# Rarer n-grams overfit: their ratios mostly reflect the labels of the few rows containing them.
MIN_ROWS_PER_FEATURE = 3
MIN_SHARE_PER_FEATURE = 0.005
# A text on the margin of the hinge loss scores 0.95 or 0.05.
SCORE_SLOPE = 3.0

_MAX_EPOCHS = 100
_GRADIENT_TOLERANCE = 0.05
_HASH_MULTIPLIER = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier with a log-count ratio and a weight for each hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return a non-null score from 0 to 1 for the full text; 0.5 or more means good quality.

        A text without known n-grams, such as a null or empty one, is scored by the bias alone.
        """
        return map_batches_to_column(self._scores, "double", text.cast("string"))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        text_idx, features = extract_ngram_features(texts)
        terms = _l2_normalize(text_idx, self.ratios[features]) * self.weights[features]
        margins = np.bincount(text_idx, terms, len(texts)) + self.bias
        return (1 + np.tanh(SCORE_SLOPE * margins / 2)) / 2


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_features: int = MAX_TRAINING_FEATURES,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``text``, joined on ``doc_id``.

    Training uses the full texts for at most ``max_training_rows`` labels, with at most
    ``max_training_features`` n-grams in total; each class gets half of both limits. Other label
    values and null ids are ignored, and examples are deduplicated. With no training examples,
    every text scores 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    sampled_labels = sample_within_budget(
        valid_labels.selectExpr("doc_id", "quality AS label"), max_training_rows
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features = map_batches_to_column(
        _extract_feature_lists, "array<int>", col("text").cast("string")
    )
    examples = stage(labelled.select("label", features.alias("features")))
    sample = sample_within_budget(examples, max_training_features, size("features") + 1)
    rows = sample.withColumn("draw", xxhash64("label", "features")).toArrow()
    feature_lists = [row.values.to_numpy() for row in rows["features"]]
    order = np.argsort(rows["draw"].to_numpy())
    return _fit(
        [feature_lists[index] for index in order],
        rows["label"].to_numpy()[order] == 1,
        cost,
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs for hashed word and word-shape n-grams."""
    words = Words.between_spaces(texts)
    text_idx, positions = expand_runs(words.counts)
    hashes = words.hashes()
    index_chunks, feature_chunks = [], []
    for tokens, order in (
        (hashes, WORD_ORDER),
        (_compute_word_shapes(words, hashes, positions), SHAPE_ORDER),
    ):
        ngram_hashes = np.zeros_like(tokens)
        for lookback in range(order):
            ngram_hashes = (np.roll(ngram_hashes, 1) + tokens) * _HASH_MULTIPLIER
            is_complete = positions >= lookback
            index_chunks.append(text_idx[is_complete])
            feature_chunks.append(ngram_hashes[is_complete] >> (64 - FEATURE_BITS))
    return deduplicate_pairs(
        np.concatenate(index_chunks), np.concatenate(feature_chunks).view(np.int64)
    )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimize half their squared norm plus ``cost`` times hinge loss.

    Each row is a sparse vector of (distinct feature indices, values); ``labels`` are 1 or -1.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for index in rng.permutation(len(rows)).tolist():
            features, values = rows[index]
            gradient = labels[index] * (weights[features] @ values + bias) - 1
            dual = min(max(duals[index] - gradient / hessian_diag[index], 0.0), cost)
            if step := (dual - duals[index]) * labels[index]:
                weights[features] += step * values
                bias += step
                duals[index] = dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return weights, float(bias)


def _fit(examples: list[np.ndarray], labels: np.ndarray, cost: float) -> QualityModel:
    """Fit the model, processing examples one at a time to avoid copying the whole sample."""
    num_features = 1 << FEATURE_BITS
    counts = np.zeros((2, num_features), np.int32)
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    is_frequent = counts.sum(axis=0) >= max(
        MIN_ROWS_PER_FEATURE, MIN_SHARE_PER_FEATURE * len(labels)
    )
    negative, positive = counts[:, is_frequent] + 1
    ratios = np.zeros(num_features, np.float32)
    ratios[is_frequent] = np.log(positive / positive.sum()) - np.log(
        negative / negative.sum()
    )

    filtered_examples = (features[is_frequent[features]] for features in examples)
    rows = [
        (row, _l2_normalize(np.zeros_like(row), ratios[row]))
        for row in filtered_examples
    ]
    weights, bias = dual_coordinate_descent(
        rows, np.where(labels, 1.0, -1.0), num_features, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def _l2_normalize(text_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scale each text's values to unit L2 norm so margins are comparable across text lengths."""
    return (
        values
        / np.maximum(np.sqrt(np.bincount(text_idx, values * values)), 1e-12)[text_idx]
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_idx, features = extract_ngram_features(texts)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))), features
    )


def _compute_word_shapes(
    words: Words, hashes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last character classes and whether it repeats the previous word.

    Shapes let the model generalize all-caps, symbol and repetition patterns to unseen words.
    """
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"09", b"AZ", b"az", b"\x80\xff"):
        char_classes[first : last + 1] = first
    is_repeat = (hashes == np.roll(hashes, 1)) & (positions > 0)
    first = char_classes[words.symbols[words.starts]]
    last = char_classes[words.symbols[words.ends - 1]]
    return mix64(first << 9 | last << 1 | is_repeat)
