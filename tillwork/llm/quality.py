"""Text quality scoring with a naive Bayes support vector machine (NBSVM).

Each text is represented by binary n-gram features, scaled by the log-ratio of their document
frequencies in good and bad examples. A linear model with hinge loss is fitted by dual coordinate
descent. See Wang and Manning, "Baselines and Bigrams" (2012), and Hsieh et al., "A Dual Coordinate
Descent Method for Large-scale Linear SVM" (2008).

In addition to word and punctuation n-grams, word-shape n-grams detect all-caps text, navigation
menus and repeated words, even when the words were not seen in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import sort_unique_by_group, to_list_array
from tillwork.llm.corpus import describe, make_score_column
from tillwork.llm.training import (
    NUM_FOLDS,
    Calibration,
    SampleLimits,
    sample_labelled_documents,
)
from tillwork.llm.words import WITH_PUNCTUATION, Words, hash_ngrams, mix64

WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (3, 6)
MAX_EPOCHS = 30

_FEATURE_BITS = 22
# Minimum document frequency. Rarer n-grams would only cause overfitting.
_MIN_EXAMPLES = 3
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hashed n-gram, premultiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float
    calibration: Calibration

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the calibrated probability that each text is of good quality."""
        features, doc_indices = extract_ngram_indicators(texts)
        margins = (
            np.bincount(doc_indices, self.weights[features], len(texts)) + self.bias
        )
        return self.calibration(_clip_margins(margins))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    cost: float = 0.1,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label``: 1 good, 0 bad), sampled within ``bound``.

    ``cost`` is the SVM penalty (C) for margin violations. Training stops at convergence or after
    ``MAX_EPOCHS`` epochs. Probabilities are calibrated on out-of-fold margins.
    Null labels are ignored. With no training examples, every text scores 0.5.
    """
    sample = sample_labelled_documents(documents, labels, bound).drop("doc_id")
    sample = describe(
        sample,
        lambda texts: {
            "features": to_list_array(*extract_ngram_indicators(texts), len(texts))
        },
        "features array<int>",
    ).toArrow()
    order = np.argsort(sample["text_key"].to_numpy())
    examples = [sample["features"][row].values.to_numpy() for row in order]
    return fit_examples(examples, sample["label"].to_numpy()[order], cost)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1, based only on the text, for each input row.

    Texts are never truncated, and null texts are scored as empty. Duplicate rows get the same
    score, ids may be null, other columns are ignored, and empty input returns no rows. No shuffle
    is required.
    """
    score = make_score_column(model.probabilities).alias("score")
    return documents.select(F.col("doc_id").cast("bigint"), score)


def extract_ngram_indicators(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text and their corresponding text indices."""
    words = Words(texts, WITH_PUNCTUATION, lower=True)
    is_repeat = np.zeros(len(words), np.uint64)
    bigram_starts = words.runs(2)
    is_repeat[bigram_starts + 1] = (
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    )
    shape_hashes = mix64(words.shapes() + 16 * is_repeat + 1)

    ngram_specs = [
        *((words.hashes, n) for n in WORD_NGRAM_SIZES),
        *((shape_hashes, n) for n in SHAPE_NGRAM_SIZES),
    ]
    # Feature 0 pads n-grams that would run past the end of a text, so it marks texts with words.
    features = np.zeros((len(words), len(ngram_specs)), np.int32)
    for column, (hashes, ngram_size) in enumerate(ngram_specs):
        starts = words.runs(ngram_size)
        features[starts, column] = (
            hash_ngrams(hashes, ngram_size)[starts] >> 64 - _FEATURE_BITS
        )
    return sort_unique_by_group(
        features.ravel(), np.repeat(words.owners, len(ngram_specs))
    )


def fit_examples(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit one SVM per cross-validation fold, average them, and calibrate on out-of-fold margins."""
    folds = np.arange(len(labels)) % NUM_FOLDS
    margins = np.zeros(len(labels))
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    bias = 0.0
    for fold in range(NUM_FOLDS):
        train_rows = np.flatnonzero(folds != fold)
        fold_weights, fold_bias = _fit_svm(
            [examples[row] for row in train_rows], labels[train_rows], cost
        )
        for row in np.flatnonzero(folds == fold):
            margins[row] = fold_weights[examples[row]].sum() + fold_bias
        weights = weights + fold_weights / NUM_FOLDS
        bias = bias + fold_bias / NUM_FOLDS
    return QualityModel(weights, bias, Calibration.fit(_clip_margins(margins), labels))


def _clip_margins(margins: np.ndarray) -> np.ndarray:
    """Soft-clip with tanh so that large margins, which hinge loss ignores, do not skew calibration."""
    return np.tanh(margins)[:, None]


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log-ratio of each n-gram's smoothed document frequency in good vs. bad examples."""
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for features, label in zip(examples, labels):
        counts[label][features] += 1
    frequent_features = np.flatnonzero(counts.sum(axis=0) >= _MIN_EXAMPLES)
    class_sizes = np.bincount(labels, minlength=2)[:, None] + 1
    # Smooth in proportion to class size so that rare n-grams favour neither class.
    negative_freq, positive_freq = (
        counts[:, frequent_features] / class_sizes + 1 / class_sizes.min()
    )
    ratios = np.zeros(1 << _FEATURE_BITS, np.float32)
    ratios[frequent_features] = np.log(positive_freq / negative_freq)
    return ratios


def _fit_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit an SVM by dual coordinate descent. The weights apply to unscaled binary features."""
    squared_ratios = log_count_ratios(examples, labels) ** 2
    squared_norms = [
        1 + float(squared_ratios.take(features).sum()) for features in examples
    ]
    signs = (2.0 * labels - 1).tolist()
    alphas = [0.0] * len(labels)
    weights, bias = np.zeros_like(squared_ratios), 0.0
    rng = np.random.default_rng(0)
    all_rows = active_rows = np.arange(len(labels))
    for _ in range(MAX_EPOCHS):
        max_violation, next_active_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            features, sign, old_alpha = examples[row], signs[row], alphas[row]
            gradient = sign * (float(weights.take(features).sum()) + bias) - 1
            alphas[row] = min(max(old_alpha - gradient / squared_norms[row], 0.0), cost)
            if step := (alphas[row] - old_alpha) * sign:
                weights[features] += step * squared_ratios.take(features)
                bias = bias + step
                max_violation = max(max_violation, abs(gradient))
            if alphas[row] or gradient < 0.5:
                next_active_rows.append(row)
        if max_violation < _TOLERANCE and active_rows is all_rows:
            break
        # Shrinking heuristic: skip examples far beyond the margin until the active set converges.
        active_rows = all_rows if max_violation < _TOLERANCE else next_active_rows
    return weights, bias
