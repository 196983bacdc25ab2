"""Shared training utilities: bounded sampling, an optimiser and probability calibration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName, as_column, is_true, or_zero
from tillwork.llm.corpus import KEY, select_keyed_text

NUM_FOLDS = 5

# Oversample by this factor to allow for duplicates and invalid rows being dropped later.
_OVERSAMPLING_FACTOR = 8


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample: at most ``rows`` labelled texts and ``text_bytes`` in total.

    Any single text larger than ``largest_share`` of the byte budget is excluded.
    """

    rows: int = 20_000
    text_bytes: int = 48 * 2**20
    largest_share: float = 0.2


def is_held_out(doc_id: ColumnOrName = "doc_id") -> Column:
    """Return whether a document is in the 20% held out for evaluation. False for a null id."""
    return is_true(F.crc32(as_column(doc_id).cast("string")) % NUM_FOLDS == 0)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out rows."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample examples by hash, returning ``text_key``, ``doc_id``, ``label`` and the full ``text``.

    Labels other than 0 and 1 are ignored. Identical texts are deduplicated into one example with
    the majority label, or dropped if their labels are tied.
    """
    labels = labels.select(F.col("doc_id").cast("bigint"), F.col("label").cast("int"))
    labels = _sample_candidates(labels.filter("label IN (0, 1)"), limits.rows)
    text_sizes = (
        select_keyed_text(documents)
        .withColumn("size", or_zero(F.octet_length("text")))
        .drop("text")
    )
    sampled_keys = (
        text_sizes.filter(F.col("size") <= limits.text_bytes * limits.largest_share)
        .join(labels.distinct(), "doc_id")
        .groupBy("text_key")
        .agg(
            F.min_by("id_key", "doc_id").alias("id_key"), F.avg("label"), F.max("size")
        )
        .toDF("text_key", "id_key", "share", "size")
        .filter("share != 0.5")
        .orderBy("text_key")
        .limit(limits.rows)
        .withColumn("size", F.sum("size").over(Window.orderBy("text_key")))
        .filter(F.col("size") <= limits.text_bytes)
        .select(*KEY, (F.col("share") > 0.5).cast("int").alias("label"))
    )
    examples = (
        select_keyed_text(documents)
        .join(F.broadcast(sampled_keys), list(KEY))
        .drop("id_key")
    )
    return examples.dropDuplicates(["text_key"])


def sample_lines(
    documents: DataFrame, max_lines: int, exclude_pattern: str, max_chars: int
) -> list[str]:
    """Sample up to ``max_lines`` lines by hash.

    Lines that exceed ``max_chars`` or match ``exclude_pattern`` are skipped.
    """
    documents = _sample_candidates(documents.select("doc_id", "text"), max_lines)
    lines = documents.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    sampled_lines = (
        lines.filter(F.length(F.trim("line")).between(1, max_chars))
        .orderBy(F.xxhash64("doc_id", "line"))
        .limit(2 * max_lines)
        .filter(~F.col("line").rlike(exclude_pattern))
    )
    return [row.line.strip() for row in sampled_lines.collect()[:max_lines]]


def _sample_candidates(df: DataFrame, sample_size: int) -> DataFrame:
    """Downsample by hash to a candidate pool for the training sample.

    A top-k alone would pull ``sample_size`` rows from every partition into a single task.
    """
    fraction = min(1.0, _OVERSAMPLING_FACTOR * sample_size / max(df.count(), 1))
    return df.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def minimize(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise an objective using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    params = initial_params
    avg_grad = np.zeros_like(initial_params)
    avg_sq_grad = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )
        params = params - rate * (1 - step / (steps + 1)) * direction
    return params


@dataclass(frozen=True)
class Calibration:
    """A logistic mapping from a model's raw outputs, one per column, to a probability."""

    weights: np.ndarray

    @classmethod
    def fit(cls, outputs: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit Platt scaling by Newton's method. Small samples give conservative probabilities."""
        positives = labels.sum()
        negatives = len(labels) - positives
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        features = np.column_stack((outputs, np.ones(len(outputs))))
        ridge = 1e-3 * np.eye(features.shape[1])
        weights = np.zeros(features.shape[1])
        for _ in range(100):
            probs = cls(weights)(outputs)
            hessian = features.T * (probs * (1 - probs)) @ features + ridge
            grad = features.T @ (probs - targets) + ridge @ weights
            weights = weights - np.linalg.solve(hessian, grad) / 2
        return cls(weights)

    def __call__(self, outputs: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -(outputs @ self.weights[:-1] + self.weights[-1]))
        )
