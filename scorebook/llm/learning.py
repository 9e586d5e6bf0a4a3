"""Shared utilities for text classifiers: stratified sampling, hashed feature counts and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from scorebook.llm.arrays import Batches, map_arrow_partitions, slices
from scorebook.llm.corpus import deterministic_uniform

# Model size is linear in the number of labels, so this bounds the data sent to each task.
MAX_LABELS = 256

# Interpolation weight of the all-label average in each label's feature distribution.
_SMOOTHING = 0.05


def stratified_sample(
    examples: DataFrame, label_col: str, texts_per_label: int
) -> tuple[list, np.ndarray, DataFrame]:
    """Return the sorted labels, their text counts, and a sample of up to about ``texts_per_label`` texts for each.

    The sample has columns ``label`` (an index into the sorted labels) and ``text``. It is deduplicated and excludes
    rows with a null label or text. Raises ``ValueError`` if there are more than ``MAX_LABELS`` labels.
    """
    labelled = examples.select(col(label_col).alias("label"), "text").filter(
        "label IS NOT NULL AND text IS NOT NULL"
    )
    label_counts = sorted(labelled.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} distinct values")
    labels = [row[0] for row in label_counts]
    totals = np.array([row[1] for row in label_counts], float)
    if not labels:
        return labels, totals, labelled.select(lit(0).alias("label"), "text")
    indexed = labelled.select(
        (array_position(lit(labels), col("label")) - 1).cast("int").alias("label"),
        "text",
    )
    is_sampled = (
        deterministic_uniform("text")
        < lit((texts_per_label / totals).tolist())[col("label")]
    )
    return labels, totals, indexed.filter(is_sampled).distinct()


def count_features(
    sample: DataFrame,
    shape: tuple[int, int],
    count_fn: Callable[[pa.Array], np.ndarray],
) -> np.ndarray:
    """Sum ``count_fn`` over each label's texts and return a count matrix (labels x features)."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape)
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                for _, texts in slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    counts[label] += count_fn(texts)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    partial_counts = map_arrow_partitions(
        sample, count_partition, "cell bigint, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Compute naive Bayes weights, smoothed towards the pooled distribution so unseen features favour no label."""
    feature_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled_probs = (feature_probs.sum(axis=0) + 1 / counts.shape[1]) / (len(counts) + 1)
    return np.log((1 - _SMOOTHING) * feature_probs + _SMOOTHING * pooled_probs).astype(
        np.float32
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert log scores to probabilities that sum to 1 along the first axis."""
    exp_scores = np.exp(scores - scores.max(axis=0), dtype=float)
    return exp_scores / exp_scores.sum(axis=0)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    steps: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting at zero. ``objective`` returns (value, gradient)."""
    params = np.zeros(num_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= (
            history[-1][2] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / (np.abs(gradient).max() + 1)
        )
        for (param_delta, grad_delta, curvature), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            direction += (alpha - grad_delta @ direction / curvature) * param_delta

        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        params, (value, gradient) = params + direction, trial
        if improvement <= 1e-6 * (abs(value) + 1):
            break
        history.append((direction, grad_delta, direction @ grad_delta))
    return params
