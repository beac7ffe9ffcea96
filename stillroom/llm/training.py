"""Shared classifier training utilities: bounded sampling of labelled texts and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sample on each text's hash and byte length to avoid shuffling the text itself.
TEXT_KEY = "xxhash64(coalesce(text, '')) AS text_key"
TEXT_BYTES = "octet_length(coalesce(text, '')) AS text_bytes"


def collect_training_sample(
    docs: DataFrame, candidates: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, list]:
    """Collect up to ``max_documents`` untruncated texts, totalling at most ``max_bytes``, and their labels.

    ``candidates`` must have the ``TEXT_KEY``, ``TEXT_BYTES``, label and rank columns. Rows are selected by ascending
    rank, skipping any text that exceeds the remaining byte budget, so the sample is independent of partitioning.
    """
    sample, remaining_bytes = [], max_bytes
    for row in (
        candidates.orderBy("rank", "text_key", "label").limit(max_documents).collect()
    ):
        if row.text_bytes <= remaining_bytes:
            sample.append(row)
            remaining_bytes -= row.text_bytes
    sample.sort(key=lambda row: row.text_key)
    keys = pa.table(
        {"text_key": pa.array([row.text_key for row in sample], pa.int64())}
    )
    texts = docs.selectExpr(TEXT_KEY, "binary(coalesce(text, '')) AS text")
    sampled_texts = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(keys)), "text_key", "semi"
    )
    text_by_key = dict(sampled_texts.dropDuplicates(["text_key"]).collect())
    return pa.array([text_by_key[row.text_key] for row in sample], pa.binary()), [
        row.label for row in sample
    ]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize using L-BFGS with backtracking line search. ``objective(x)`` must return (loss, gradient)."""
    x, (loss, gradient), history = x0, objective(x0), deque(maxlen=20)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-7:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(x + step))[0] <= loss + 1e-4 * (gradient @ step):
            step = step / 2
            if not np.abs(step).max() > 1e-12:
                return x
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 1e-14:
            history.append((step, grad_diff))
        x, (loss, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step @ vector) / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - (grad_diff @ vector) / (step @ grad_diff)) * step
    return vector
