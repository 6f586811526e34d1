"""Small linear models and the rows they may learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, chosen by a hash of
    ``doc_id``: the same rows whatever the partitioning, and all rows of a
    class that has fewer."""
    sizes = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40))
    chosen = F.lit(False)
    for value, n in sizes.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < int((1 << 40) * min(1.0, per_class / n))))
    return rows.where(chosen)


def _descend(gradient, width: int, step: float, rounds: int) -> np.ndarray:
    """Accelerated gradient descent from zero."""
    w = ahead = np.zeros(width, np.float32)
    for k in range(rounds):
        new = (ahead - step * gradient(ahead)).astype(np.float32)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def _largest_curvature(x: np.ndarray) -> float:
    v = np.full(x.shape[1], x.shape[1] ** -0.5, x.dtype)
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v) + 1e-12
    return float(np.linalg.norm(x @ v) ** 2)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, rounds: int = 60) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, both
    classes weighing the same). The last column of ``x`` should be constant."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)

    def gradient(w):
        slack = np.maximum(0, 1 - y * (x @ w))
        return penalty * w - 2 * x.T @ (weight * y * slack)

    step = 1 / (penalty + 2 * _largest_curvature(x * np.sqrt(weight)[:, None]))
    return _descend(gradient, x.shape[1], step, rounds)


def fit_logistic(x: np.ndarray, target: np.ndarray, penalty: float = 1e-3, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression on soft labels between 0 and 1."""
    def gradient(w):
        return penalty * w + x.T @ (sigmoid(x @ w) - target) / len(target)

    return _descend(gradient, x.shape[1], 1 / (penalty + _largest_curvature(x) / len(target) / 4), rounds)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
