"""Labelled documents for training, and logistic regression on few features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, functions as F


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents.

    The sample is the same on every run: the ids with the smallest hashes.
    Null labels and null ids are left out. The ids are bounded by ``rows``,
    so they are broadcast and texts stay where they are read.
    """
    few = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")


def with_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``docs`` that have a label (0 or 1), with it as ``label``; of several labels of an id the largest counts."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    return docs.join(known, "doc_id")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, intercept: bool = True) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the intercept, if any, comes last."""
    x = np.column_stack([features, np.ones(len(features))]) if intercept else features
    penalty = np.full(x.shape[1], ridge)
    if intercept:
        penalty[-1] = 1e-6
    return newton(lambda weights: logistic_sums(x, labels, weights), penalty)


def logistic_sums(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the logistic loss, summed over rows; those of parts of the rows add up."""
    p = sigmoid(x @ weights)
    return x.T @ (p - labels), (x * (p * (1 - p))[:, None]).T @ x


def newton(sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], penalty: np.ndarray) -> np.ndarray:
    """Weights that minimise a loss with a ridge penalty; ``sums`` gives its gradient and curvature."""
    weights = np.zeros(len(penalty))
    for _ in range(50):
        gradient, curvature = sums(weights)
        step = np.linalg.solve(curvature + np.diag(penalty + 1e-9), gradient + penalty * weights)
        weights -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
