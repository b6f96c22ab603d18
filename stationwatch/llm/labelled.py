"""What the two text classifiers share: labelled rows and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000  # rows of a few numbers or letters: some 60 MB at most


def known_labels(labels: DataFrame) -> DataFrame:
    """One 0/1 label per document (doc_id, label): the larger if they differ.
    Rows without a label or an id teach nothing."""
    known = labels.where("doc_id is not null and label is not null")
    return known.groupBy("doc_id").agg(F.max(F.col("label").cast("int")).alias("label"))


def to_join(labels: DataFrame) -> DataFrame:
    """The labels as a side of a join with texts: sent to every executor if they
    are few, so that no text moves. Beyond that Spark shuffles both sides."""
    return F.broadcast(labels) if labels.count() <= BROADCAST_ROWS else labels


def bounded_sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most `rows` labelled ids, the same in every run."""
    return labels.orderBy(F.xxhash64(F.lit(11), "doc_id"), "doc_id").limit(rows)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights, the constant last, that turn features into a probability. With
    labels of one class or none, the score is that class's smoothed share."""
    share = (y.sum() + 1) / (len(y) + 2)
    weights = np.r_[np.zeros(x.shape[1]), np.log(share / (1 - share))]
    if len(set(y.tolist())) < 2:
        return weights
    scale = np.maximum(x.std(axis=0), 1e-9)
    x = np.c_[x / scale, np.ones(len(x))]
    penalty = ridge * len(x) * np.diag(np.r_[np.ones(x.shape[1] - 1), 0.0])
    for _ in range(50):
        p = probability(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(x.shape[1]), x.T @ (y - p) - penalty @ weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights / np.r_[scale, 1.0]


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
