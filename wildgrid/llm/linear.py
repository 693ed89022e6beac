"""Logistic regression on a bounded sample of rows, with features serialised as packed float16 values."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.llm.text import flatten_bytes


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Sum each row separately so that its score does not depend on how rows are batched.
        return (features * self.weights).sum(axis=1) + self.bias

    def chances(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Fit with Newton's method and an L2 penalty. Targets may be probabilities. With no rows, it predicts 0.5."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 0.01)

    def loss(theta: np.ndarray) -> float:
        logits = design @ theta
        return (np.logaddexp(0, logits) - targets * logits).sum() + ridge @ theta**2 / 2

    theta = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ theta)
        gradient = design.T @ (probs - targets) + ridge * theta
        weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-3:
            break
        current_loss = loss(theta)
        while loss(theta - step) > current_loss:
            step /= 2
        theta -= step
    return LinearModel(theta[:-1], float(theta[-1]))


def pack_features(features: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in features.astype("<f2")], pa.binary())


def unpack_features(
    packed: pa.Array | pa.ChunkedArray, num_features: int
) -> np.ndarray:
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return (
        flatten_bytes(combined)[0]
        .view("<f2")
        .reshape(len(combined), num_features)
        .astype(np.float64)
    )


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls, other values and IDs with conflicting labels."""
    valid_df = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return min_max_df.filter("label = most").drop("most")


def sampling_key(seed: int = 0) -> Column:
    """Hash ``doc_id`` to a number in [0, 1), so that samples are reproducible across runs."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest sampling keys. Pre-filtering avoids sorting the full input."""
    return (
        df.filter(sampling_key() * df.count() < 1.2 * max_rows)
        .orderBy(sampling_key(), *df.columns)
        .limit(max_rows)
    )
