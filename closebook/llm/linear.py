"""Logistic regression on a bounded sample of labelled documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from closebook.llm.documents import text_or_empty

MAX_TRAINING_ROWS = 20_000

_NEWTON_STEPS = 50
_CONJUGATE_STEPS = 40


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning their ``text`` and label columns.

    Rows with a null id or label are dropped. Duplicate ids resolve to the maximum of each label and
    the minimum text. The sampled labels are small enough to broadcast, avoiding a corpus shuffle.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    sampled_labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in label_cols))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", *label_cols)
        .agg(F.min("text").alias("text"))
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports NumPy-style ``@`` with vectors."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


Matrix = np.ndarray | SparseMatrix


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: Matrix) -> np.ndarray:
        """Return the predicted log odds for each row of ``features``."""
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: Matrix,
    labels: np.ndarray,
    ridge: float,
    counted: np.ndarray | float = 1.0,
) -> LogisticModel:
    """Minimise log loss plus a ridge penalty by Newton-CG, with ``counted`` as sample weights.

    The bias is also lightly regularised, so single-class or empty input gives a finite model.
    """
    penalty = np.append(np.full(features.shape[1], ridge), 0.01)

    def forward(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1] + params[-1]

    def backward(row_gradients: np.ndarray) -> np.ndarray:
        return np.append(row_gradients @ features, row_gradients.sum())

    def loss(params: np.ndarray) -> float:
        logits = forward(params)
        return (
            np.sum(counted * (np.logaddexp(0, logits) - labels * logits))
            + penalty @ params**2 / 2
        )

    def solve_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        step = np.zeros_like(gradient)
        residual = -gradient
        direction = -gradient
        for _ in range(_CONJUGATE_STEPS):
            hessian_product = (
                backward(curvature * forward(direction)) + penalty * direction
            )
            residual_norm_sq = residual @ residual
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            if residual @ residual <= 1e-3 * (gradient @ gradient):
                break
            direction = residual + residual @ residual / residual_norm_sq * direction
        return step

    params = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(forward(params))
        gradient = backward(counted * (probs - labels)) + penalty * params
        if np.abs(gradient).max() < 1e-3:
            break
        step, prev_loss = solve_newton_step(
            gradient, counted * probs * (1 - probs)
        ), loss(params)
        while loss(params + step) > prev_loss:
            step = step / 2
        params = params + step
    return LogisticModel(params[:-1], float(params[-1]))
