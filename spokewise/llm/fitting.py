"""Shared classifier utilities: bounded stratified sampling and in-memory logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import ColumnOrName

MAX_CLASSES = 512
_SAMPLING_RESOLUTION = 2**52


def balanced_sample(
    df: DataFrame, key: str, max_rows: int, *columns: ColumnOrName
) -> DataFrame:
    """Sample at most `max_rows` distinct rows, stratified evenly by the `label` column.

    Returns `columns`, `label` and `weight`, the number of input rows each sampled row represents.
    Rows are sampled by the hash of `key`, so the result does not depend on partitioning. Null
    labels and labels outside the `MAX_CLASSES` most frequent are excluded.
    """
    df = df.filter(F.col("label").isNotNull())
    class_counts = (
        df.groupBy("label").count().orderBy(F.desc("count"), "label").take(MAX_CLASSES)
    )
    weight = F.lit(None).cast("double")
    if class_counts:
        weights = [
            (label, max(1.0, count * len(class_counts) / max_rows))
            for label, count in class_counts
        ]
        weight = F.create_map(*(F.lit(value) for pair in weights for value in pair))[
            F.col("label")
        ]
    draw = (
        F.pmod(F.xxhash64(key), F.lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
        * weight
    )
    sampled_df = df.filter(draw < 1).select(
        draw.alias("draw"), *columns, "label", weight.alias("weight")
    )
    return sampled_df.distinct().orderBy("draw", "label").limit(max_rows).drop("draw")


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: Sequence[float],
) -> np.ndarray:
    """Fit logistic regression coefficients by Newton's method, L2-regularised towards `prior`."""
    prior = np.asarray(prior, float)
    if not len(labels):
        return prior
    weights = weights / weights.mean()

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + np.sum((coefficients - prior) ** 2) / 2

    coef = prior
    for _ in range(100):
        probs = sigmoid(features @ coef)
        gradient = features.T @ (weights * (probs - labels)) + coef - prior
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        coef = coef - step
        if np.abs(step).max() < 1e-8:
            break
    return coef
