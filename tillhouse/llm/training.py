"""Bounded sampling and gradient descent utilities for training small models."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample up to ``limit`` rows by taking those with the smallest key hash, added as ``draw``.

    A pre-filter limits the total task output to about ``2 * limit`` rows, regardless of the task count.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(*keys), 11)
    is_candidate = key_hash < 2 * limit / max(df.count(), 1) * (1 << 53)
    return (
        df.filter(is_candidate)
        .withColumn("draw", key_hash)
        .orderBy("draw")
        .limit(limit)
    )


def run_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to 0."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
