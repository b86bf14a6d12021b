"""Single-pass weighted means, minima, maxima and covariances of the features and the label.

Scaling, principal components and correlations are all derived from these. Per-part moments are
mergeable, so one pass covers every cross-validation fold, and they support weights, so oversampled
rows need not be duplicated. MLlib's scaler and PCA support neither.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from counterweight.operators.matrices import Block, summarise, to_training_rows


@dataclass(frozen=True)
class Moments:
    """Weighted moments of a set of rows. The variables are the features, followed by the label."""

    weight: float
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_nothing(cls, n_features: int) -> Moments:
        """Return the moments of an empty dataset."""
        n_vars = n_features + 1
        infinity = np.full(n_vars, np.inf)
        return cls(
            0.0, np.zeros(n_vars), infinity, -infinity, np.zeros((n_vars, n_vars))
        )

    @classmethod
    def of_block(cls, block: Block) -> Moments:
        """Compute the moments of one block of training rows."""
        values = np.column_stack([block.features, block.labels])
        weight = float(block.weights.sum())
        mean = block.weights @ values / weight
        deviations = (values - mean) * np.sqrt(block.weights)[:, None]
        return cls(
            weight,
            mean,
            values.min(axis=0),
            values.max(axis=0),
            deviations.T @ deviations,
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments. The scatter matrix is mean-centred for numerical stability."""
        weight = self.weight + other.weight
        other_fraction = other.weight / weight if weight else 0.0
        delta = other.mean - self.mean
        return Moments(
            weight,
            self.mean + delta * other_fraction,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * self.weight * other_fraction,
        )

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant variables."""
        return self.high > self.low

    @property
    def has_both_classes(self) -> bool:
        """Whether both labels occur."""
        return bool(self.varies[-1])

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance using frequency weights; exactly 0 for constant variables."""
        scatter = np.where(np.outer(self.varies, self.varies), self.scatter, 0.0)
        return scatter / max(self.weight - 1, 1)

    def correlation(self, i: int, j: int) -> float | None:
        """Return Pearson's r between variables ``i`` and ``j``, or None if either is constant."""
        if not self.varies[[i, j]].all():
            return None
        denominator = math.sqrt(self.scatter[i, i]) * math.sqrt(self.scatter[j, j])
        return (
            1.0 if i == j else float(np.clip(self.scatter[i, j] / denominator, -1, 1))
        )


def moments_by_part(rows: DataFrame) -> dict[int, Moments]:
    """Compute the moments of each non-empty part (fold or group) of the training rows."""
    summaries = summarise(
        rows,
        lambda part, block: [(part, _pack(Moments.of_block(block)))],
        combine=lambda left, right: _pack(_unpack(left) + _unpack(right)),
    )
    return {part: _unpack(summary) for part, summary in summaries.items()}


def pool_moments(
    by_part: Mapping[int, Moments], parts: Iterable[int], n_features: int
) -> Moments:
    """Merge the moments of the given parts."""
    selected_moments = (by_part[part] for part in sorted(parts) if part in by_part)
    return sum(selected_moments, Moments.of_nothing(n_features))


def compute_moments(
    vectors: DataFrame, n_features: int, weight: str | None = None
) -> Moments:
    """Compute the moments of an entire DataFrame of labelled vectors."""
    by_part = moments_by_part(
        to_training_rows(vectors, weight=vectors[weight] if weight else None)
    )
    return pool_moments(by_part, by_part, n_features)


def _pack(moments: Moments) -> np.ndarray:
    vectors = [moments.mean, moments.low, moments.high, moments.scatter.ravel()]
    return np.concatenate([[moments.weight], *vectors])


def _unpack(packed: np.ndarray) -> Moments:
    # For n variables the length is 1 + 3n + n^2, which lies between (n + 1)^2 and (n + 2)^2.
    n_vars = math.isqrt(len(packed)) - 1
    vectors = packed[1:].reshape(-1, n_vars)
    return Moments(float(packed[0]), vectors[0], vectors[1], vectors[2], vectors[3:])
