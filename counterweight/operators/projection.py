"""Affine projections of the raw feature vector: identity, min-max scaling and PCA."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from counterweight.layout import Layout
from counterweight.operators.matrices import affine_transform
from counterweight.operators.moments import Moments


@dataclass(frozen=True)
class Projection:
    """A mapping from raw features to named model inputs: ``features @ matrix + offset``."""

    names: tuple[str, ...]
    matrix: np.ndarray
    offset: np.ndarray

    @classmethod
    def identity(cls, names: Sequence[str]) -> Projection:
        """Return a projection that leaves the raw features unchanged."""
        return cls(tuple(names), np.eye(len(names)), np.zeros(len(names)))

    @classmethod
    def min_max(cls, layout: Layout, moments: Moments) -> Projection:
        """Scale numeric features to [0, 1] (0.5 if constant) and append the category indexes."""
        names = layout.numeric + layout.categorical
        return cls.rescaled(layout, names, *get_scaling_bounds(layout, names, moments))

    @classmethod
    def rescaled(
        cls,
        layout: Layout,
        names: Sequence[str],
        lows: Sequence[float],
        highs: Sequence[float],
    ) -> Projection:
        """Scale each named feature from [low, high] to [0, 1], or to 0.5 if the bounds are equal."""
        matrix = np.zeros((len(layout.features), len(names)))
        offset = np.full(len(names), 0.5)
        for i, (name, low, high) in enumerate(zip(names, lows, highs, strict=True)):
            if high > low:
                matrix[layout.features.index(name), i] = 1 / (high - low)
                offset[i] = 0.0 - low / (high - low)
        return cls(tuple(names), matrix, offset)

    def covariance(self, moments: Moments) -> np.ndarray:
        """Compute the covariance of the projected features from the raw features' moments."""
        return self.matrix.T @ moments.covariance[:-1, :-1] @ self.matrix

    def apply(self, features: Column | str) -> Column:
        """Return the projected features as an array column."""
        return affine_transform(features, self.matrix, self.offset)


@dataclass(frozen=True)
class PrincipalComponents:
    """The eigendecomposition of a projection's covariance, in descending eigenvalue order.

    ``loadings`` has one column per component, signed so its largest-magnitude entry is positive.
    """

    source: Projection
    eigenvalues: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, source: Projection, moments: Moments) -> PrincipalComponents:
        """Fit PCA on the features projected by ``source``, using the raw features' moments."""
        eigenvalues, eigenvectors = np.linalg.eigh(source.covariance(moments))
        eigenvalues = eigenvalues[::-1].clip(min=0)
        eigenvectors = eigenvectors[:, ::-1]
        # Treat entries that differ only by rounding error as tied; the first determines the sign.
        max_indexes = np.abs(eigenvectors).round(12).argmax(axis=0)
        signs = np.sign(eigenvectors[max_indexes, np.arange(len(eigenvalues))])
        return cls(source, eigenvalues, eigenvectors * signs + 0.0)

    @property
    def anything_varies(self) -> bool:
        """Whether any input has nonzero variance. If not, the components are meaningless."""
        return bool(self.eigenvalues.any())

    @property
    def variance_ratios(self) -> np.ndarray:
        """The explained variance ratio of each component; empty if all inputs are constant."""
        return (
            self.eigenvalues / self.eigenvalues.sum()
            if self.anything_varies
            else np.empty(0)
        )

    def leading(self, n_components: int) -> Projection:
        """Return the uncentred projection onto the top components: ``PC1``, ``PC2``, ..."""
        if not 1 <= n_components <= len(self.eigenvalues):
            raise ValueError(
                f"cannot take {n_components} of {len(self.eigenvalues)} components"
            )
        loadings = self.loadings[:, :n_components]
        names = tuple(component_name(number) for number in range(1, n_components + 1))
        return Projection(
            names, self.source.matrix @ loadings, self.source.offset @ loadings
        )


def get_scaling_bounds(
    layout: Layout, names: Sequence[str], moments: Moments
) -> tuple[list[float], list[float]]:
    """Return the lower and upper min-max scaling bounds. Category indexes are left unscaled."""
    indexes = [layout.features.index(name) for name in names]
    is_numeric = np.isin(names, layout.numeric)
    lows = moments.low[indexes]
    highs = moments.high[indexes]
    return (
        np.where(is_numeric, lows, 0).tolist(),
        np.where(is_numeric, highs, 1).tolist(),
    )


def component_name(number: int) -> str:
    """Return the name of a principal component from its 1-based number."""
    return f"PC{number}"
