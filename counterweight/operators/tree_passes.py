"""Histogram-based tree ensembles, trained with NumPy on binned blocks and aggregated by Spark.

Each pass adds one level to every tree being trained. Tasks sum row counts, weights and weighted
targets per node, feature and bin. Spark merges these histograms and collects only the totals, whose
size is independent of the row count. Splits, leaf values and loss match MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from counterweight.functions.randomness import poisson_distribution
from counterweight.operators.binning import (
    MAX_BINS,
    BinnedBlock,
    BinnedRows,
    assign_bins,
)
from counterweight.operators.matrices import (
    Summaries,
    vectors_to_matrix,
    summarise_partitions,
)

# Up to this many nodes, comparing whole columns is faster than gathering each row's split feature.
_SMALL_LEVEL_NODES = 16

# Low-cardinality features share a joint histogram of at most this many bin combinations.
_JOINT_BINS = 256

# Maps a tree index and a block to the indices of the sampled rows and their statistics:
# sample count, weight and weighted target.
Sampler = Callable[[int, BinnedBlock], tuple[np.ndarray, Sequence[np.ndarray]]]


class Level(NamedTuple):
    """The mean target, split feature and last left-branch bin of each node at one depth.

    An unsplit node routes all bins left, and both children inherit its mean.
    """

    means: np.ndarray
    features: np.ndarray
    cuts: np.ndarray


class Tree(NamedTuple):
    """A complete binary tree, in which the children of node n are nodes 2n and 2n + 1."""

    levels: tuple[Level, ...]
    values: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each observation."""
        n_rows = bins.shape[1]
        nodes = np.zeros(n_rows, np.uint8)
        for _, features, thresholds in self.levels:
            if len(thresholds) <= _SMALL_LEVEL_NODES:
                goes_right = np.zeros(n_rows, bool)
                for node in np.flatnonzero(thresholds < MAX_BINS).tolist():
                    goes_right |= (nodes == node) & (
                        bins[features[node]] > thresholds[node]
                    )
            else:
                nodes = nodes.astype(np.intp, copy=False)
                feature_bins = bins.take(
                    (features * n_rows).take(nodes) + np.arange(n_rows)
                )
                goes_right = feature_bins > thresholds.take(nodes)
            nodes = nodes + nodes + goes_right
        return nodes.astype(np.intp, copy=False)

    def pruned(self) -> Tree:
        """Return a copy that collapses every subtree whose leaves all predict the same class."""
        values = self.values.copy()
        for level in reversed(self.levels):
            subtree_values = values.reshape(len(level.means), -1)
            same_class = (subtree_values > 0.5).all(axis=1) | (
                subtree_values <= 0.5
            ).all(axis=1)
            subtree_values[same_class] = level.means[same_class, None]
        return Tree(self.levels, values)


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble. Outputs sum to half the log odds if boosted, else average to a probability."""

    edges: Sequence[np.ndarray]
    trees: Sequence[Tree]
    is_boosted: bool

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the ``features`` array column."""

        def score(vectors: pa.Array) -> pa.Array:
            total = _total(
                self.trees, assign_bins(vectors_to_matrix(vectors), self.edges)
            )
            if self.is_boosted:
                return pa.array(1 / (1 + np.exp(-2 * total)))
            return pa.array(total / len(self.trees))

        return arrow_udf(score, "double")("features")


def fit_forest(
    rows: BinnedRows, n_trees: int, depth: int, min_leaf_rows: int, seed: int
) -> Ensemble:
    """Fit a random forest, growing all trees in the same passes over the data.

    Each tree uses a Poisson bootstrap sample, and each node considers a random subset of
    ``ceil(sqrt(n_features))`` features.
    """
    rng = np.random.default_rng(seed % 2**64)
    n_features = len(rows.edges)
    multipliers = rng.integers(2**32, size=n_trees, dtype=np.uint32) | 1
    _, cdf = poisson_distribution(1.0)
    poisson_lookup = cdf.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)

    def bootstrap(
        tree_index: int, block: BinnedBlock
    ) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        counts = poisson_lookup.take(block.lots * multipliers[tree_index] >> 16)
        row_indices = np.flatnonzero(counts > 0)
        counts = counts.take(row_indices).astype(float)
        weights = counts * block.weights.take(row_indices)
        return row_indices, (counts, weights, weights * block.labels.take(row_indices))

    trees = [_root_tree()] * n_trees
    for level in range(depth):
        shuffled = rng.random((n_trees, 2**level, n_features)).argsort()
        candidates = shuffled[..., : math.ceil(math.sqrt(n_features))]
        trees = _grow_level(rows, trees, np.sort(candidates), bootstrap, min_leaf_rows)
    return Ensemble(rows.edges, [tree.pruned() for tree in trees], is_boosted=False)


def fit_boosted(
    rows: BinnedRows, n_trees: int, depth: int, min_leaf_rows: int, learning_rate: float
) -> Ensemble:
    """Fit gradient-boosted trees.

    The first tree fits the labels encoded as -1 and 1. The rest fit the negative log-loss gradient.
    """
    trees: list[Tree] = []

    def compute_gradients(
        _: int, block: BinnedBlock
    ) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        targets = signs = 2 * block.labels - 1
        if trees:
            targets = 4 * signs / (1 + np.exp(2 * signs * _total(trees, block.bins)))
        return np.arange(len(signs)), (
            np.ones(len(signs)),
            block.weights,
            block.weights * targets,
        )

    for _ in range(n_trees):
        tree = _root_tree()
        for level in range(depth):
            candidates = np.tile(np.arange(len(rows.edges)), (1, 2**level, 1))
            (tree,) = _grow_level(
                rows, [tree], candidates, compute_gradients, min_leaf_rows
            )
        trees.append(Tree(tree.levels, tree.values * (learning_rate if trees else 1.0)))
    return Ensemble(rows.edges, trees, is_boosted=True)


def _root_tree() -> Tree:
    return Tree((), np.zeros(1))


def _total(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    return sum(tree.values.take(tree.leaves(bins)) for tree in trees)


def _grow_level(
    rows: BinnedRows,
    trees: Sequence[Tree],
    candidates: np.ndarray,
    sampler: Sampler,
    min_leaf_rows: int,
) -> list[Tree]:
    """Grow each tree by one level in a single pass.

    ``candidates`` holds the candidate feature indices per tree and leaf, in ascending order.
    """
    n_bins = np.array([len(edges) + 1 for edges in rows.edges])

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Summaries:
        sums = np.zeros((len(trees), 3, *candidates.shape[1:], MAX_BINS))
        for packed in (packed for batch in batches for packed in batch["block"]):
            block = BinnedBlock.unpack(packed.as_py())
            for i, tree in enumerate(trees):
                row_indices, stats = sampler(i, block)
                leaves = tree.leaves(block.bins)
                if (candidates.shape[-1], len(row_indices)) == block.bins.shape:
                    _accumulate_all_histograms(
                        sums[i], block.bins, n_bins.tolist(), leaves, stats
                    )
                else:
                    _accumulate_leaf_histograms(
                        sums[i], block.bins, candidates[i], leaves, row_indices, stats
                    )
        for i, features in enumerate(candidates):
            yield i, sums[i][:, _used_bins(n_bins[features])].ravel()

    totals = summarise_partitions(rows.blocks, build_histograms, merged_by="key")
    updated_trees = []
    for i, (tree, features) in enumerate(zip(trees, candidates, strict=True)):
        histograms = np.zeros((3, *features.shape, MAX_BINS))
        histograms[:, _used_bins(n_bins[features])] = totals[i].reshape(3, -1)
        updated_trees.append(_split_leaves(tree, features, histograms, min_leaf_rows))
    return updated_trees


def _used_bins(n_bins: np.ndarray) -> np.ndarray:
    """Return a mask of the bins in use, so only those are shuffled. Most features have few bins."""
    return np.arange(MAX_BINS) < n_bins[..., None]


def _make_cell_aggregator(
    counts: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> Callable[[np.ndarray, int], np.ndarray]:
    """Return a function that sums counts, weights and targets per histogram cell, skipping zeros.

    Weight equals count for most rows, so only the nonzero differences are summed separately.
    """
    reweighted = np.flatnonzero(weights != counts)
    nonzero = slice(None) if targets.all() else np.flatnonzero(targets != 0)
    weight_deltas, targets = weights[reweighted] - counts[reweighted], targets[nonzero]

    def aggregate(cells: np.ndarray, n_cells: int) -> np.ndarray:
        count = np.bincount(cells, counts, n_cells)
        weight = count + np.bincount(cells[reweighted], weight_deltas, n_cells)
        return np.array([count, weight, np.bincount(cells[nonzero], targets, n_cells)])

    return aggregate


def _accumulate_leaf_histograms(
    sums: np.ndarray,
    bins: np.ndarray,
    candidates: np.ndarray,
    leaves: np.ndarray,
    places: np.ndarray,
    stats: Sequence[np.ndarray],
) -> None:
    """Add the rows indexed by ``places`` to the histograms of their leaves' candidate features."""
    leaves = leaves.take(places)
    aggregate = _make_cell_aggregator(*stats)
    leaf_offsets = leaves * MAX_BINS
    n_cells = len(candidates) * MAX_BINS
    for slot, feature_offsets in enumerate(candidates.T * bins.shape[1]):
        cells = leaf_offsets + bins.take(feature_offsets.take(leaves) + places)
        sums[:, :, slot] += aggregate(cells, n_cells).reshape(3, -1, MAX_BINS)


def _accumulate_all_histograms(
    sums: np.ndarray,
    bins: np.ndarray,
    n_bins: Sequence[int],
    leaves: np.ndarray,
    stats: Sequence[np.ndarray],
) -> None:
    """Add all rows to every feature's histogram by building and marginalizing joint histograms."""
    n_leaves = sums.shape[1]
    aggregate = _make_cell_aggregator(*stats)
    leaves = leaves.astype(np.min_scalar_type(n_leaves * _JOINT_BINS))
    pending = sorted(range(len(n_bins)), key=n_bins.__getitem__, reverse=True)
    while pending:
        cells, joint_features, n_joint = leaves, [], 1
        while pending and n_joint * n_bins[pending[-1]] <= _JOINT_BINS:
            joint_features.append(feature := pending.pop())
            cells = cells * n_bins[feature] + bins[feature]
            n_joint = n_joint * n_bins[feature]
        joint_histogram = aggregate(cells.astype(np.intp), n_leaves * n_joint)
        for feature in joint_features:
            joint_histogram = joint_histogram.reshape(3, n_leaves, n_bins[feature], -1)
            sums[:, :, feature, : n_bins[feature]] += joint_histogram.sum(axis=3)
            joint_histogram = joint_histogram.sum(axis=2)


def _split_leaves(
    tree: Tree, candidates: np.ndarray, histograms: np.ndarray, min_leaf_rows: int
) -> Tree:
    """Split each new leaf to maximize variance reduction (equivalent to Gini for binary labels)."""
    left = histograms.cumsum(axis=-1)
    totals = left[..., -1:]
    child_stats = np.stack([left, totals - left], axis=-1)
    counts, weights, targets = child_stats.reshape(3, len(candidates), -1, 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        means = targets / weights
        gains = weights.prod(axis=-1) * (means[..., 0] - means[..., 1]) ** 2
    gains[counts.min(axis=-1) < max(min_leaf_rows, 1)] = 0

    leaves = np.arange(len(candidates))
    best = gains.argmax(axis=1)
    should_split = gains[leaves, best] > 0
    if tree.levels:
        node_means = tree.values
        should_split &= np.repeat(tree.levels[-1].cuts < MAX_BINS, 2)
    else:
        node_means = totals[2, :, 0, 0] / totals[1, :, 0, 0]
    slots, thresholds = np.divmod(best, MAX_BINS)
    level = Level(
        node_means,
        candidates[leaves, slots],
        np.where(should_split, thresholds, MAX_BINS).astype(np.uint8),
    )
    values = np.where(should_split[:, None], means[leaves, best], node_means[:, None])
    return Tree((*tree.levels, level), values.ravel())
