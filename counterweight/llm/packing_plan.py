"""Build a packing plan from a length histogram using non-negative least squares (NNLS).

A *pattern* is a combination of up to three lengths that fills a sequence exactly. Pattern counts
are fitted to reproduce the histogram (Krell et al., 2021), then rounded and capped by the available
chunks. Remaining chunks are packed with best-fit decreasing. The cost depends only on the capacity,
not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Patterns are evenly subsampled above this limit, which is only reached at capacities over 4,000.
MAX_PATTERNS = 1_500_000
ROUNDS = 25
STEPS_PER_ROUND = 60


class Layout(NamedTuple):
    """A group of ``n_sequences`` sequences that share the same ``(length, chunk count)`` runs."""

    n_sequences: int
    runs: tuple[tuple[int, int], ...]


def plan_sequences(histogram: np.ndarray) -> list[Layout]:
    """Return layouts that use every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length n, for n up to the capacity.
    """
    remaining = histogram.astype(np.int64)
    patterns = enumerate_patterns(remaining)
    counts = fit_pattern_counts(patterns, remaining)
    layouts = []
    # Allocate the integer counts first, then one more per pattern by largest fractional remainder.
    for priority, targets in [
        (counts, np.floor(counts)),
        (counts % 1, np.ceil(counts % 1)),
    ]:
        active = np.flatnonzero(targets)
        for idx in active[np.argsort(-priority[active], kind="stable")]:
            runs = Counter(filter(None, patterns[:, idx].tolist()))
            n_sequences = int(
                min(
                    targets[idx],
                    *(remaining[length] // n for length, n in runs.items()),
                )
            )
            if n_sequences:
                layouts.append(Layout(n_sequences, tuple(runs.items())))
                remaining[list(runs)] -= n_sequences * np.array(list(runs.values()))
    return layouts + best_fit_decreasing(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return combinations of observed lengths that sum to the capacity, as a 3 x N array.

    Each column is one pattern with its lengths in descending order. 0 marks an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)
    stride = 1 + len(lengths) ** 2 // (12 * MAX_PATTERNS)
    patterns = []
    for shortest in lengths[3 * lengths <= capacity]:
        middle = lengths[(lengths >= shortest) & (2 * lengths <= capacity - shortest)]
        middle = middle[is_present[capacity - shortest - middle]]
        middle = middle[shortest % stride :: stride] if shortest else middle
        patterns.append(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
    return np.hstack(patterns)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern counts to the histogram by NNLS, weighting each bin by its inverse count.

    Uses an active-set method: each round adds the pattern with the steepest descent for each
    length, runs projected gradient descent with momentum on the active set, and drops patterns that
    reach zero. The solution stays sparse, which keeps the rounding error small.
    """
    weights = np.append(0, 1 / np.maximum(histogram[1:], 1))

    def predict_histogram(subset: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount(subset.ravel(), np.tile(counts, 3), len(histogram))

    def compute_gradient(subset: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        return (weights * (predicted - histogram)).take(subset).sum(axis=0)

    rng = np.random.default_rng(0)
    pattern_counts, predicted = np.zeros(patterns.shape[1]), np.zeros(len(histogram))
    for _ in range(ROUNDS):
        # Add jitter so that lengths do not all select patterns with the same two other lengths.
        gradient = compute_gradient(patterns, predicted) * rng.uniform(
            0.5, 1, len(pattern_counts)
        )
        steepest = np.full(len(histogram), -1e-9)
        for lengths in patterns:
            np.minimum.at(steepest, lengths, gradient)
        active = np.flatnonzero(
            (pattern_counts > 0) | (gradient == steepest.take(patterns)).any(axis=0)
        )
        subset = patterns[:, active]
        step_sizes = 1 / (
            weights * predict_histogram(subset, np.ones(len(active)))
        ).take(subset).sum(axis=0)
        current = lookahead = pattern_counts[active]
        for step in range(STEPS_PER_ROUND):
            updated = np.maximum(
                lookahead
                - step_sizes
                * compute_gradient(subset, predict_histogram(subset, lookahead)),
                0,
            )
            current, lookahead = updated, updated + step / (step + 3) * (
                updated - current
            )
        pattern_counts[active], predicted = current, predict_histogram(subset, current)
    return pattern_counts


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Pack chunks longest first into the fullest sequence they fit, batching equal lengths."""
    capacity = len(histogram) - 1
    # Sorted by free space. The last entry is a sentinel for sequences that are still empty.
    bins = [(capacity, Layout(int(histogram.sum()) + 1, ()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (n_sequences, runs) = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    Layout(n_filled, (*runs, (length, per_sequence))),
                ),
            )
            if n_filled < n_sequences:
                insort(bins, (free_space, Layout(n_sequences - n_filled, runs)))
            remaining -= n_filled * per_sequence
    return [layout for _, layout in bins if layout.runs]
