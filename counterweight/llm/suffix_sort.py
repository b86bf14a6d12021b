"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The full suffix array is never materialized. Splitters partition the suffixes into blocks, which are
sorted one at a time. A byte-by-byte comparison is linear in the common prefix length, which is
unbounded in repetitive text. To avoid this, a *sample* of suffixes is ranked first: those whose
start, modulo ``PERIOD``, lies in a difference cover. Any two suffixes reach sampled positions at
some common offset below ``PERIOD``, after which a single rank comparison determines their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from counterweight.llm.arrays import mark_run_starts

PERIOD = 64
# Every residue modulo 64 is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BLOCK = 1 << 16


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=1)


def _compute_cover_shifts() -> np.ndarray:
    """Compute, for each pair of residues, the smallest shift that puts both in the cover."""
    residues = np.arange(PERIOD)
    covered = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
    return (covered[:, None] & covered).argmax(axis=2).astype(np.uint8)


_SHIFTS = _compute_cover_shifts()
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class _PartialOrder:
    """Partially sorted suffixes: groups are in order, but suffixes within a group are tied."""

    def __init__(self, starts: np.ndarray, is_group_start: np.ndarray) -> None:
        self.starts, self.heads = starts, is_group_start
        self.tied = self._in_groups(is_group_start)

    @staticmethod
    def _in_groups(is_group_start: np.ndarray) -> np.ndarray:
        is_singleton = is_group_start.copy()
        is_singleton[:-1] &= is_group_start[1:]
        return np.flatnonzero(~is_singleton)

    def spare_bits(self) -> int:
        """Return the number of bits left for a sort key packed into a uint64 with its group id."""
        return 64 - (len(self.tied) // 2).bit_length()

    def refine(self, keys: np.ndarray, key_bits: int, kind: str = "stable") -> None:
        """Sort and split each group, given one ``key_bits``-bit key per tied suffix."""
        tied = self.tied
        keys = (
            np.cumsum(self.heads[tied], dtype=np.uint64) << np.uint64(key_bits) | keys
        )
        if (keys[1:] < keys[:-1]).any():
            sort_indices = np.argsort(keys, kind=kind)
            keys, self.starts[tied] = (
                keys[sort_indices],
                self.starts[tied[sort_indices]],
            )
        self.heads[tied] = is_group_start = mark_run_starts(keys)
        self.tied = tied[self._in_groups(is_group_start)]


class SuffixSorter:
    """Sorts arbitrary subsets of the suffixes of a byte string."""

    def __init__(self, data: np.ndarray) -> None:
        self._size = len(data)
        padded = np.concatenate([data, np.zeros(PERIOD + 8, np.uint8)])
        self._words = sliding_uint64_view(padded, ">").astype(np.uint64)
        self._ranks = self._rank_sample()

    def sorted_blocks(
        self, starts: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array for the given start offsets, one block at a time.

        Each block comes with a mask of the suffixes whose first ``length`` bytes match those of the
        previous suffix. Matching suffixes always share a block. ``length`` must be at least 8, and
        every suffix must be at least ``length`` bytes long.
        """
        for block in self._blocks(starts):
            order = self._sort_by_period(block)
            matches = (
                np.flatnonzero(~order.heads)
                if length >= PERIOD
                else np.arange(1, len(block))
            )
            self._break_ties(order)
            for depth in range(length - 8, PERIOD - 8 if length >= PERIOD else -8, -8):
                words = self._words[max(depth, 0) :]
                matches = matches[
                    words[order.starts[matches]] == words[order.starts[matches - 1]]
                ]
            matches_previous = np.zeros(len(block), bool)
            matches_previous[matches] = True
            yield order.starts, matches_previous

    def _blocks(self, starts: np.ndarray) -> list[np.ndarray]:
        """Range-partition suffixes by their leading bytes into blocks of roughly equal size."""
        prefixes = (self._words[starts] >> np.uint64(48)).view(np.int64)
        counts = np.bincount(prefixes)
        prefix_to_block = ((np.cumsum(counts) - counts) // SUFFIXES_PER_BLOCK).astype(
            np.uint16
        )
        block_ends = np.cumsum(np.bincount(prefix_to_block, counts)).astype(np.int64)
        starts_by_block = starts[np.argsort(prefix_to_block[prefixes], kind="stable")]
        return [block for block in np.split(starts_by_block, block_ends) if len(block)]

    def _sort_by_period(self, starts: np.ndarray) -> _PartialOrder:
        """Sort by the first ``PERIOD`` bytes, reading later bytes only for tied suffixes."""
        keys = self._words[starts]
        sort_indices = np.argsort(keys)
        order = _PartialOrder(starts[sort_indices], mark_run_starts(keys[sort_indices]))
        depth = 8
        while depth < PERIOD and len(order.tied):
            step = min(order.spare_bits() // 8, PERIOD - depth)
            keys = self._words[depth:][order.starts[order.tied]] >> np.uint64(
                64 - 8 * step
            )
            # Ties on long prefixes are mostly duplicates and already sorted, which suits merge sort.
            order.refine(keys, 8 * step, "quicksort" if depth == 8 else "stable")
            depth += step
        return order

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position plus any multiple of ``PERIOD`` is also sampled.
        """
        period_starts = np.arange(self._size // PERIOD + 2) * PERIOD
        sample = (period_starts[:, None] + DIFFERENCE_COVER).ravel()
        n_in_bounds = int(np.searchsorted(sample, self._size))
        # Positions past the end get the lowest ranks, descending, so shorter suffixes sort first.
        ranks = np.arange(len(sample), 0, -1, dtype=np.uint32)
        blocks = [
            self._sort_by_period(block) for block in self._blocks(sample[:n_in_bounds])
        ]
        if not blocks:
            return ranks
        order = _PartialOrder(
            np.concatenate([block.starts for block in blocks]),
            np.concatenate([block.heads for block in blocks]),
        )
        changed = np.arange(n_in_bounds)
        lookahead = len(DIFFERENCE_COVER)
        while len(changed):
            group_starts = np.maximum.accumulate(changed * order.heads[changed])
            ranks[_sample_index(order.starts[changed])] = (
                group_starts + len(sample) - n_in_bounds + 1
            )
            changed = order.tied
            next_ranks = ranks.take(
                _sample_index(order.starts[changed]) + lookahead, mode="clip"
            )
            order.refine(next_ranks, 32)
            lookahead *= 2
        return ranks

    def _break_ties(self, order: _PartialOrder) -> None:
        """Quicksort all groups tied on ``PERIOD`` bytes at once, comparing only sample ranks."""
        rng = np.random.default_rng(0)
        while len(order.tied):
            starts = order.starts[order.tied]
            group_starts = np.flatnonzero(order.heads[order.tied])
            group_sizes = np.diff(group_starts, append=len(starts))
            pivot_indices = group_starts + (group_sizes * rng.random()).astype(np.int64)
            pivots = np.repeat(starts[pivot_indices], group_sizes)
            shifts = _SHIFTS[starts & (PERIOD - 1), pivots & (PERIOD - 1)]
            ranks = self._ranks[_sample_index(starts + shifts)]
            pivot_ranks = self._ranks[_sample_index(pivots + shifts)]
            order.refine(
                (ranks >= pivot_ranks).astype(np.uint8) + (ranks > pivot_ranks), 2
            )


def _sample_index(starts: np.ndarray) -> np.ndarray:
    return (
        starts // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[starts & (PERIOD - 1)]
    )
