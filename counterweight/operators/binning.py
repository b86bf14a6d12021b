"""Feature binning for tree training: each feature value is replaced by its bin index."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterweight.operators.matrices import Block, iter_blocks
from counterweight.workspace import cached

# As in MLlib, bin edges are fitted on about ROWS_FOR_EDGES sampled rows, then applied to all rows.
MAX_BINS = 32
ROWS_FOR_EDGES = 10_000

# A packed row takes about 15 bytes. Trees do little work per value, so they use larger blocks.
BINNED_ROWS_PER_PARTITION = 1_000_000
BLOCKS_PER_MERGE = 12


class BinnedBlock(NamedTuple):
    """A task-local batch of rows. ``bins`` has one row per feature; ``lots`` holds row hashes."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    lots: np.ndarray

    @classmethod
    def unpack(cls, packed: bytes) -> BinnedBlock:
        """Deserialize a block produced by :meth:`pack`."""
        stream = io.BytesIO(packed)
        bit_masks, bit_planes, weights, row_hashes = (np.load(stream) for _ in range(4))
        columns = np.zeros((bit_masks[-1, 0] + 1, len(row_hashes)), np.uint8)
        for (column, mask), plane in zip(bit_masks.tolist(), bit_planes, strict=True):
            columns[column] |= np.unpackbits(plane, count=len(row_hashes)) * mask
        return cls(
            columns[:-1], columns[-1].astype(float), weights.astype(float), row_hashes
        )

    def pack(self) -> bytes:
        """Serialize the block losslessly, bit-packing each column to the width of its maximum."""
        columns = np.vstack([self.bins, self.labels.astype(np.uint8)])
        bit_masks = [
            (column, 2**bit)
            for column, max_value in enumerate(columns.max(axis=1, initial=1).tolist())
            for bit in range(max_value.bit_length())
        ]
        bit_planes = [np.packbits(columns[column] & mask) for column, mask in bit_masks]
        uint8_weights = self.weights.clip(0, 255).astype(np.uint8)
        weights = (
            uint8_weights if (uint8_weights == self.weights).all() else self.weights
        )
        stream = io.BytesIO()
        for array in (bit_masks, bit_planes, weights, self.lots):
            np.save(stream, array)
        return stream.getvalue()


class BinnedRows(NamedTuple):
    """A DataFrame with one packed ``block`` per row, and each feature's ascending bin edges."""

    blocks: DataFrame
    edges: Sequence[np.ndarray]


@contextmanager
def cached_bins(rows: DataFrame, n_rows: int, seed: int) -> Iterator[BinnedRows]:
    """Bin and cache ``n_rows`` distinct training rows in balanced partitions of bounded size."""
    edges = _fit_edges(rows, min(1.0, ROWS_FOR_EDGES / n_rows), seed)

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned = (
            (
                assign_bins(block.features, edges),
                block.labels,
                block.weights,
                _hash_rows(block, seed),
            )
            for _, block in iter_blocks(batches)
        )
        while chunks := list(islice(binned, BLOCKS_PER_MERGE)):
            merged = BinnedBlock(*map(np.hstack, zip(*chunks, strict=True)))
            yield pa.record_batch({"block": [merged.pack()]})

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    repartitioned = rows.repartition(
        n_cores * math.ceil(n_rows / BINNED_ROWS_PER_PARTITION / n_cores)
    )
    with cached(repartitioned.mapInArrow(bin_partition, "block binary")) as blocks:
        blocks.count()
        yield BinnedRows(blocks, edges)


def assign_bins(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index per feature and observation: the number of edges below the value."""
    bins = [
        bin_edges.searchsorted(values)
        for bin_edges, values in zip(edges, features.T, strict=True)
    ]
    return np.array(bins, np.uint8)


def _hash_rows(block: Block, seed: int) -> np.ndarray:
    """Return a 32-bit hash per row that depends only on the seed and the row's values."""
    columns = np.vstack([block.features.T, block.labels, block.weights]) + 0.0
    hashes = np.full(len(block.labels), seed % 2**64, np.uint64)
    for bits in columns.view(np.uint64):
        hashes = (hashes ^ bits ^ (bits >> 32)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    return (hashes >> 32).astype(np.uint32)


def _fit_edges(rows: DataFrame, sample_fraction: float, seed: int) -> list[np.ndarray]:
    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in iter_blocks(batches):
            is_sampled = _hash_rows(block, seed) < sample_fraction * 2.0**32
            values = block.features[is_sampled]
            feature_indexes, weights = np.meshgrid(
                np.arange(values.shape[1]), block.weights[is_sampled]
            )
            columns = {"place": feature_indexes, "value": values, "weight": weights}
            yield pa.record_batch(
                {name: array.ravel() for name, array in columns.items()}
            )

    sampled = rows.mapInArrow(
        sample_partition, "place long, value double, weight double"
    )
    counts = (
        sampled.groupBy("place", "value").agg(F.sum("weight").alias("weight")).toArrow()
    )
    return [
        _equal_frequency_edges(group["value"].to_numpy(), group["weight"].to_numpy())
        for _, group in counts.sort_by("value").to_pandas().groupby("place")
    ]


def _equal_frequency_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints of sorted values, thinned to weighted quantiles beyond ``MAX_BINS``."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= MAX_BINS:
        return midpoints
    cum_weights, edges = weights.cumsum(), []
    for midpoint, before, after in zip(
        midpoints, cum_weights[:-1], cum_weights[1:], strict=True
    ):
        target_weight = cum_weights[-1] * (len(edges) + 1) / MAX_BINS
        if abs(before - target_weight) < abs(after - target_weight):
            edges.append(midpoint)
    return np.array(edges)
