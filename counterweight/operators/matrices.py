"""Distributed matrix operations on feature vectors, using NumPy on Arrow batches.

These functions read *training rows*: ``(part, label, weight, features)``, where ``part`` is a fold
or group ID and ``features`` is a fixed-length array of doubles. Rows that are scanned repeatedly
can first be *packed*, i.e. serialized into one binary row per block; see :func:`cached_blocks`.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from counterweight.functions.columns import array_of
from counterweight.layout import Layout
from counterweight.workspace import cached

# Task summaries are merged into this many buckets before collection, regardless of the task count.
MERGE_BUCKETS = 32

# Each task groups this many rows at a time by part, then splits them into CPU-cache-sized blocks.
PACKING_BATCH_SIZE = 100_000
ROWS_PER_BLOCK = 3_000

# MLlib keeps its own copy of each partition that it fits on, at a few hundred bytes per row.
ROWS_PER_PARTITION = 250_000

_PACKED_SCHEMA = "part int, block binary"
_SUMMARY_SCHEMA = "lane long, key long, summary array<double>"

Summaries = Iterable[tuple[int, np.ndarray]]
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Block(NamedTuple):
    """A block of training rows within a task. ``features`` has one row per observation."""

    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Block:
        """View an Arrow batch of training rows as NumPy arrays."""
        labels = batch["label"].to_numpy()
        weights = batch["weight"].to_numpy()
        return cls(vectors_to_matrix(batch["features"]), labels, weights)

    @classmethod
    def unpack(cls, packed: bytes) -> Block:
        """Deserialize a block produced by :meth:`pack`."""
        stream = io.BytesIO(packed)
        fits_uint8, uint8_columns, float_columns = (np.load(stream) for _ in range(3))
        columns = np.empty((len(fits_uint8), uint8_columns.shape[1]))
        columns[fits_uint8], columns[~fits_uint8] = uint8_columns, float_columns
        return cls(columns[:-2].T, columns[-2], columns[-1])

    def pack(self) -> bytes:
        """Serialize the block losslessly, downcasting columns to uint8 where their values allow."""
        columns = np.vstack([self.features.T, self.labels, self.weights])
        with np.errstate(invalid="ignore"):
            uint8_columns = columns.astype(np.uint8)
        fits_uint8 = (uint8_columns == columns).all(axis=1)
        stream = io.BytesIO()
        for array in (fits_uint8, uint8_columns[fits_uint8], columns[~fits_uint8]):
            np.save(stream, np.ascontiguousarray(array))
        return stream.getvalue()


def to_training_rows(
    vectors: DataFrame, part: Column | None = None, weight: Column | None = None
) -> DataFrame:
    """Convert labelled vectors to training rows. ``part`` defaults to 0 and ``weight`` to 1."""
    return vectors.select(
        (lit(0) if part is None else part).cast("int").alias("part"),
        "label",
        (lit(1) if weight is None else weight).cast("double").alias("weight"),
        "features",
    )


def repartition_by_row_count(rows: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Hash-partition ``n_rows`` rows by key, targeting at most ``ROWS_PER_PARTITION`` per partition.

    File-based partitions are too large for model fitting: answers compress so well that their
    vectors are many times the size of the files.
    """
    if n_rows <= ROWS_PER_PARTITION:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        n_cores * math.ceil(n_rows / ROWS_PER_PARTITION / n_cores), key
    )


@contextmanager
def cached_compactly(
    rows: DataFrame, layout: Layout, names: Sequence[str] | None = None
) -> Iterator[DataFrame]:
    """Cache training rows with the layout's features in compact form, and yield them unchanged.

    Spark's cache compresses integer columns but not arrays. Each feature is therefore cached as its
    own column, where an answer index takes about a byte, and the array is rebuilt on every scan.
    ``names`` gives the feature order if it differs from the layout's.
    """
    other_columns = [name for name in rows.columns if name != "features"]
    dtypes = [
        "int" if name in layout.categorical else "double"
        for name in names or layout.features
    ]
    cast_exprs = {
        f"feature_{i}": f"{dtype}(features[{i}])" for i, dtype in enumerate(dtypes)
    }
    select_exprs = [f"{expr} AS {name}" for name, expr in cast_exprs.items()]
    with cached(rows.selectExpr(*other_columns, *select_exprs)) as compact_df:
        yield compact_df.select(
            *other_columns, array_of(cast_exprs, "double").alias("features")
        )


@contextmanager
def cached_blocks(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache training rows as packed blocks, which :func:`summarise` accepts in place of the rows.

    Answer indexes take one byte each, and each scan loads whole blocks into NumPy instead of
    converting every value of every row again.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, PACKING_BATCH_SIZE):
            parts, blocks = zip(*_blocks_by_part(batch), strict=True)
            packed = [block.pack() for block in blocks]
            yield pa.record_batch(
                {"part": pa.array(parts, pa.int32()), "block": packed}
            )

    with cached(rows.mapInArrow(pack_partition, _PACKED_SCHEMA)) as blocks_df:
        yield blocks_df


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce a partition's Arrow batches into batches of roughly ``n_rows`` rows."""
    buffer, n_buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= n_rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def summarise(
    rows: DataFrame,
    summary_fn: Callable[[int, Block], Summaries],
    combine: Combine = np.add,
) -> dict[int, np.ndarray]:
    """Aggregate packed or unpacked training rows into a few fixed-size vectors in one pass.

    ``summary_fn(part, block)`` yields ``(key, vector)`` pairs. Vectors with the same key are
    merged with ``combine``, first within each partition and then across a shuffle.
    """

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Summaries:
        return (pair for block in iter_blocks(batches) for pair in summary_fn(*block))

    return summarise_partitions(rows, summarise_blocks, combine)


def summarise_partitions(
    rows: DataFrame,
    summary_fn: Callable[[Iterator[pa.RecordBatch]], Summaries],
    combine: Combine = np.add,
    merged_by: Literal["lane", "key"] = "lane",
) -> dict[int, np.ndarray]:
    """Aggregate any DataFrame like :func:`summarise`, calling ``summary_fn`` once per partition.

    Merge by ``key`` for long vectors: each is then collected once rather than once per merge
    bucket (``lane``).
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _emit_summaries(summary_fn(batches), combine)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _emit_summaries(_read_summaries(batches), combine)

    merged_df = (
        rows.mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
        .repartition(merged_by)
        .mapInArrow(merge_partition, _SUMMARY_SCHEMA)
    )
    return _merge_summaries(_read_summaries(merged_df.toArrow().to_batches()), combine)


def affine_transform(
    features: Column | str, matrix: np.ndarray, offset: np.ndarray
) -> Column:
    """Compute ``features @ matrix + offset`` on an array column, returning an array column."""

    def multiply(vectors: pa.Array) -> pa.Array:
        return _matrix_to_vectors(vectors_to_matrix(vectors) @ matrix + offset)

    return arrow_udf(multiply, "array<double>")(features)


def affine_transform_rows(
    rows: DataFrame, matrix: np.ndarray, offset: np.ndarray
) -> DataFrame:
    """Apply ``features @ matrix + offset`` to training rows, unpacking them if they are packed."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part, block in iter_blocks(batches):
            yield pa.record_batch(
                {
                    "part": np.full(len(block.labels), part, np.int32),
                    "label": block.labels,
                    "weight": block.weights,
                    "features": _matrix_to_vectors(block.features @ matrix + offset),
                }
            )

    schema = "part int, label double, weight double, features array<double>"
    return rows.mapInArrow(transform_partition, schema)


def vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    """Iterate over a partition's packed or unpacked training rows as ``(part, block)`` pairs."""
    return (pair for batch in batches for pair in _blocks_by_part(batch))


def _matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _blocks_by_part(batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    if "features" not in batch.schema.names:
        for part, packed in zip(batch["part"].to_pylist(), batch["block"], strict=True):
            yield part, Block.unpack(packed.as_py())
        return
    full_block = Block.of(batch)
    parts = batch["part"].to_numpy()
    for part in np.unique(parts):
        part_indexes = np.flatnonzero(parts == part)
        for block_indexes in np.array_split(
            part_indexes, math.ceil(len(part_indexes) / ROWS_PER_BLOCK)
        ):
            yield int(part), Block(*(values[block_indexes] for values in full_block))


def _merge_summaries(summaries: Summaries, combine: Combine) -> dict[int, np.ndarray]:
    merged: dict[int, np.ndarray] = {}
    for key, summary in summaries:
        merged[key] = combine(merged[key], summary) if key in merged else summary
    return merged


def _emit_summaries(summaries: Summaries, combine: Combine) -> Iterator[pa.RecordBatch]:
    merged = _merge_summaries(summaries, combine)
    if merged:
        buckets = [TaskContext.get().partitionId() % MERGE_BUCKETS] * len(merged)
        yield pa.record_batch(
            {"lane": buckets, "key": list(merged), "summary": [*merged.values()]}
        )


def _read_summaries(batches: Iterable[pa.RecordBatch]) -> Summaries:
    for batch in batches:
        for key, summary in zip(
            batch["key"].to_pylist(), batch["summary"], strict=True
        ):
            yield key, summary.values.to_numpy()
