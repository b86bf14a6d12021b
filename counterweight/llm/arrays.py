"""Executor-side helpers for converting between Arrow binary arrays and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """Wrap a flat buffer as a zero-copy Arrow binary array with the given element sizes."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Concatenate the given byte ranges of ``data``. Ranges may overlap."""
    ends = starts + sizes
    min_start = starts.min(initial=len(data))
    source = data[min_start : ends.max(initial=0)].tobytes()
    bounds = zip(
        (starts - min_start).tolist(), (ends - min_start).tolist(), strict=True
    )
    return np.frombuffer(
        b"".join([source[start:end] for start, end in bounds]), np.uint8
    )


def enumerate_parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given part counts per item, return each part's item index and its index within that item."""
    item_idx = np.repeat(np.arange(len(counts)), counts)
    return item_idx, np.arange(len(item_idx)) - sizes_to_offsets(counts)[item_idx]


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that exceed ``target_size`` by less than their last item's size."""
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
