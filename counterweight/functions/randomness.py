"""Deterministic random values derived only from a seed and the row's key columns.

Spark's ``rand`` and ``sample`` depend on a row's position in its partition, so a task retry or a
different file layout can move a row from train to test. Hashing the row avoids this. A namespace
is hashed too, which keeps splits, folds and samples independent under the same seed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    lit,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from counterweight.functions.columns import nested_literal

DEFAULT_SEED = 42


def random_bits(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return 64 deterministic pseudorandom bits for each row key."""
    return xxhash64(lit(f"{namespace}:{seed}"), *key_cols)


def uniform(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1) for each row key."""
    return shiftrightunsigned(random_bits(namespace, seed, *key_cols), 11) / float(
        2**53
    )


def poisson_distribution(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count and the CDF of a Poisson distribution with truncated tails."""
    if mean == 0:
        return 0, np.ones(1)
    half_width = 10 * math.sqrt(mean) + 10
    min_count = max(0, math.floor(mean - half_width))
    counts = np.arange(min_count + 1, math.ceil(mean + half_width))
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(mean / counts))])
    cdf = np.cumsum(np.exp(log_weights - log_weights.max()))
    return min_count, cdf / cdf[-1]


def poisson(mean: float, sample: Column) -> Column:
    """Convert a uniform sample to a Poisson count by inverse transform sampling."""
    min_count, cdf = poisson_distribution(mean)
    cdf_array = nested_literal(cdf.tolist(), "array<double>")
    # Count the CDF values below the sample by finding its position when sorted among them.
    position = array_position(sort_array(concat(cdf_array, array(sample))), sample)
    return (position + (min_count - 1)).cast("int")
