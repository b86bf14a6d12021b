"""Bootstrap confidence intervals for the AUC.

In a Poisson bootstrap every case is drawn an independent Poisson(1) number of times, so n cases
with the same score and label are drawn Poisson(n) times. Score order is the same in every
resample, so scores are ranked once and split into contiguous chunks (the ``stretch`` column).
Each chunk is resampled within a task, and only three sums per chunk and resample are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile
from pyspark.sql.types import StructType

from counterweight.functions.randomness import (
    DEFAULT_SEED,
    poisson_distribution,
    random_bits,
)

SCORES_PER_CHUNK = 4096

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_SUMS_SCHEMA = "resample long, positives double, negatives double, pairs double"


def auc_intervals(
    ranked: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(*group_cols, auc_low, auc_high)``, the AUC's percentile bootstrap interval."""
    tail = (1 - confidence) / 2
    bounds = percentile("auc", [tail, 1 - tail]).alias("ends")
    intervals = (
        resampled_aucs(ranked, group_cols, n_resamples, seed)
        .groupBy(*group_cols)
        .agg(bounds)
    )
    return intervals.selectExpr(
        *group_cols, "ends[0] AS auc_low", "ends[1] AS auc_high"
    )


def resampled_aucs(
    ranked: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int,
    seed: int = DEFAULT_SEED,
    scores_per_stretch: int = SCORES_PER_CHUNK,
) -> DataFrame:
    """Return ``(*group_cols, resample, auc)`` with the exact AUC, or null if a class is absent."""
    keys = [*group_cols, "stretch"]
    scores = ranked.select(
        *group_cols,
        expr(f"points_through div {scores_per_stretch} AS stretch"),
        "score",
        "positives",
        "negatives",
        random_bits("positives", seed, *group_cols, "score").alias("positive_bits"),
        random_bits("negatives", seed, *group_cols, "score").alias("negative_bits"),
    )

    def resample_chunk(chunk: pa.Table) -> pa.Table:
        ordered = chunk.sort_by([("score", "descending")])
        positives = _draw_poisson(
            ordered["positives"], ordered["positive_bits"], n_resamples
        )
        negatives = _draw_poisson(
            ordered["negatives"], ordered["negative_bits"], n_resamples
        )
        positives_above = positives.cumsum(axis=0) - positives / 2
        sums = {
            "resample": np.arange(n_resamples),
            "positives": positives.sum(axis=0),
            "negatives": negatives.sum(axis=0),
            "pairs": (negatives * positives_above).sum(axis=0),
        }
        return pa.table(
            {key: pa.repeat(ordered[key][0], n_resamples) for key in keys} | sums
        )

    schema = StructType(
        [scores.schema[key] for key in keys] + StructType.fromDDL(_SUMS_SCHEMA).fields
    )
    running_window = Window.partitionBy(*group_cols, "resample").orderBy("stretch")
    auc = "try_divide(sum(pairs + negatives * above), sum(positives) * sum(negatives)) AS auc"
    return (
        scores.groupBy(*keys)
        .applyInArrow(resample_chunk, schema)
        .withColumn("above", F.sum("positives").over(running_window) - col("positives"))
        .groupBy(*group_cols, "resample")
        .agg(expr(auc))
    )


def _draw_poisson(
    counts: pa.ChunkedArray, seed_bits: pa.ChunkedArray, n_resamples: int
) -> np.ndarray:
    """Draw Poisson samples with ``counts`` as means: one row per score, one column per resample."""
    means = counts.to_numpy()
    seeds = seed_bits.to_numpy()
    draws = np.zeros((len(means), n_resamples))
    for mean in np.unique(means[means > 0]):
        rows = np.flatnonzero(means == mean)
        offset, cdf = poisson_distribution(float(mean))
        draws[rows] = offset + cdf.searchsorted(
            _draw_uniforms(seeds[rows], n_resamples), "right"
        )
    return draws


def _draw_uniforms(seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Draw one row of uniform [0, 1) samples per seed, independent of partitioning or chunking."""
    increment, multiplier_1, multiplier_2 = np.array(_SPLITMIX, dtype=np.uint64)
    state = (
        seeds.view(np.uint64)[:, None]
        + np.arange(1, n_draws + 1, dtype=np.uint64) * increment
    )
    state = (state ^ (state >> 30)) * multiplier_1
    state = (state ^ (state >> 27)) * multiplier_2
    return ((state ^ (state >> 31)) >> 11) / float(2**53)
