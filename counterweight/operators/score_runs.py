"""Rank the scores of a few large groups by shuffling sorted runs instead of individual rows.

Model scores are nearly all distinct, so pre-aggregation saves little, and one row per score would
be hashed, shuffled twice, sorted and stored. Instead, each task sorts its scores, aggregates ties
and splits them at shared range boundaries. Spark shuffles one serialized *run* per group and range.
The runs of each such *slice* are merged, and only the slice totals are exchanged between ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from counterweight.operators.matrices import coalesce_batches
from counterweight.workspace import join_summary, materialize

# Target number of scores per range, and per in-memory sort within a task.
SCORES_PER_RANGE = 500_000

# Scores sampled per range to estimate the boundaries, which affect load balance but not results.
SAMPLES_PER_RANGE = 200

ROWS_PER_BATCH = 4_000

_POINTS = "points"
_NULL_RANGE = -1


def rank_with_sorted_runs(
    df: DataFrame, group_cols: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    """Aggregate by group and distinct ``score``, summing all other columns as counts.

    Adds ``points``, a constant 1. For ``points`` and each of ``total_cols``, also adds
    ``<count>_through``, the inclusive running total by descending score, and ``<count>_total``.
    """
    count_cols = [name for name in df.columns if name not in (*group_cols, "score")]
    total_cols = [*total_cols, _POINTS]
    slices = materialize(_merge_runs_by_range(df, group_cols, count_cols))

    # The windows process one row per slice. A struct join key also matches null group values.
    slices = slices.withColumn("_slice", struct("_range", *group_cols))
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(desc("_range"))
    slice_offsets = slices.select(
        "_slice",
        *[
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_above")
            for name in total_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in total_cols],
    )

    def unpack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            yield from _iter_ranked_batches(row, group_cols, count_cols, total_cols)

    derived_cols = [
        f"{name}_{suffix}" for name in total_cols for suffix in ("through", "total")
    ]
    schema = _build_schema(
        df,
        group_cols,
        StructField("score", DoubleType()),
        [*count_cols, _POINTS, *derived_cols],
    )
    return (
        join_summary(slices, slice_offsets, ["_slice"])
        .drop("_slice")
        .mapInArrow(unpack_slices, schema)
    )


def _iter_ranked_batches(
    row: pa.StructScalar,
    group_cols: Sequence[str],
    count_cols: Sequence[str],
    total_cols: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's scores in descending order, with running totals offset by higher slices."""
    run = _unpack_run(row["_run"].as_buffer(), len(count_cols))[::-1]
    offsets = {name: row[f"{name}_above"].as_py() for name in total_cols}
    is_null = row["_range"].as_py() == _NULL_RANGE
    for start in range(0, len(run), ROWS_PER_BATCH):
        chunk = run[start : start + ROWS_PER_BATCH]
        columns = {name: pa.repeat(row[name], len(chunk)) for name in group_cols}
        columns["score"] = (
            pa.nulls(len(chunk), pa.float64()) if is_null else chunk["score"].copy()
        )
        columns |= zip(count_cols, chunk["counts"].T.copy(), strict=True)
        columns[_POINTS] = np.ones(len(chunk), np.int64)
        for name in total_cols:
            columns[f"{name}_through"] = columns[name].cumsum() + offsets[name]
            columns[f"{name}_total"] = pa.repeat(row[f"{name}_total"], len(chunk))
            offsets[name] = columns[f"{name}_through"][-1]
        yield pa.record_batch(columns)


def _merge_runs_by_range(
    df: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return the merged ``_run`` of distinct scores and the count totals per group and ``_range``."""
    boundaries = _sample_range_boundaries(df)
    sort_batch_size = SCORES_PER_RANGE

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, sort_batch_size):
            table = pa.Table.from_batches([batch]).append_column(
                "_null", batch["score"].is_null()
            )
            grouped = table.group_by([*group_cols, "_null"], use_threads=False)
            group_lists = grouped.aggregate(
                [(name, "list") for name in ("score", *count_cols)]
            )
            for row in group_lists.to_struct_array():
                scores, *counts = (
                    row[f"{name}_list"].values.to_numpy(zero_copy_only=False)
                    for name in ("score", *count_cols)
                )
                run = _build_sorted_run(scores, np.column_stack(counts))
                range_ids = (
                    [_NULL_RANGE]
                    if row["_null"].as_py()
                    else boundaries.searchsorted(run["score"])
                )
                ranges, starts = np.unique(range_ids, return_index=True)
                columns = {
                    name: pa.repeat(row[name], len(ranges)) for name in group_cols
                }
                columns["_run"] = [
                    chunk.tobytes() for chunk in np.split(run, starts[1:])
                ]
                yield pa.record_batch(columns | {"_range": ranges})

    def merge_runs(runs: pa.Table) -> pa.Table:
        entries = _unpack_run(b"".join(runs["_run"].to_pylist()), len(count_cols))
        run = _build_sorted_run(entries["score"], entries["counts"])
        columns = {name: runs[name][:1] for name in group_cols}
        columns |= {
            "_run": [run.tobytes()],
            "_range": runs["_range"][:1],
            _POINTS: [len(run)],
        }
        columns |= zip(count_cols, run["counts"].sum(axis=0)[:, None], strict=True)
        return pa.table(columns)

    run_field = StructField("_run", BinaryType())
    return (
        df.mapInArrow(
            split_into_runs, _build_schema(df, group_cols, run_field, ["_range"])
        )
        .repartition(len(boundaries) + 1, *group_cols, "_range")
        .groupBy(*group_cols, "_range")
        .applyInArrow(
            merge_runs,
            _build_schema(df, group_cols, run_field, ["_range", _POINTS, *count_cols]),
        )
    )


def _sample_range_boundaries(df: DataFrame) -> np.ndarray:
    """Estimate ascending score boundaries for ranges of about ``SCORES_PER_RANGE`` rows."""
    n_ranges = math.ceil(df.count() / SCORES_PER_RANGE)
    if n_ranges <= 1:
        return np.empty(0)
    sampled = df.select("score").sample(
        min(1.0, SAMPLES_PER_RANGE / SCORES_PER_RANGE), seed=0
    )
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    return np.unique(sampled.approxQuantile("score", quantiles, 0.1 / n_ranges))


def _build_sorted_run(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return distinct scores in ascending order with summed counts. NaN sorts last, as in Spark."""
    order = scores.argsort()
    scores = scores[order]
    starts = np.flatnonzero(
        np.append(True, (scores[1:] != scores[:-1]) & ~np.isnan(scores[:-1]))
    )
    run = np.empty(len(starts), _entry_dtype(counts.shape[1]))
    run["score"], run["counts"] = scores[starts] + 0.0, np.add.reduceat(
        counts[order], starts
    )
    return run


def _unpack_run(run: bytes | pa.Buffer, n_counts: int) -> np.ndarray:
    return np.frombuffer(run, _entry_dtype(n_counts))


def _entry_dtype(n_counts: int) -> np.dtype:
    return np.dtype([("score", "<f8"), ("counts", "<i8", (n_counts,))])


def _build_schema(
    df: DataFrame,
    group_cols: Sequence[str],
    value_field: StructField,
    numbers: Sequence[str],
) -> StructType:
    long_fields = [StructField(name, LongType()) for name in numbers]
    return StructType(
        [*[df.schema[name] for name in group_cols], value_field, *long_fields]
    ).toNullable()
