"""Running totals and row numbers over groups that are too large for one task.

An ordered window sends each group to a single task. Here the rows are range-partitioned on the sort
order instead, and each task computes running sums for its own partition. One summary row per
*slice* (a group's rows within one partition) then provides the offsets between partitions. The
partitions are materialized before use, so their boundaries stay stable across task retries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from counterweight.functions.columns import quoted
from counterweight.workspace import join_summary, materialize

# Use a plain window when a count shows that the DataFrame has at most this many rows.
ROWS_PER_WINDOW = 200_000


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<count>_through``, the group's inclusive running sum, and ``<count>_total``.

    Counts must be non-null, non-negative integers. ``order_by`` must be unique within each group,
    so aggregate ties first.
    """
    partial_sums_df = _compute_partition_running_sums(
        df, group_cols, order_by, count_cols
    )
    if partial_sums_df.count() <= ROWS_PER_WINDOW:
        return _totals_by_window(
            partial_sums_df.select(*df.columns), group_cols, order_by, count_cols
        )
    return _totals_by_partition_offsets(
        partial_sums_df, df.columns, group_cols, count_cols
    )


def range_partitioned_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` without the size check, for input expected to be large."""
    partial_sums_df = _compute_partition_running_sums(
        df, group_cols, order_by, count_cols
    )
    return _totals_by_partition_offsets(
        partial_sums_df, df.columns, group_cols, count_cols
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group. ``order_by`` must be unique within each group."""
    sorted_df = _range_partition_and_sort(df, group_cols, order_by)
    indexed_df = sorted_df.withColumn("_rows_in_range", monotonically_increasing_id())
    numbered_df = _add_partition_offsets(
        _materialize_with_partition_id(indexed_df), group_cols, {"_rows": "1"}
    )
    return numbered_df.select(*df.columns, col("_rows_through").alias(output_col))


def _totals_by_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    frames = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frames[suffix])
            for name in count_cols
            for suffix in frames
        }
    )


def _range_partition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )


def _compute_partition_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Materialize the rows with their partition ID (``_range``) and per-partition running sums."""

    def add_running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(count_cols, 0)
        for batch in filter(len, batches):
            for name in count_cols:
                running_sum = pc.cumulative_sum(
                    batch[name].cast(pa.int64()), start=totals[name]
                )
                totals[name] = running_sum[-1].as_py()
                batch = batch.append_column(f"{name}_in_range", running_sum)
            yield batch

    sum_fields = [StructField(f"{name}_in_range", LongType()) for name in count_cols]
    sorted_df = _range_partition_and_sort(df, group_cols, order_by)
    return _materialize_with_partition_id(
        sorted_df.mapInArrow(add_running_sums, StructType([*df.schema, *sum_fields]))
    )


def _materialize_with_partition_id(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("_range", spark_partition_id()))


def _totals_by_partition_offsets(
    partial_sums_df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    total_cols = [
        f"{name}_{suffix}" for name in count_cols for suffix in ("through", "total")
    ]
    return _add_partition_offsets(
        partial_sums_df, group_cols, {name: name for name in count_cols}
    ).select(*columns, *total_cols)


def _add_partition_offsets(
    partial_sums_df: DataFrame, group_cols: Sequence[str], steps: Mapping[str, str]
) -> DataFrame:
    """Convert the per-partition running sums ``<name>_in_range`` to per-group totals.

    ``steps`` maps each name to the SQL expression for its per-row increment.
    """
    # A struct join key also matches groups whose value is null.
    keyed_df = partial_sums_df.withColumn("_slice", struct("_range", *group_cols))

    # These windows run over one row per slice, so each group has at most one row per partition.
    group_window = Window.partitionBy(
        *[f"_slice.{quoted(name)}" for name in group_cols]
    )
    running_window = group_window.orderBy("_slice._range")
    agg_exprs, window_exprs = [], []
    for name, step in steps.items():
        agg_exprs.append(expr(f"sum({step}) AS {name}_sum"))
        agg_exprs.append(expr(f"max({name}_in_range) AS {name}_end"))
        offset = F.sum(f"{name}_sum").over(running_window) - col(f"{name}_end")
        window_exprs.append(offset.alias(f"{name}_shift"))
        window_exprs.append(
            F.sum(f"{name}_sum").over(group_window).alias(f"{name}_total")
        )
    offsets_df = (
        keyed_df.groupBy("_slice").agg(*agg_exprs).select("_slice", *window_exprs)
    )
    return join_summary(keyed_df, offsets_df, ["_slice"]).withColumns(
        {f"{name}_through": expr(f"{name}_in_range + {name}_shift") for name in steps}
    )
