"""Exact and approximate quantiles of numeric columns, overall or per group.

Spark's exact ``percentile`` keeps all distinct values of a group in one buffer. This module first
aggregates to value counts, which also removes ties and skew from frequent values, then ranks the
counts across tasks. A quantile is then an ordinary aggregate over the ranked counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from counterweight.functions.columns import (
    array_of,
    double_sql,
    number_sql,
    quoted,
    text_at,
)
from counterweight.operators.ordering import running_totals

# Up to this many distinct values, quantiles are computed from value counts collected in one job.
MAX_COLLECTED_VALUES = 100_000

# High-cardinality columns keep only values within this fraction of rows of a quantile distinct.
BRACKET_HALF_WIDTH = 0.0005

# Sketches are merged repeatedly, so they use a higher accuracy than the error bound requires.
SKETCH_MARGIN = 5

Quantiles = dict[str, list[float]]


class ColumnSketch(NamedTuple):
    """Column summary statistics. ``brackets`` holds ``(lower, estimate, upper)`` per quantile."""

    n_values: int
    n_distinct: int
    brackets: np.ndarray

    @property
    def is_discrete(self) -> bool:
        """Whether the cardinality is low enough to count every value for many columns at once."""
        return self.n_distinct <= MAX_COLLECTED_VALUES // 10

    @property
    def n_to_count(self) -> float:
        """The estimated number of distinct values that must be counted to get exact quantiles."""
        n_in_brackets = len(self.brackets) * (
            3 * BRACKET_HALF_WIDTH * self.n_values + 2
        )
        return (
            self.n_distinct if self.is_discrete else min(self.n_distinct, n_in_brackets)
        )


def unpivot_numeric_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns to ``(*group_cols, feature, value)`` rows, dropping nulls and NaNs."""
    return _unpivot_values(df, columns, group_cols).select(
        *group_cols, _feature_name(columns), "value"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return value counts as ``(*group_cols, feature, value, n)``, excluding nulls and NaNs."""
    counts_df = (
        _unpivot_values(df, columns, group_cols)
        .groupBy(*group_cols, "place", "value")
        .count()
    )
    return counts_df.select(
        *group_cols, _feature_name(columns), "value", col("count").alias("n")
    )


def ranked_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`value_counts` with the cumulative count ``n_through`` and total ``n_total``."""
    return running_totals(
        value_counts(df, columns, group_cols),
        [*group_cols, "feature"],
        ["value"],
        ["n"],
    )


def observed_quantile(share: float) -> Column:
    """Aggregate ranked values to the ``ceil(share * n)``-th smallest of the n values."""
    return _value_at_rank(ceil(col("n_total") * share))


def interpolated_quantile(share: float) -> Column:
    """Aggregate ranked values by linear interpolation at 0-based position ``share * (n - 1)``."""
    position = (col("n_total") - 1) * share
    lower = _value_at_rank(floor(position) + 1)
    upper = _value_at_rank(ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - floor(position))


def sketched_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float], rank_error: float
) -> DataFrame:
    """Return ``(feature, n_values, quantiles)`` per column in one scan with bounded-size sketches.

    Each quantile is an observed value with a relative rank error of at most ``rank_error``.
    """
    shares_sql = ", ".join(map(double_sql, shares))
    accuracy = math.ceil(SKETCH_MARGIN / rank_error)
    summaries = [
        struct(
            lit(name).alias("feature"),
            expr(f"count({value}) AS n_values"),
            expr(
                f"percentile_approx({value}, array({shares_sql}), {accuracy}) AS quantiles"
            ),
        )
        for name, value in zip(columns, map(number_sql, columns), strict=True)
    ]
    return df.agg(array(*summaries).alias("columns")).select(inline("columns"))


def sketch_columns(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, ColumnSketch]:
    """Compute approximate quantiles and distinct counts for all columns in one scan."""
    bracket_shares_sql = ", ".join(
        map(
            double_sql,
            np.add.outer(shares, [-BRACKET_HALF_WIDTH, 0, BRACKET_HALF_WIDTH])
            .clip(0, 1)
            .flat,
        )
    )
    agg_exprs = [
        f"struct(count({x}), approx_count_distinct({x}, 0.1D), "
        f"percentile_approx({x}, array({bracket_shares_sql}), {math.ceil(SKETCH_MARGIN / BRACKET_HALF_WIDTH)}))"
        for x in map(number_sql, columns)
    ]
    stats_row = df.selectExpr(*agg_exprs).collect()[0]
    return {
        name: ColumnSketch(n_values, n_distinct, np.reshape(edges or [], (-1, 3)))
        for name, (n_values, n_distinct, edges) in zip(columns, stats_row, strict=True)
    }


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> Quantiles:
    """Compute :func:`observed_quantile` per column with values. ``shares`` must be ascending."""
    return exact_quantiles_from_sketches(
        df, sketch_columns(df, columns, shares), shares
    )


def exact_quantiles_from_sketches(
    df: DataFrame, sketches: Mapping[str, ColumnSketch], shares: Sequence[float]
) -> Quantiles:
    """Compute the exact quantiles of sketched columns with one additional scan.

    Continuous columns are clamped to their brackets, so their sketches must cover the same rows.
    The resulting value counts are collected if expected to be few, otherwise ranked on executors.
    """
    df = _clamp_to_brackets(df, sketches)
    columns = list(sketches)
    quantiles = None
    if (
        sum(sketch.n_to_count for sketch in sketches.values())
        <= 0.7 * MAX_COLLECTED_VALUES
    ):
        quantiles = _from_collected_counts(df, columns, shares)
    if quantiles is None:
        agg_expr = array(*map(observed_quantile, shares))
        quantiles = dict(
            ranked_values(df, columns).groupBy("feature").agg(agg_expr).collect()
        )
    return quantiles


def _from_collected_counts(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> Quantiles | None:
    counts = value_counts(df, columns).limit(MAX_COLLECTED_VALUES + 1).toArrow()
    if counts.num_rows > MAX_COLLECTED_VALUES:
        return None
    quantiles = {}
    for name, sorted_counts in counts.sort_by("value").to_pandas().groupby("feature"):
        cumulative_counts = sorted_counts["n"].cumsum().to_numpy()
        indexes = cumulative_counts.searchsorted(
            np.ceil(np.multiply(shares, cumulative_counts[-1]))
        )
        quantiles[name] = sorted_counts["value"].iloc[indexes].tolist()
    return quantiles


def _clamp_to_brackets(
    df: DataFrame, sketches: Mapping[str, ColumnSketch]
) -> DataFrame:
    """Select the sketched columns, clamping each continuous value into a quantile bracket.

    Values inside a bracket are unchanged and order is preserved, so the quantiles stay the same.
    """
    select_exprs = []
    for name, sketch in sketches.items():
        value = clamped = number_sql(name)
        for i, (low, _, high) in enumerate(
            [] if sketch.is_discrete else sketch.brackets
        ):
            low, high = double_sql(low), double_sql(high)
            below_expr = clamped if i else low
            clamped = f"if({value} < {low}, {below_expr}, if({value} > {high}, {high}, {value}))"
        select_exprs.append(f"{clamped} AS {quoted(name)}")
    return df.selectExpr(*select_exprs)


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("n_through") >= rank, col("value")))


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    exploded_values = posexplode(array_of(map(quoted, columns), "double")).alias(
        "place", "value"
    )
    return df.select(*group_cols, exploded_values).where(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def _feature_name(columns: Sequence[str]) -> Column:
    return text_at(columns, col("place")).alias("feature")
