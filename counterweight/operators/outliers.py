"""Outlier removal with Tukey's fences, which lie 1.5 interquartile ranges beyond the quartiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, struct, when

from counterweight.functions.columns import (
    array_of,
    nested_literal,
    double_sql,
    matching_names,
    quoted,
)
from counterweight.operators.quantiles import (
    Quantiles,
    exact_quantiles,
    observed_quantile,
    ranked_values,
    exact_quantiles_from_sketches,
    sketch_columns,
    sketched_quantiles,
)
from counterweight.workspace import join_summary

IQR_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.75)

Number = TypeVar("Number", float, Column)


def tukey_fences(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return the lower and upper fences for the given quartiles."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` to a DataFrame with columns ``q1`` and ``q3``."""
    lower, upper = tukey_fences(col("q1"), col("q3"))
    return quartiles_df.withColumns({"lower_fence": lower, "upper_fence": upper})


@dataclass(frozen=True)
class Fence:
    """The quartiles of one feature. If they are equal, every other value is an outlier."""

    feature: str
    q1: float
    q3: float

    def inside_sql(self) -> str:
        """Return a SQL predicate for feature values within the fences, inclusive."""
        lower, upper = tukey_fences(self.q1, self.q3)
        return f"({quoted(self.feature)} BETWEEN {double_sql(lower)} AND {double_sql(upper)})"

    def outside_sql(self) -> str:
        """Return a SQL predicate for values outside the fences. Null and NaN never match."""
        return f"({self.inside_sql()} IS FALSE AND NOT isnan({quoted(self.feature)}))"


def is_within_fences(fences: Sequence[Fence]) -> Column:
    """Return a column that is true for rows within all of the fences."""
    return expr(_within_fences_sql(fences))


def is_outlier(fences: Sequence[Fence]) -> Column:
    """Return a column that is true if any value is outside its fences, and false otherwise."""
    return expr(" OR ".join(fence.outside_sql() for fence in fences) or "false")


def outlier_features(fences: Sequence[Fence]) -> Column:
    """Return the names of the features whose values are outside their fences."""
    return matching_names({fence.feature: fence.outside_sql() for fence in fences})


def joint_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> list[Fence]:
    """Compute fences over all rows for each column that has values.

    Quartiles are observed values, either exact or within ``rank_error`` of the exact rank.
    """
    quartiles = _quartiles(df, columns, rank_error) if columns else {}
    return [Fence(name, *quartiles[name]) for name in columns if name in quartiles]


def sequential_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> list[Fence]:
    """Compute fences column by column, each over the rows within all preceding fences.

    One scan sketches all columns. Removing outliers rarely changes the quartiles of discrete
    answers, so a second scan speculatively computes exact quartiles for all leading discrete
    columns, filtering on fences estimated from the sketches. Any other column needs one more scan
    if it is discrete or ``rank_error`` is nonzero, and at most two otherwise. ``df`` should be
    materialized. Empty input produces no fences.
    """
    sketches = sketch_columns(df, columns, QUARTILES) if columns else {}
    leading_discrete = list(takewhile(lambda name: sketches[name].is_discrete, columns))
    estimated_fences = [
        Fence(name, *sketches[name].brackets[:, 1].tolist())
        for name in leading_discrete
        if sketches[name].n_values
    ]
    masked_cols = [
        when(is_within_fences(estimated_fences[:i]), df[name]).alias(name)
        for i, name in enumerate(leading_discrete)
    ]
    leading_sketches = {name: sketches[name] for name in leading_discrete}
    speculative_quartiles = (
        exact_quantiles_from_sketches(
            df.select(*masked_cols), leading_sketches, QUARTILES
        )
        if leading_discrete
        else {}
    )

    fences: list[Fence] = []
    for i, name in enumerate(columns):
        inliers_df = df.filter(is_within_fences(fences))
        if name in leading_discrete and fences == estimated_fences[:i]:
            quartiles = speculative_quartiles
        elif sketches[name].is_discrete or not (fences or rank_error):
            quartiles = exact_quantiles_from_sketches(
                inliers_df, {name: sketches[name]}, QUARTILES
            )
        else:
            quartiles = _quartiles(inliers_df, [name], rank_error)
        fences += [Fence(name, *quartiles[name])] if name in quartiles else []
    return fences


def fence_trace(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per sequential fence, with the row counts before and after applying it."""
    count_exprs = (
        f"count_if({_within_fences_sql(fences[:i])})" for i in range(len(fences) + 1)
    )
    fence_array = nested_literal(
        [vars(fence) for fence in fences],
        "array<struct<feature: string, q1: double, q3: double>>",
    )
    counts_df = df.agg(array_of(count_exprs, "bigint").alias("survivors"))
    exploded_df = counts_df.select(
        "survivors", posexplode(fence_array).alias("place", "fence")
    )
    return with_fences(exploded_df.select("survivors", "place", "fence.*")).selectExpr(
        "place + 1 AS pass_no",
        "feature",
        "survivors[place] AS n_before",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "survivors[place + 1] AS n_after",
    )


def sketched_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Return ``(feature, n_values, q1, q3)`` per column, approximated to within ``rank_error``."""
    quantiles_df = sketched_quantiles(df, columns, QUARTILES, rank_error)
    return quantiles_df.selectExpr(
        "feature", "n_values", "quantiles[0] AS q1", "quantiles[1] AS q3"
    )


def group_fences(df: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Compute exact quartiles, fences and outlier counts per group and feature."""
    ranked_df = ranked_values(df, columns, [group_col]).withColumn(
        "series", struct(group_col, "feature")
    )
    q1, q3 = map(observed_quantile, QUARTILES)
    fences_df = with_fences(
        ranked_df.groupBy("series").agg(q1.alias("q1"), q3.alias("q3"))
    )
    is_outside = ~col("value").between(col("lower_fence"), col("upper_fence"))
    stat_cols = ["q1", "q3", "lower_fence", "upper_fence"]
    return (
        join_summary(ranked_df, fences_df, ["series"])
        .groupBy(group_col, "feature", col("n_total").alias("n_values"), *stat_cols)
        .agg(F.sum(when(is_outside, col("n")).otherwise(0)).alias("n_outside"))
    )


def _quartiles(df: DataFrame, columns: Sequence[str], rank_error: float) -> Quantiles:
    if not rank_error:
        return exact_quantiles(df, columns, QUARTILES)
    quartiles_df = sketched_quartiles(df, columns, rank_error).filter("n_values > 0")
    return {row.feature: [row.q1, row.q3] for row in quartiles_df.collect()}


def _within_fences_sql(fences: Sequence[Fence]) -> str:
    return " AND ".join(fence.inside_sql() for fence in fences) or "true"
