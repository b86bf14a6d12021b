"""Class and answer frequencies for profiling categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, posexplode

from counterweight.functions.columns import array_of, is_complete, quoted, text_at
from counterweight.layout import Layout


def answer_counts(df: DataFrame, columns: Sequence[str], **counts: Column) -> DataFrame:
    """Return ``(feature, answer, *counts)`` per non-null answer in ``columns``, using one scan."""
    exploded = posexplode(array_of(map(quoted, columns), "string")).alias(
        "_place", "_answer"
    )
    return (
        df.select("*", exploded)
        .filter("_answer IS NOT NULL")
        .groupBy("_place", "_answer")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .select(
            text_at(columns, col("_place")).alias("feature"),
            col("_answer").alias("answer"),
            *counts,
        )
    )


def target_distribution(df: DataFrame, layout: Layout) -> DataFrame:
    """Return the row count, row share and number of complete rows per target value.

    Unexpected and null target values are included.
    """
    n_total = df.agg(F.count("*")).scalar()
    counts = df.groupBy(layout.target).agg(
        F.count("*").alias("n_rows"), count_if(is_complete(df)).alias("n_complete")
    )
    return counts.select(
        layout.target,
        layout.label().cast("int").alias("label"),
        "n_rows",
        (col("n_rows") / n_total).alias("row_share"),
        "n_complete",
    )


def prevalence(df: DataFrame, layout: Layout) -> DataFrame:
    """Compute each answer's positive rate and relative risk against the feature's other answers."""
    counts = answer_counts(
        df.filter(layout.has_class()),
        layout.categorical,
        n_rows=F.count("*"),
        n_yes=count_if(layout.is_positive()),
    )
    reference_rate = "try_divide(n_yes_total - n_yes, n_rows_total - n_rows)"
    return _with_feature_totals(counts, "n_rows", "n_yes").selectExpr(
        *counts.columns,
        "n_yes / n_rows AS yes_share",
        f"try_divide(n_yes / n_rows, {reference_rate}) AS relative_risk",
    )


def answer_drift(
    main_df: DataFrame, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare answer counts and shares in two survey waves, flagging answers new in ``feed_df``."""
    row_count, zero = F.count("*"), lit(0)
    counts = (
        answer_counts(main_df, columns, n_main=row_count, n_feed=zero)
        .union(answer_counts(feed_df, columns, n_main=zero, n_feed=row_count))
        .groupBy("feature", "answer")
        .agg(F.sum("n_main").alias("n_main"), F.sum("n_feed").alias("n_feed"))
    )
    return _with_feature_totals(counts, "n_main", "n_feed").selectExpr(
        *counts.columns,
        "try_divide(n_main, n_main_total) AS share_main",
        "try_divide(n_feed, n_feed_total) AS share_feed",
        "n_main = 0 AS is_new",
    )


def _with_feature_totals(counts: DataFrame, *count_cols: str) -> DataFrame:
    """Add ``<col>_total`` per feature. Totals are one row per feature, so safe to broadcast."""
    totals = counts.groupBy("feature").agg(
        *[F.sum(name).alias(f"{name}_total") for name in count_cols]
    )
    return counts.join(broadcast(totals), "feature")
