"""ROC curves, AUC and other metrics derived from ranked scores.

The input is a *scored* table with ``label``, ``prediction`` and ``score``. Rows are aggregated by
score and then ranked across tasks, so results are exact at any scale and neither heavily tied
scores nor one dominant model cause partition skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lead,
    lit,
    row_number,
    struct,
)

from counterweight.operators.ordering import running_totals
from counterweight.operators.sampling import TEST, TRAIN
from counterweight.operators.score_runs import rank_with_sorted_runs
from counterweight.workspace import join_summary, materialize

# Number of points per window partition when comparing adjacent points of a curve.
POINTS_PER_SEGMENT = 100_000

# False and true positive rates: the fraction of each class scoring at or above the threshold.
_FPR = "try_divide(negatives_through, negatives_total)"
_TPR = "try_divide(positives_through, positives_total)"

# For each negative row, AUC counts the higher-scoring positives plus half of the tied positives.
_PAIRS = "double(sum(positives)) * sum(negatives)"
_AUC = f"try_divide(sum(negatives * (positives_through - positives / 2)), {_PAIRS})"


def rank_scores(
    scored: DataFrame,
    group_cols: Sequence[str],
    copies: str | None = None,
    *,
    few_groups: bool = False,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute class counts and running totals per group and distinct score, highest score first.

    ``copies`` names a frequency weight column, and ``extra_aggs`` adds aggregates. Without extra
    aggregates, ``few_groups`` selects an equivalent implementation that is faster for large groups.
    """
    weight_sql = f"bigint({copies})" if copies else "1L"
    count_exprs = {
        "positives": F.expr(f"if(label = 1, {weight_sql}, 0)"),
        "negatives": F.expr(f"if(label = 0, {weight_sql}, 0)"),
        "found": F.expr(f"if(label = 1 AND prediction = 1, {weight_sql}, 0)"),
        "cleared": F.expr(f"if(label = 0 AND prediction = 0, {weight_sql}, 0)"),
    }
    if few_groups and not extra_aggs:
        count_cols = [
            coalesce(expr, lit(0)).alias(name) for name, expr in count_exprs.items()
        ]
        row_counts = scored.select(
            *group_cols, col("score").cast("double"), *count_cols
        )
        return rank_with_sorted_runs(row_counts, group_cols, ["positives", "negatives"])
    counts = scored.groupBy(*group_cols, "score").agg(
        *[F.sum(expr).alias(name) for name, expr in count_exprs.items()],
        lit(1).alias("points"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
    return running_totals(
        counts, group_cols, [desc("score")], ["positives", "negatives", "points"]
    )


def classification_metrics(
    ranked: DataFrame, group_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute the confusion matrix, derived rates and exact AUC for each group of ranked scores.

    A metric is null if its denominator is 0. ``extra_aggs`` adds aggregates.
    """
    counts = ranked.groupBy(*group_cols).agg(
        F.expr("sum(cleared) AS tn"),
        F.expr("sum(negatives - cleared) AS fp"),
        F.expr("sum(positives - found) AS fn"),
        F.expr("sum(found) AS tp"),
        F.expr(f"{_AUC} AS auc"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
    return counts.selectExpr(
        "*",
        "tn + fp + fn + tp AS n_rows",
        "fn + tp AS n_positive",
        "try_divide(tn + tp, tn + fp + fn + tp) AS accuracy",
        "try_divide(tp, fn + tp) AS sensitivity",
        "try_divide(tp, fp + tp) AS ppv",
    )


def roc_curves(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return all ROC points ``(point_no, threshold, fpr, tpr)`` for each group with both classes.

    Point 0 is the origin and has a null threshold.
    """
    points = _filter_two_class_groups(ranked).selectExpr(
        *group_cols,
        "points_through AS point_no",
        "score AS threshold",
        f"{_FPR} AS fpr",
        f"{_TPR} AS tpr",
    )
    return _with_origin(points, group_cols)


def roc_corner_curves(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return :func:`roc_curves` without the redundant collinear points between two equal steps."""
    # Copy each segment's first point into the previous segment so lead() works at the boundary.
    segment, prev_segment = (
        f"(points_through - {offset}) div {POINTS_PER_SEGMENT}" for offset in (0, 1)
    )
    segments_sql = f"posexplode(array_distinct(array({segment}, {prev_segment}))) AS (_visiting, _stretch)"
    window = Window.partitionBy(*group_cols, "_stretch").orderBy("points_through")
    step = struct("positives", "negatives")
    is_corner = ~step.eqNullSafe(lead(step).over(window)) | (col("points_through") == 1)
    flagged = ranked.selectExpr("*", segments_sql).withColumn("_turns", is_corner)
    return roc_curves(flagged.filter("_turns AND _visiting = 0"), group_cols)


def with_auc(
    curves: DataFrame, ranked: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's exact AUC to every point of its curve."""
    return join_summary(
        curves,
        classification_metrics(ranked, group_cols).select(*group_cols, "auc"),
        group_cols,
    )


def downsample_roc_curves(
    ranked: DataFrame, group_cols: Sequence[str], steps: int = 120
) -> DataFrame:
    """Downsample each ROC curve to at most ``2 * steps + 2`` exact points.

    Points are bucketed by ``fpr + tpr``, which increases from 0 to 2 along a curve. The last point
    in each bucket is retained, so every dropped point is within ``1 / steps`` of a retained one.
    """
    bucket = F.expr(f"floor(({_FPR} + {_TPR}) * {steps})").alias("step")
    downsampled = (
        _filter_two_class_groups(ranked)
        .groupBy(*group_cols, bucket)
        .agg(
            F.expr("min(score) AS threshold"),
            F.expr(f"max({_FPR}) AS fpr"),
            F.expr(f"max({_TPR}) AS tpr"),
        )
    )
    point_no = row_number().over(Window.partitionBy(*group_cols).orderBy("step"))
    return _with_origin(downsampled.withColumn("point_no", point_no), group_cols)


def approximate_auc(
    scored: DataFrame,
    group_cols: Sequence[str],
    max_error: float = 0.002,
    n_bins: int = 4096,
) -> DataFrame:
    """Compute class counts and AUC within ``max_error``, usually in one scan and a small shuffle.

    Scores in the same bin are treated as tied, and the pairs this may misrank bound the error.
    Groups whose scores are too concentrated to meet ``max_error`` fall back to exact ranking.
    """
    bins = scored.groupBy(*group_cols, floor(col("score") * n_bins).alias("bin")).agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
        F.expr("min(score) < max(score) AS is_mixed"),
    )
    window = Window.partitionBy(*group_cols).orderBy(desc("bin"))
    error_bound_sql = "sum(if(is_mixed, double(positives) * negatives, 0)) / 2"
    estimates = materialize(
        bins.withColumn("positives_through", F.sum("positives").over(window))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(negatives) AS n_negative"),
            F.expr(f"{_AUC} AS auc"),
            (F.expr(error_bound_sql) > F.expr(_PAIRS) * max_error).alias("is_doubtful"),
        )
    )
    within_tolerance = estimates.filter("NOT is_doubtful").drop("is_doubtful")
    fallback_groups = estimates.filter("is_doubtful").select(
        struct(*group_cols).alias("_group")
    )
    if fallback_groups.isEmpty():
        return within_tolerance
    fallback_rows = scored.withColumn("_group", struct(*group_cols)).join(
        fallback_groups, "_group", "left_semi"
    )
    exact = classification_metrics(rank_scores(fallback_rows, group_cols), group_cols)
    return within_tolerance.union(
        exact.selectExpr(*group_cols, "n_positive", "tn + fp", "auc")
    )


def youden_thresholds(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the training threshold that maximizes ``tpr - fpr``, with its rates in both splits.

    ``scored`` must have a ``data_split`` column. The highest score breaks ties.
    """
    count_exprs = {
        f"{split}_{rate}": f"count_if(data_split = '{split}' AND label = {label})"
        for split in (TRAIN, TEST)
        for rate, label in (("tpr", 1), ("fpr", 0))
    }
    counts = scored.groupBy(*group_cols, "score").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()]
    )
    ranked = running_totals(counts, group_cols, [desc("score")], list(count_exprs))
    # Compare integer numerators over a common denominator so that rounding cannot affect ties.
    youden_sql = (
        "CAST(train_tpr_through AS decimal(18, 0)) * CAST(train_fpr_total AS decimal(18, 0))"
        " - CAST(train_fpr_through AS decimal(18, 0)) * CAST(train_tpr_total AS decimal(18, 0))"
    )
    rates = ", ".join(
        f"try_divide({name}_through, {name}_total) AS {name}" for name in count_exprs
    )
    best = F.expr(
        f"max_by(struct(score AS threshold, {rates}), struct({youden_sql}, score)) AS best"
    )
    eligible = (
        "train_tpr + train_fpr > 0 AND train_tpr_total > 0 AND train_fpr_total > 0"
    )
    return (
        ranked.filter(eligible)
        .groupBy(*group_cols)
        .agg(best)
        .select(*group_cols, "best.*")
    )


def decile_lift(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute positive counts, lift and cumulative gain per decile. Tied scores share a decile."""
    n_higher = "positives_through + negatives_through - positives - negatives"
    decile = F.expr(
        f"int(10 * ({n_higher}) div (positives_total + negatives_total)) + 1"
    )
    base_rate = "max(positives_total / (positives_total + negatives_total))"
    return ranked.groupBy(*group_cols, decile.alias("decile")).agg(
        F.expr("sum(positives + negatives) AS n_cases"),
        F.expr("sum(positives) AS n_positive"),
        F.expr("min(score) AS min_score"),
        F.expr(
            f"try_divide(sum(positives) / sum(positives + negatives), {base_rate}) AS lift"
        ),
        F.expr(f"max({_TPR}) AS captured_share"),
    )


def _filter_two_class_groups(ranked: DataFrame) -> DataFrame:
    return ranked.filter("positives_total > 0 AND negatives_total > 0")


def _with_origin(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Prepend the origin (point 0) to each curve without a second scan of the points."""
    point = "struct(point_no, threshold, fpr, tpr)"
    origin = "struct(point_no - 1 AS point_no, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    return points.selectExpr(
        *group_cols,
        f"inline(if(point_no = 1, array({origin}, {point}), array({point})))",
    )
