"""Count-based model evaluation: confusion matrices, threshold sweeps and calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows whose label and prediction are each 0 or 1."""
    return predictions.filter("label IN (0, 1) AND prediction IN (0, 1)")


def extract_scores(predictions: DataFrame) -> DataFrame:
    """Return valid predictions with ``probability`` replaced by the positive class ``score``.

    ``probability`` holds both class probabilities, as an array or an MLlib vector. Rows where the
    class 1 probability is null, NaN or outside [0, 1] are dropped.
    """
    probabilities = col("probability")
    if isinstance(predictions.schema["probability"].dataType, VectorUDT):
        probabilities = when(probabilities.isNotNull(), vector_to_array(probabilities))
    scored = (
        filter_valid_predictions(predictions)
        .withColumn("score", get(probabilities, 1))
        .drop("probability")
    )
    return scored.filter("score BETWEEN 0 AND 1")


def deduplicate_predictions(scored: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``id_cols``, label, prediction and score, counting rows in ``n_logged``."""
    grouped = scored.groupBy(*id_cols, "label", "prediction", "score")
    return grouped.agg(count("*").alias("n_logged"))


def confusion_counts() -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates over ``label`` and ``prediction``."""
    return [
        expr(f"count_if(label = {label} AND prediction = {predicted}) AS {cell}")
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_cells(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot each confusion matrix into four rows, with each cell's share of its true class."""
    label_totals = {0: "tn + fp", 1: "fn + tp"}
    cells = ", ".join(
        f"{label}, {predicted}, {cell}, try_divide({cell}, {label_totals[label]})"
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    )
    return counts.selectExpr(
        *group_cols, f"stack(4, {cells}) AS (label, prediction, n_rows, label_share)"
    )


def sweep_thresholds(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates at thresholds 0%, 1%, ... 100%.

    A row is predicted positive if its score is strictly above the threshold. Each row is counted
    once, at the lowest threshold that predicts it negative, and a running sum over the 101
    thresholds gives the confusion counts.
    """
    nearest_pct = "int(rint(score * 100))"
    threshold_bucket = expr(f"{nearest_pct} + int(score > {nearest_pct} / 100)").alias(
        "threshold_pct"
    )
    counts = scored.groupBy(*group_cols, threshold_bucket).agg(
        expr(
            "struct(count_if(label = 1) AS positives, count_if(label = 0) AS negatives) AS n"
        )
    )
    thresholds = (
        counts.groupBy(*group_cols)
        .agg(expr("map_from_entries(collect_list(struct(threshold_pct, n))) AS counts"))
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .selectExpr(
            *group_cols,
            "threshold_pct",
            "coalesce(counts[threshold_pct].positives, 0) AS positives",
            "coalesce(counts[threshold_pct].negatives, 0) AS negatives",
        )
    )
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy("threshold_pct")
    fn = F.sum("positives").over(running_window)
    tn = F.sum("negatives").over(running_window)
    return thresholds.select(
        *group_cols,
        "threshold_pct",
        (F.sum("positives").over(group_window) - fn).alias("tp"),
        (F.sum("negatives").over(group_window) - tn).alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
    ).selectExpr(
        "*",
        "try_divide(tp, tp + fn) AS sensitivity",
        "try_divide(tn, tn + fp) AS specificity",
        "try_divide(tp, tp + fp) AS ppv",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
    )


def calibration(
    scored: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate for each non-empty score bin."""
    bin_no = expr(f"int(least(floor(score * {n_bins}), {n_bins - 1}))").alias("bin_no")
    return scored.groupBy(*group_cols, bin_no).agg(
        expr("count(*) AS n_cases"),
        expr("count_if(label = 1) AS n_positive"),
        expr("avg(score) AS mean_score"),
        expr("count_if(label = 1) / count(*) AS observed_rate"),
        expr("avg((score - label) * (score - label)) AS squared_error"),
    )


def pairwise_disagreement(
    predictions: DataFrame, model_col: str, case_col: str
) -> DataFrame:
    """For each model pair, count the shared cases that both, one or neither predict correctly.

    A model is correct on a case if all its rows for that case are. Cases are first aggregated by
    their pattern of per-model outcomes, so pairs are generated per pattern rather than per case.
    """
    outcomes = (
        filter_valid_predictions(predictions)
        .groupBy(case_col, model_col)
        .agg(expr("bool_and(label = prediction) AS ok"))
    )
    pattern = sort_array(collect_list(struct(col(model_col).alias("model"), "ok")))
    patterns = (
        outcomes.groupBy(case_col)
        .agg(pattern.alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    pairs = patterns.selectExpr("*", "posexplode(verdicts) AS (place, a)").selectExpr(
        "count", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b"
    )
    return pairs.groupBy(expr("a.model AS model_a"), expr("b.model AS model_b")).agg(
        expr("sum(count) AS n_cases"),
        expr("sum(if(a.ok AND b.ok, count, 0)) AS n_both_right"),
        expr("sum(if(a.ok AND NOT b.ok, count, 0)) AS n_only_a_right"),
        expr("sum(if(b.ok AND NOT a.ok, count, 0)) AS n_only_b_right"),
        expr("sum(if(a.ok OR b.ok, 0, count)) AS n_both_wrong"),
    )


def measure_leakage(
    train: DataFrame, test: DataFrame, model_col: str, case_col: str
) -> DataFrame:
    """Count the test rows and cases whose case is also in the training set, per model and label."""
    train_cases = (
        train.select(model_col, case_col).distinct().withColumn("is_leaked", lit(True))
    )
    test_cases = (
        test.groupBy(model_col, case_col, "label")
        .count()
        .join(train_cases, [model_col, case_col], "left")
    )
    counts = test_cases.groupBy(model_col, "label").agg(
        expr("sum(count) AS n_test_rows"),
        expr("sum(if(is_leaked, count, 0)) AS n_leaked_rows"),
        expr("count(*) AS n_test_cases"),
        expr("count(is_leaked) AS n_leaked_cases"),
    )
    return counts.selectExpr("*", "n_leaked_rows / n_test_rows AS leaked_share")
