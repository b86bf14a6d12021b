"""Jobs for evaluating models from their logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, when

from counterweight.operators import evaluation, roc
from counterweight.operators.bootstrap import auc_intervals
from counterweight.operators.density import kernel_density
from counterweight.operators.sampling import TEST, TRAIN
from counterweight.plans.questionnaire import STATE, Tables

MODEL = "model_name"
CASE = "case_id"
SPLIT = "data_split"
SUBGROUPS = [STATE, "sex", "age_category"]

# Binning scores at this resolution keeps the density error within 0.3%, even in the kernel's tail.
DENSITY_CELLS_PER_BANDWIDTH = 256


def usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged rows that have a label, prediction and positive-class probability."""
    scored = evaluation.extract_scores(Tables(spark, data_dir).score_log)
    return scored.select(MODEL, CASE, SPLIT, "label", "prediction", "score")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test accuracy and exact AUC per model, ranked by test AUC."""
    scored = evaluation.extract_scores(_read_score_log(spark, data_dir, TRAIN, TEST))
    per_split = roc.classification_metrics(
        roc.rank_scores(scored, [MODEL, SPLIT]), [MODEL, SPLIT]
    )
    agg_exprs = [first(name).alias(name) for name in ("n_rows", "accuracy", "auc")]
    per_model = per_split.groupBy(MODEL).pivot(SPLIT, [TRAIN, TEST]).agg(*agg_exprs)
    # An unpartitioned window is safe here because there is only one row per model.
    rank = F.rank().over(Window.orderBy(F.round("test_auc", 9).desc()))
    return per_model.select(
        MODEL,
        expr("coalesce(train_n_rows, 0) AS n_train"),
        expr("coalesce(test_n_rows, 0) AS n_test"),
        "train_accuracy",
        "test_accuracy",
        "train_auc",
        "test_auc",
        when(col("test_auc").isNotNull(), rank).alias("test_rank"),
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test confusion matrix, including zero-count cells."""
    predictions = evaluation.filter_valid_predictions(
        _read_score_log(spark, data_dir, TEST)
    )
    counts = predictions.groupBy(MODEL).agg(*evaluation.confusion_counts())
    return evaluation.confusion_cells(counts, [MODEL])


def roc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full test ROC curve with its AUC."""
    ranked = roc.rank_scores(_test_scores(spark, data_dir), [MODEL])
    return roc.with_auc(roc.roc_curves(ranked, [MODEL]), ranked, [MODEL])


def roc_corner_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact test ROC curve with redundant intermediate points dropped."""
    return roc.roc_corner_curves(
        roc.rank_scores(_test_scores(spark, data_dir), [MODEL]), [MODEL]
    )


def thinned_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's test ROC curve for plotting."""
    return roc.downsample_roc_curves(
        roc.rank_scores(_test_scores(spark, data_dir), [MODEL]), [MODEL]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per model and split to within 0.002, for logs too large to rank routinely."""
    scored = evaluation.extract_scores(Tables(spark, data_dir).score_log)
    return roc.approximate_auc(scored, [MODEL, SPLIT])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test confusion counts and rates at threshold steps of 0.01."""
    return evaluation.sweep_thresholds(_test_scores(spark, data_dir), [MODEL])


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's threshold by Youden's J on training rows and evaluate it on test rows."""
    scored = evaluation.extract_scores(_read_score_log(spark, data_dir, TRAIN, TEST))
    return roc.youden_thresholds(scored, [MODEL])


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics separately by state, sex and age group."""
    group_keys = [MODEL, "group_column", "group_value"]
    subgroup_scores = _test_scores(spark, data_dir).unpivot(
        [MODEL, "label", "prediction", "score"],
        SUBGROUPS,
        "group_column",
        "group_value",
    )
    metrics = roc.classification_metrics(
        roc.rank_scores(subgroup_scores, group_keys), group_keys
    )
    return metrics.select(
        *group_keys, "n_rows", "n_positive", "accuracy", "sensitivity", "auc"
    )


def metrics_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics after deduplicating oversampled cases."""
    n_logged = F.sum("n_logged")
    ranked = roc.rank_scores(
        _deduplicated_test_scores(spark, data_dir), [MODEL], n_logged=n_logged
    )
    return roc.classification_metrics(ranked, [MODEL], n_logged=n_logged).selectExpr(
        MODEL,
        "n_logged AS n_rows",
        "n_rows AS n_cases",
        "n_positive",
        "accuracy",
        "sensitivity",
        "ppv",
        "auc",
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk to show how much balanced training overestimates it."""
    return evaluation.calibration(_deduplicated_test_scores(spark, data_dir), [MODEL])


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift by score decile on the deduplicated test cases."""
    return roc.decile_lift(
        roc.rank_scores(_deduplicated_test_scores(spark, data_dir), [MODEL]), [MODEL]
    )


def auc_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% CI for each model's test AUC to distinguish real differences from noise."""
    ranked = roc.rank_scores(_deduplicated_test_scores(spark, data_dir), [MODEL])
    exact_auc = roc.classification_metrics(ranked, [MODEL]).selectExpr(
        MODEL, "n_rows AS n_cases", "auc"
    )
    return exact_auc.filter("auc IS NOT NULL").join(
        auc_intervals(ranked, [MODEL]), MODEL
    )


def approx_score_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of test scores per model and class to show class overlap."""
    return kernel_density(
        _test_scores(spark, data_dir).selectExpr(
            MODEL, "int(label) AS label", "score AS value"
        ),
        [MODEL, "label"],
        interval=(0.0, 1.0),
        cells_per_bandwidth=DENSITY_CELLS_PER_BANDWIDTH,
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model pair, count shared test cases that both, one or neither predict correctly."""
    return evaluation.pairwise_disagreement(
        _read_score_log(spark, data_dir, TEST), MODEL, CASE
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's train/test leakage caused by oversampling before splitting."""
    score_log = Tables(spark, data_dir).score_log
    train_df, test_df = (
        score_log.filter(col(SPLIT) == split) for split in (TRAIN, TEST)
    )
    return evaluation.measure_leakage(train_df, test_df, MODEL, CASE)


def _read_score_log(spark: SparkSession, data_dir: str, *sides: str) -> DataFrame:
    return Tables(spark, data_dir).score_log.filter(col(SPLIT).isin(*sides))


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.extract_scores(_read_score_log(spark, data_dir, TEST))


def _deduplicated_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.deduplicate_predictions(
        _test_scores(spark, data_dir), [MODEL, CASE]
    )
