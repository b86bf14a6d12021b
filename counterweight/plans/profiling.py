"""Profiling jobs that compute the statistics for the study's exploratory charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.columns import numeric_columns
from counterweight.operators import distributions, frequencies
from counterweight.operators.cleaning import (
    prepare_distinct_rows,
    drop_incomplete,
    recode,
)
from counterweight.operators.density import density_curves
from counterweight.operators.quantiles import ranked_values
from counterweight.operators.revisions import MESSAGE_ID, deduplicate_messages
from counterweight.plans.questionnaire import (
    CATEGORICAL,
    KEY,
    LAYOUT,
    NUMERIC,
    TARGET,
    Tables,
)
from counterweight.workspace import materialize


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns over complete responses."""
    complete_df = drop_incomplete(Tables(spark, data_dir).responses)
    return distributions.correlations(
        complete_df, numeric_columns(complete_df.schema, exclude=[KEY])
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an automatically binned histogram for each numeric feature, including outliers."""
    return distributions.histograms(
        ranked_values(_deduplicated_numeric_features(spark, data_dir), NUMERIC)
    )


def numeric_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of each numeric feature, including outliers."""
    return density_curves(
        materialize(_deduplicated_numeric_features(spark, data_dir)), NUMERIC
    )


def numeric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each numeric feature."""
    return distributions.box_stats(
        ranked_values(_deduplicated_numeric_features(spark, data_dir), NUMERIC)
    )


def box_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond the box plot whiskers for each numeric feature."""
    return distributions.box_points(
        ranked_values(_deduplicated_numeric_features(spark, data_dir), NUMERIC)
    )


def numeric_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column by target class."""
    responses = Tables(spark, data_dir).responses.filter(LAYOUT.has_class())
    columns = numeric_columns(responses.schema, exclude=[KEY])
    summaries = distributions.summaries(responses, columns, [TARGET])
    return summaries.withColumnRenamed("feature", "column_name")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw responses per target value, including invalid and missing values."""
    return frequencies.target_distribution(Tables(spark, data_dir).responses, LAYOUT)


def prevalence_by_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome prevalence for each value of each categorical column."""
    tables = Tables(spark, data_dir)
    return frequencies.prevalence(recode(tables.responses, tables.rules), LAYOUT)


def wave_answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical drift between survey waves to check whether fitted indexes are stale."""
    tables = Tables(spark, data_dir)
    later_wave = deduplicate_messages(tables.feed.select(MESSAGE_ID, *CATEGORICAL))
    return frequencies.answer_drift(
        recode(tables.responses, tables.rules),
        recode(later_wave, tables.rules),
        CATEGORICAL,
    )


def _deduplicated_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features after deduplication and before outlier removal."""
    tables = Tables(spark, data_dir)
    return prepare_distinct_rows(tables.responses, LAYOUT, tables.rules).select(
        *NUMERIC
    )
