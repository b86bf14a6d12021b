"""Jobs for feature encoding and feature analysis."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rank

from counterweight.functions.columns import text_at
from counterweight.operators.balancing import N_COPIES
from counterweight.operators.cleaning import drop_incomplete, recode
from counterweight.operators.encoding import FeatureEncoder, Vocabularies
from counterweight.operators.moments import compute_moments
from counterweight.operators.projection import PrincipalComponents, Projection
from counterweight.operators.revisions import MESSAGE_ID, deduplicate_messages
from counterweight.operators.roc import classification_metrics, rank_scores
from counterweight.operators.tuning import PCA_WIDTHS
from counterweight.plans.balancing import oversampled_responses
from counterweight.plans.questionnaire import CATEGORICAL, KEY, LAYOUT, NUMERIC, Tables
from counterweight.plans.reports import write_explained_variance
from counterweight.sources.outputs import OutputFolder
from counterweight.workspace import small_table

N_COMPONENTS = max(PCA_WIDTHS)


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical column by descending frequency."""
    vocabularies = Vocabularies.fit(Tables(spark, data_dir).labelled, CATEGORICAL)
    return vocabularies.table.withColumn(
        "answer_index", col("answer_index").cast("int")
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete responses as labelled vectors: category indexes, then numeric features."""
    df = Tables(spark, data_dir).labelled
    return FeatureEncoder.fit(df, LAYOUT).transform(df).select(KEY, "label", "features")


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete responses as labelled vectors: min-max scaled numerics, then indexes."""
    df = Tables(spark, data_dir).labelled
    return (
        FeatureEncoder.fit_scaled(df, LAYOUT)
        .transform(df)
        .select(KEY, "label", "features")
    )


def encode_new_wave(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the later wave with category indexes and scaling ranges saved from the main wave."""
    output = OutputFolder.of_job(spark, "encode_new_wave", data_dir, output_dir)
    tables = Tables(spark, data_dir)
    FeatureEncoder.fit_scaled(tables.labelled, LAYOUT).save(output)
    encoder = FeatureEncoder.load(spark, output.folder.uri, LAYOUT)
    messages = encoded_deliveries(tables, encoder).select(
        MESSAGE_ID, KEY, "label", "features"
    )
    return deduplicate_messages(messages).withColumn("n_unseen", encoder.count_unseen())


def encoded_deliveries(tables: Tables, encoder: FeatureEncoder) -> DataFrame:
    """Recode and encode the later wave's messages that have no missing numeric features.

    Duplicate messages are retained, as deduplication is cheaper after dropping the answer columns.
    """
    valid_df = drop_incomplete(tables.feed, NUMERIC).filter(
        lit(not encoder.knows_nothing)
    )
    return encoder.transform(
        recode(valid_df, tables.rules).select(MESSAGE_ID, KEY, *LAYOUT.modelled)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and the label."""
    names = [*LAYOUT.features, "label"]
    moments = compute_moments(feature_vectors(spark, data_dir), len(LAYOUT.features))
    index_pairs = combinations(range(len(names)), 2)
    rows = [(names[i], names[j], moments.correlation(i, j)) for i, j in index_pairs]
    return small_table(
        spark, rows, "variable_a string, variable_b string, pearson_r double"
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the distance of their univariate AUC from 0.5."""
    scores = feature_vectors(spark, data_dir).selectExpr(
        "label", "label AS prediction", "posexplode_outer(features) AS (place, score)"
    )
    aucs = classification_metrics(rank_scores(scores, ["place"]), ["place"]).filter(
        "auc IS NOT NULL"
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    window = Window.orderBy(F.round(F.abs(col("auc") - 0.5), 9).desc())
    return aucs.select(
        text_at(LAYOUT.features, col("place")).alias("feature"),
        "auc",
        rank().over(window).alias("strength_rank"),
    )


def pca_variance_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the PCA explained variance of the balanced, unscaled features and write it as CSV."""
    output = OutputFolder.of_job(spark, "pca_variance_export", data_dir, output_dir)
    balanced, _ = oversampled_responses(Tables(spark, data_dir))
    vectors = FeatureEncoder.fit(balanced, LAYOUT, weight=N_COPIES).transform(balanced)
    moments = compute_moments(vectors, len(LAYOUT.features), weight=N_COPIES)
    return write_explained_variance(output, LAYOUT, moments)


def scaled_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-component and cumulative explained variance for PCA on the scaled features."""
    components = _fit_scaled_pca(feature_vectors(spark, data_dir))
    ratios = components.variance_ratios
    rows = [
        (i + 1, components.eigenvalues[i], ratios[i], min(cumulative, 1.0))
        for i, cumulative in enumerate(ratios.cumsum())
    ]
    schema = "component_no int, eigenvalue double, variance_ratio double, cumulative_ratio double"
    return small_table(spark, rows, schema)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the top 15 principal components of the scaled features."""
    components = _fit_scaled_pca(feature_vectors(spark, data_dir))
    rows = [
        (component_idx + 1, feature, components.loadings[feature_idx, component_idx])
        for component_idx in range(N_COMPONENTS if components.anything_varies else 0)
        for feature_idx, feature in enumerate(components.source.names)
    ]
    return small_table(spark, rows, "component_no int, feature string, loading double")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete response's scaled features onto the top 15 principal components."""
    vectors = feature_vectors(spark, data_dir)
    components = _fit_scaled_pca(vectors)
    projected = components.leading(N_COMPONENTS).apply("features").alias("components")
    return vectors.filter(lit(components.anything_varies)).select(
        KEY, "label", projected
    )


def _fit_scaled_pca(raw_vectors: DataFrame) -> PrincipalComponents:
    moments = compute_moments(raw_vectors, len(LAYOUT.features))
    return PrincipalComponents.fit(Projection.min_max(LAYOUT, moments), moments)
