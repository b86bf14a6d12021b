"""Tests for categorical encoding at any cardinality, feature scaling, moments and PCA."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, expr, spark_partition_id

from counterweight import Layout
from counterweight.operators.encoding import (
    MAX_INLINE_ANSWERS,
    MAX_INLINE_CHARACTERS,
    FeatureEncoder,
)
from counterweight.operators.matrices import to_training_rows
from counterweight.operators.moments import Moments, moments_by_part, pool_moments
from counterweight.operators.projection import PrincipalComponents, Projection
from counterweight.plans import features as jobs
from counterweight.plans.balancing import balance_survey
from counterweight.plans.questionnaire import CATEGORICAL, KEY, NUMERIC
from counterweight.sources.outputs import OutputFolder
from tests import brute_force, samples

LAYOUT = Layout("id", "y", ("a", "b"), ("x",))
COLUMNS = "id long, y string, a string, b string, x double"


def encode_features(encoder, df):
    return [row.features for row in encoder.transform(df).orderBy("id").collect()]


def test_unseen_and_null_categories_are_encoded_as_vocabulary_size(spark):
    train_df = spark.createDataFrame(
        [(1, "No", "Yes", "k", 1.0), (2, "Yes", "No", "k", 5.0)], COLUMNS
    )
    test_df = spark.createDataFrame(
        [(1, "?", "Yes", None, 9.0), (2, None, "zz", "k", 0.0)], COLUMNS
    )
    raw = FeatureEncoder.fit(train_df, LAYOUT)
    scaled = FeatureEncoder.fit_scaled(train_df, LAYOUT)
    assert encode_features(raw, test_df) == [[1, 1, 9], [2, 0, 0]]
    assert encode_features(scaled, test_df) == [[2, 1, 1], [-0.25, 2, 0]]


def test_vocabulary_is_ordered_by_weighted_frequency(spark):
    records = [
        (1, "No", "p", "k", 1.0),
        (2, "No", "p", "k", 1.0),
        (3, "Yes", "q", "k", 3.0),
    ]
    df = spark.createDataFrame(records, COLUMNS).withColumn(
        "copies", col("x").cast("long")
    )
    assert FeatureEncoder.fit(df, LAYOUT, "copies").vocabularies.inline["a"] == {
        "q": 0,
        "p": 1,
    }


@pytest.mark.parametrize(
    ("n_answers", "padding"),
    [(MAX_INLINE_ANSWERS + 20, 0), (2000, 0), (5, MAX_INLINE_CHARACTERS)],
)
@pytest.mark.usefixtures("many_ranges")
def test_encoding_beyond_inline_limits_matches_string_indexer(
    spark, tmp_path, n_answers, padding
):
    train_df = spark.range(6000).selectExpr(
        "id",
        "'No' AS y",
        f"if(id < 2000, 'hot', concat(pmod(xxhash64(id), {n_answers}), repeat('.', {padding}))) a",
        "string(id % 2) AS b",
        "0D AS x",
    )
    indexer = StringIndexer(
        inputCols=["a", "b"], outputCols=["i", "j"], handleInvalid="keep"
    )
    test_df = train_df.union(
        spark.createDataFrame([(-1, "No", "new", None, 0.0)], COLUMNS)
    )
    expected = (
        indexer.fit(train_df)
        .transform(test_df)
        .orderBy("id")
        .select("i", "j", "x")
        .collect()
    )

    encoder = FeatureEncoder.fit(train_df, LAYOUT)
    encoder.save(OutputFolder(spark, str(tmp_path)))
    for model in (encoder, FeatureEncoder.load(spark, str(tmp_path), LAYOUT)):
        assert len(model.vocabularies.inline["a"]) < model.vocabularies.sizes["a"]
        assert encode_features(model, test_df) == [list(row) for row in expected]


def test_high_cardinality_columns_share_one_join_without_skew(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def encode_columns(n_columns):
        input_cols = tuple(f"q{n}" for n in range(n_columns))
        exprs = [
            f"if(pmod(xxhash64(id, {n}), 25) = 0, string(id), string(id % 3 = 0)) AS {name}"
            for n, name in enumerate(input_cols)
        ]
        train_df = session.range(6000, numPartitions=8).selectExpr(
            "id", "'No' AS y", *exprs
        )
        encoder = FeatureEncoder.fit(train_df, Layout("id", "y", input_cols, ()))
        assert all(
            size > MAX_INLINE_ANSWERS for size in encoder.vocabularies.sizes.values()
        )
        test_df = train_df.withColumn(
            "q0", expr("if(id % 3 = 0, 'hot and unseen', q0)")
        )
        encoded_df = encoder.transform(test_df)
        encoded_df.explain()
        return (
            input_cols,
            train_df,
            test_df,
            encoded_df,
            capsys.readouterr().out.count("Exchange"),
        )

    input_cols, train_df, test_df, encoded_df, n_exchanges = encode_columns(28)
    assert n_exchanges == encode_columns(2)[-1]
    actual = encoded_df.select(
        "id", "features", spark_partition_id().alias("task")
    ).toPandas()
    assert actual.task.value_counts().max() <= 2 * actual.task.value_counts().mean()
    index_cols = [f"{name}_index" for name in input_cols]
    indexer = StringIndexer(
        inputCols=input_cols, outputCols=index_cols, handleInvalid="keep"
    ).fit(train_df)
    expected = indexer.transform(test_df).orderBy("id").select(index_cols).toPandas()
    assert (np.stack(actual.sort_values("id").features) == expected).all(axis=None)


def test_pooled_moments_match_frequency_weighted_moments(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 500)
    values = np.column_stack([rng.normal(1e8, 1, 500), np.full(500, 0.1), labels])
    weights = rng.integers(1, 5, 500)
    pdf = pd.DataFrame(
        {"features": values[:, :2].tolist(), "label": values[:, 2], "n": weights}
    )
    df = to_training_rows(
        spark.createDataFrame(pdf).repartition(40), col("n") % 3, col("n")
    )
    moments = pool_moments(moments_by_part(df), range(9), n_features=2)
    assert moments.weight == weights.sum()
    assert moments.varies.tolist() == [True, False, True]
    assert moments.covariance == pytest.approx(
        np.cov(values.T, fweights=weights), abs=1e-6
    )


def test_pca_rejects_more_components_than_features():
    components = PrincipalComponents.fit(
        Projection.identity("ab"), Moments.of_nothing(2)
    )
    with pytest.raises(ValueError, match="cannot take 3 of 2"):
        components.leading(3)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_pca_matches_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features, _ = brute_force.load_features_and_labels(
        "scaled_feature_vectors", data_dir
    )
    variances, eigenvectors = brute_force.components(features)

    scree = (
        jobs.scaled_pca_variance(spark, data_dir).toPandas().sort_values("component_no")
    )
    assert scree.eigenvalue.to_numpy() == pytest.approx(variances, abs=1e-9)
    assert scree.cumulative_ratio.to_numpy() == pytest.approx(
        variances.cumsum() / variances.sum()
    )

    loadings = jobs.pca_loadings(spark, data_dir).toPandas()
    matrix = loadings.pivot(index="feature", columns="component_no").loc[
        [*NUMERIC, *CATEGORICAL]
    ]
    assert matrix.to_numpy() == pytest.approx(eigenvectors[:, :15], abs=1e-8)

    projected = (
        jobs.pca_projection(spark, data_dir).toPandas().sort_values(KEY).components
    )
    np.testing.assert_allclose(
        np.stack(projected), features @ eigenvectors[:, :15], atol=1e-8
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.scaled_pca_variance,
        jobs.pca_loadings,
        jobs.pca_projection,
        jobs.pca_variance_export,
    ],
)
def test_pca_output_is_empty_when_all_features_are_constant(spark, tmp_path, job):
    records = [
        samples.make_response(n, had_heart_attack=y)
        for n, y in enumerate(["Yes", "No", "No"])
    ]
    assert job(
        spark, samples.write_tables(tmp_path, survey_responses=records)
    ).isEmpty()


def test_pca_variance_export_uses_balanced_data(spark, small_dir, tmp_path):
    balanced = balance_survey(spark, small_dir).toPandas()
    variances, _ = brute_force.components(brute_force.encode(balanced, balanced))
    scree = jobs.pca_variance_export(spark, small_dir, str(tmp_path)).toPandas()
    assert scree.variance_ratio.to_numpy() == pytest.approx(
        variances / variances.sum(), abs=1e-9
    )

    (csv_path,) = (tmp_path / "explained_variance").glob("*.csv")
    written = pd.read_csv(csv_path)
    assert list(written.columns) == ["Principal Component", "Explained Variance Ratio"]
    assert written.iloc[:, 0].tolist() == [f"PC{i}" for i in range(1, 34)]
    assert written.iloc[:, 1].tolist() == pytest.approx(scree.variance_ratio.tolist())
