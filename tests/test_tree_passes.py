"""Test that tree ensembles trained in passes over binned blocks match MLlib's row-based fits."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from counterweight import Layout
from counterweight.operators import binning, matrices, tree_passes, trees
from counterweight.operators.sampling import Split
from tests import brute_force

N_ROWS = 3000
LAYOUT = Layout("id", "y", ("a", "b", "same"), ("x", "z"))


@pytest.fixture(scope="module")
def observations(spark):
    return spark.range(0, N_ROWS, 1, 2).selectExpr(
        "id",
        "string(pmod(hash(id, 1), 5)) AS a",
        "string(pmod(hash(id, 2), 2)) AS b",
        "'1' AS same",
        "hash(id, 3) / pow(2, 31) AS x",
        "double(pmod(hash(id, 4), 50)) AS z",
        "if(pmod(hash(id), 150) < if(a < '2', z, 5) + 80 * x * x, 'Yes', 'No') AS y",
    )


@pytest.fixture(scope="module")
def rows(observations):
    return observations.selectExpr(
        "0 AS part",
        "double(y = 'Yes') AS label",
        "double(if(y = 'Yes', 2 + id % 2, 1)) AS weight",
        "array(double(a), double(b), double(same), x, z) AS features",
    )


@pytest.mark.parametrize("weight", [255.0, 256.0, 0.5, 1e12])
def test_binned_block_pack_round_trip_is_lossless(weight):
    bins = np.array([[0, 0, 0], [1, 0, 1], [31, 16, 5]], np.uint8)
    sampling_keys = np.array([0, 7, 2**32 - 1], np.uint32)
    block = binning.BinnedBlock(
        bins, np.zeros(3), np.array([1.0, weight, 2.0]), sampling_keys
    )
    for actual, expected in zip(
        binning.BinnedBlock.unpack(block.pack()), block, strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_comparison_on_large_input_fits_equivalent_models_without_mllib(
    observations, monkeypatch
):
    def run_comparison():
        evaluation, scored_df = trees.compare_with_trees(observations, LAYOUT, Split())
        assert min(evaluation.fit_seconds.values()) > 0
        index_cols = ["id", "label", "data_split"]
        return scored_df.toPandas().pivot(
            index=index_cols, columns="model_name", values="score"
        )

    expected = run_comparison().reset_index()
    monkeypatch.setattr(trees, "MAX_MLLIB_ROWS", 100)
    for estimator in (GBTClassifier, RandomForestClassifier):
        monkeypatch.setattr(
            estimator, "fit", lambda *_: pytest.fail("fitted row by row")
        )
    actual = run_comparison().reset_index()

    assert list(actual) == list(expected)
    assert actual.iloc[:, :3].equals(expected.iloc[:, :3])
    assert list(actual.boosted_trees) == pytest.approx(
        list(expected.boosted_trees), abs=1e-9
    )
    assert list(actual.logistic) == pytest.approx(list(expected.logistic), abs=1e-4)
    # The two forests sample different rows and features, so compare AUC instead of row scores.
    test_splits = [pdf.query("data_split == 'test'") for pdf in (actual, expected)]
    actual_auc, mllib_auc = (
        brute_force.auc(pdf.label, pdf.random_forest) for pdf in test_splits
    )
    assert actual_auc == pytest.approx(mllib_auc, abs=0.015)


def test_single_tree_forest_matches_mllib_without_random_sampling(rows, monkeypatch):
    numeric_df = rows.selectExpr(
        "part", "label", "weight", "slice(features, 4, 2) AS features"
    )
    vectors_df = numeric_df.withColumn("vector", array_to_vector("features"))
    estimator = RandomForestClassifier(
        featuresCol="vector",
        weightCol="weight",
        numTrees=1,
        maxDepth=9,
        minInstancesPerNode=40,
    )
    scored_df = estimator.setBootstrap(False).fit(vectors_df).transform(vectors_df)

    monkeypatch.setattr(
        tree_passes, "poisson_distribution", lambda _: (0, np.array([0.0, 1.0]))
    )
    with binning.cached_bins(numeric_df, N_ROWS, 42) as bins:
        forest = tree_passes.fit_forest(bins, 1, 9, 40, 42)
    scores = scored_df.select(
        forest.probability(), vector_to_array("probability")[1]
    ).collect()
    np.testing.assert_allclose(*np.array(scores).T, atol=1e-12)


def test_forest_is_independent_of_partitioning(spark, rows, monkeypatch):
    def fit(df):
        with matrices.cached_blocks(df) as cached, binning.cached_bins(
            cached, N_ROWS, 7
        ) as bins:
            packed = [row.block for row in bins.blocks.collect()]
            assert (
                sum(len(binning.BinnedBlock.unpack(block).labels) for block in packed)
                == N_ROWS
            )
            forest = tree_passes.fit_forest(bins, 3, 3, 40, 7)
            return [
                list(tree.values) for tree in forest.trees
            ], bins.blocks.rdd.getNumPartitions()

    monkeypatch.setattr(binning, "ROWS_FOR_EDGES", 500)
    expected, _ = fit(rows)
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(matrices, "ROWS_PER_BLOCK", 10)
    monkeypatch.setattr(binning, "BINNED_ROWS_PER_PARTITION", N_ROWS // n_cores - 1)
    actual, n_partitions = fit(rows.repartition(3))
    assert n_partitions > n_cores
    assert actual == expected
    assert actual[0] != actual[1] != actual[2]
