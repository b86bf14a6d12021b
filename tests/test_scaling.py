"""Use small inputs to test the optimisations that bound memory, disk and runtime at scale."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from counterweight import Layout
from counterweight.operators import matrices, score_runs
from counterweight.operators.roc import rank_scores
from counterweight.plans import training
from counterweight.plans.features import feature_vectors, scaled_feature_vectors

LAYOUT = Layout("id", "y", ("a",), ("x",))


@pytest.fixture
def observations(spark):
    return spark.range(0, 2000, 1, 2).selectExpr(
        "id",
        "if(pmod(hash(id), 9) < id % 3 + 1, 'Yes', 'No') AS y",
        "string(id % 3) AS a",
        "sqrt(id) AS x",
    )


@pytest.fixture
def run_dealt_out(spark, awkward_dir, monkeypatch):
    """Run a job with default and small partitions; return both results and the small ones' sizes."""

    def run(job, sort_key):
        sizes, fit = [], training.fit_logistic

        def fit_spy(vectors, *args):
            sizes.extend(
                n for _, n in vectors.groupBy(spark_partition_id()).count().collect()
            )
            return fit(vectors, *args)

        expected = job(spark, awkward_dir).orderBy(sort_key).toPandas()
        monkeypatch.setattr(matrices, "ROWS_PER_PARTITION", 100)
        monkeypatch.setattr(training, "fit_logistic", fit_spy)
        return expected, job(spark, awkward_dir).orderBy(sort_key).toPandas(), sizes

    return run


@pytest.fixture
def fitted_on(spark, awkward_dir, monkeypatch):
    """Run a job and return its training vectors and the cached bytes per vector."""

    def run(job):
        captured, fit = [], training.fit_logistic

        def fit_spy(vectors, *args):
            features = sorted(row.features for row in vectors.collect())
            captured.extend([features, latest_cache_bytes(spark) / len(features)])
            return fit(vectors, *args)

        monkeypatch.setattr(training, "fit_logistic", fit_spy)
        job(spark, awkward_dir)
        return captured

    return run


def latest_cache_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return max(
        context.getRDDStorageInfo(), key=lambda rdd_info: rdd_info.id()
    ).memSize()


@pytest.mark.parametrize("value", [255.0, 256.0, -1.0, 0.1, 1e300, np.inf, np.nan])
def test_block_pack_round_trip_is_lossless(value):
    features = np.array([[0.0, value, 3.0], [7.0, 1.0, 2.5]])
    block = matrices.Block(features, np.array([0.0, 1.0]), np.array([value, 1.0]))
    for actual, expected in zip(
        matrices.Block.unpack(block.pack()), block, strict=True
    ):
        np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("n_rows", [0, 900])
def test_sorted_run_ranking_matches_row_level_ranking(spark, monkeypatch, n_rows):
    monkeypatch.setattr(score_runs, "SCORES_PER_RANGE", 150)
    edge_cases = "array(NULL, double('NaN'), -0D, 0D, 0.5D, 0.5D, 0.5D)"
    scored_df = spark.range(0, n_rows, 1, 3).selectExpr(
        "nullif(string(id % 3), '0') AS model_name",
        f"if(id % 13 < 7, {edge_cases}[int(id % 13)], pmod(hash(id), 200) / 200) AS score",
        "double(pmod(hash(id, 1), 2)) AS label",
        "double(pmod(hash(id, 2), 2)) AS prediction",
        "id % 4 + 1 AS n",
    )
    expected = rank_scores(scored_df, ["model_name"], "n").collect()
    actual = rank_scores(scored_df, ["model_name"], "n", few_groups=True).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_class_weighted_fit_uses_small_partitions(run_dealt_out):
    expected, actual, sizes = run_dealt_out(training.class_weighted_fit, "term_no")
    assert max(sizes) <= 130 < sum(sizes)
    assert list(actual.coefficient) == pytest.approx(
        list(expected.coefficient), abs=1e-4
    )


def test_logistic_fit_uses_small_partitions(run_dealt_out):
    expected, actual, sizes = run_dealt_out(training.logistic_fit, "term_no")
    assert max(sizes) <= 130 < sum(sizes)
    assert list(actual.odds_ratio) == pytest.approx(list(expected.odds_ratio), rel=1e-4)


def test_new_wave_model_fit_uses_small_partitions(run_dealt_out):
    expected, actual, sizes = run_dealt_out(
        training.train_and_score_new_wave, "message_id"
    )
    assert max(sizes) <= 130 < sum(sizes)
    assert list(actual.probability) == pytest.approx(
        list(expected.probability), abs=1e-5
    )


def test_logistic_fit_reads_vectors_from_compact_cache(spark, awkward_dir, fitted_on):
    actual, bytes_per_vector = fitted_on(training.logistic_fit)
    expected = feature_vectors(spark, awkward_dir).collect()
    assert actual == sorted(row.features for row in expected)
    assert 0 < bytes_per_vector < 4 * len(actual[0])


def test_new_wave_model_fit_reads_vectors_from_compact_cache(
    spark, awkward_dir, fitted_on
):
    actual, bytes_per_vector = fitted_on(training.train_and_score_new_wave)
    expected = scaled_feature_vectors(spark, awkward_dir).collect()
    assert actual == sorted(row.features for row in expected)
    assert 0 < bytes_per_vector < 4 * len(actual[0])
