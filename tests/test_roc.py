"""Test ROC curves and AUC on small inputs, and compare approximations with exact values."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors

from counterweight.operators.bootstrap import resampled_aucs
from counterweight.operators.evaluation import extract_scores
from counterweight.operators.roc import classification_metrics, rank_scores, roc_curves
from counterweight.plans import evaluation as jobs
from tests import brute_force
from tests.comparison import assert_same_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def noisy(spark):
    """Return scores that correlate with their labels and contain many ties."""
    return spark.range(3000).selectExpr(
        "double(id % 3 = 0) AS label",
        "0D AS prediction",
        "(pmod(xxhash64(id), 400) + 150 * int(id % 3 = 0)) / 550 AS score",
    )


def test_metrics_and_roc_curve_from_mllib_vectors_with_tied_scores(spark):
    pairs = [(0.0, 0.1), (0.0, 0.4), (1.0, 0.4), (1.0, 0.8)]
    rows = [(label, float(p > 0.5), Vectors.dense(1 - p, p)) for label, p in pairs]
    df = spark.createDataFrame(
        [*rows, (1.0, 1.0, None)], ["label", "prediction", "probability"]
    )
    ranked_df = rank_scores(extract_scores(df), [])
    metrics = classification_metrics(ranked_df, []).first()
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (2, 0, 1, 1)
    assert (metrics.accuracy, metrics.auc) == (0.75, 0.875)
    points = (
        roc_curves(ranked_df, []).orderBy("point_no").select("fpr", "tpr").collect()
    )
    assert points == [(0, 0), (0, 0.5), (0.5, 1), (1, 1)]


@pytest.mark.usefixtures("many_ranges")
def test_auc_matches_mllib_unbinned_auc(noisy):
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(noisy)
    assert classification_metrics(
        rank_scores(noisy, []), []
    ).first().auc == pytest.approx(expected)


def test_auc_does_not_overflow_when_pair_count_exceeds_long_range(noisy):
    weighted_df = rank_scores(
        noisy.selectExpr("*", "100000000 AS copies"), [], copies="copies"
    )
    expected = classification_metrics(rank_scores(noisy, []), []).first().auc
    assert classification_metrics(weighted_df, []).first().auc == pytest.approx(
        expected
    )


def test_approx_auc_stays_within_error_bound_for_clustered_scores(spark, data_dir):
    groups = brute_force.sql_result("scores", data_dir).groupby(
        ["model_name", "data_split"]
    )
    estimates = jobs.approx_roc_auc(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups.groups)
    for row in estimates:
        rows = groups.get_group(row[:2])
        assert (row.n_positive, row.n_negative) == (
            rows.label.sum(),
            (1 - rows.label).sum(),
        )
        if row.n_positive and row.n_negative:
            assert row.auc == pytest.approx(
                brute_force.auc(rows.label, rows.score), abs=0.002
            )
        else:
            assert row.auc is None


def test_downsampled_roc_curves_are_subsets_within_tolerance_of_full_curves(
    spark, data_dir
):
    full_curves = brute_force.sql_result("roc_comparison", data_dir).groupby(
        "model_name"
    )
    downsampled = (
        jobs.thinned_roc_curves(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert set(downsampled.model_name) == set(full_curves.groups)
    for model, curve in downsampled.groupby("model_name"):
        full_curve = full_curves.get_group(model)
        assert curve.point_no.tolist() == list(range(min(len(curve), 250)))
        assert (curve.threshold[1:].diff().dropna() < 0).all()
        assert len(curve.merge(full_curve, on=["threshold", "fpr", "tpr"])) == len(
            curve
        )
        points = curve[["fpr", "tpr"]].to_numpy()
        assert points[[0, -1]].tolist() == [[0, 0], [1, 1]]
        distances = np.abs(full_curve[["fpr", "tpr"]].to_numpy()[:, None] - points)
        assert distances.max(axis=2).min(axis=1).max() <= 0.01


def test_approx_score_densities_are_within_one_percent_of_exact_kde(spark, data_dir):
    groups = (
        brute_force.sql_result("test_scores", data_dir)
        .groupby(["model_name", "label"])
        .score
    )
    curves = (
        jobs.approx_score_densities(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert len(curves) == 200 * (groups.nunique() > 1).sum()
    for group, curve in curves.groupby(["model_name", "label"]):
        scores = groups.get_group(group).to_numpy()
        x = np.arange(200) / 199
        bandwidth = scores.std(ddof=1) * len(scores) ** -0.2
        kernels = np.exp(-(((x[:, None] - scores) / bandwidth) ** 2) / 2)
        expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert curve.x.tolist() == x.tolist()
        assert curve.bandwidth.to_numpy() == pytest.approx(bandwidth)
        assert np.abs(curve.density - expected).max() <= 0.01 * expected.max()


def test_bootstrap_intervals_match_delong_standard_error(spark, medium_dir):
    cases = brute_force.sql_result("test_cases", medium_dir).groupby("model_name")
    intervals = jobs.auc_bootstrap_intervals(spark, medium_dir).collect()
    assert len(intervals) == len(cases)
    for row in intervals:
        rows = cases.get_group(row.model_name)
        placements = brute_force.placement_values(rows.label, rows.score)
        std_error = np.sqrt(
            sum(values.var(ddof=1) / len(values) for values in placements)
        )
        assert (row.n_cases, row.auc) == (
            len(rows),
            pytest.approx(placements[0].mean()),
        )
        assert row.auc_low == pytest.approx(
            row.auc - 1.96 * std_error, abs=1.25 * std_error
        )
        assert row.auc_high == pytest.approx(
            row.auc + 1.96 * std_error, abs=1.25 * std_error
        )


def test_interval_is_omitted_for_single_class_and_zero_width_for_constant_score(
    spark, awkward_dir
):
    rows = jobs.auc_bootstrap_intervals(spark, awkward_dir).collect()
    intervals = {row.model_name: (row.auc_low, row.auc_high) for row in rows}
    assert "one class" not in intervals
    assert intervals["😀constant"] == (0.5, 0.5)


@pytest.mark.usefixtures("many_ranges")
def test_resampled_aucs_are_independent_of_chunk_size(noisy):
    df = rank_scores(noisy, [])
    unchunked, chunked = (
        resampled_aucs(df, [], 20, scores_per_stretch=n) for n in (10_000, 37)
    )
    assert_same_rows(chunked.toArrow(), unchunked.toArrow())
    assert unchunked.select("auc").distinct().count() == 20
