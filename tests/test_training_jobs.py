"""Compare the training jobs with single-machine reference fits on the same data."""

import math

import numpy as np
import pandas as pd
import pytest
from counterweight.operators.scoring import score
from counterweight.plans import training as jobs
from counterweight.plans.balancing import balance_survey
from counterweight.plans.questionnaire import (
    CATEGORICAL,
    KEY,
    LAYOUT,
    NUMERIC,
    STATE,
    TARGET,
)
from tests import brute_force

METRICS = ["train_accuracy", "test_accuracy", "train_auc", "test_auc", "fit_seconds"]
VARIANTS = ["raw", "scaled", "pca_5", "pca_10", "pca_15"]
TREES_AND_LOGISTIC = ["logistic", "random_forest", "boosted_trees"]
RAW_TERMS = ["intercept", *LAYOUT.features]
SCALED_TERMS = ["intercept", *NUMERIC, *CATEGORICAL]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def balanced(spark, medium_dir):
    """Return the unscaled features and labels of the class-balanced dataset."""
    rows = balance_survey(spark, medium_dir).toPandas()
    return brute_force.encode(rows, rows), (rows[TARGET] == "Yes").to_numpy(float)


def assert_optimal(coefficients, tolerance, *fit_args):
    optimal_loss = brute_force.objective(
        brute_force.fit(*fit_args, n_steps=3000), *fit_args
    )
    assert (
        brute_force.objective(np.asarray(coefficients), *fit_args)
        <= optimal_loss + tolerance
    )


def assert_near_unpenalised_fit(metrics, features, labels):
    accuracy, auc = brute_force.unpenalised_fit_metrics(features, labels)
    assert metrics[METRICS[:4]].tolist() == pytest.approx(
        [accuracy, accuracy, auc, auc], abs=0.04
    )
    assert metrics.fit_seconds > 0


def test_logistic_fit_is_optimal(spark, data_dir):
    features, labels = brute_force.load_features_and_labels("feature_vectors", data_dir)
    terms = jobs.logistic_fit(spark, data_dir).toPandas().sort_values("term_no")
    assert terms.term.tolist() == RAW_TERMS
    assert terms.odds_ratio.tolist() == pytest.approx(
        np.exp(terms.coefficient).tolist()
    )
    assert not terms.coefficient[1:][np.ptp(features, axis=0) == 0].any()
    assert_optimal(terms.coefficient, 1e-4, features, labels, np.ones(len(labels)))


def test_class_weighted_fit_is_optimal(spark, data_dir):
    features, labels = brute_force.load_features_and_labels(
        "scaled_feature_vectors", data_dir
    )
    terms = jobs.class_weighted_fit(spark, data_dir).toPandas().sort_values("term_no")
    assert terms.term.tolist() == SCALED_TERMS
    assert not terms.coefficient[1:][np.ptp(features, axis=0) == 0].any()
    assert_optimal(
        terms.coefficient, 1e-4, features, labels, brute_force.class_weights(labels)
    )


def test_penalty_grid_fits_are_optimal(spark, data_dir):
    features, labels = brute_force.load_features_and_labels("feature_vectors", data_dir)
    fits = jobs.penalty_grid_fits(spark, data_dir).toPandas()
    assert len(fits) == 204
    for penalty, terms in fits.groupby(["reg_param", "elastic_net"]):
        coefs = terms.set_index("term").coefficient[RAW_TERMS]
        assert_optimal(
            coefs, 1e-6, features, labels, brute_force.class_weights(labels), *penalty
        )


def test_fits_optimal_model_for_each_state_with_both_classes(spark, data_dir):
    states = brute_force.sql_result("labelled", data_dir)[[KEY, STATE]]
    vectors = (
        brute_force.sql_result("feature_vectors", data_dir).merge(states).groupby(STATE)
    )
    models = jobs.state_models(spark, data_dir).toPandas().groupby(STATE)
    assert set(models.groups) == {
        state for state, rows in vectors if rows.label.nunique() == 2
    }
    for state, terms in models:
        rows = vectors.get_group(state)
        assert (terms[["n_rows", "n_yes"]] == [len(rows), rows.label.sum()]).all(
            axis=None
        )
        fit_args = (
            np.stack(rows.features),
            rows.label.to_numpy(),
            np.ones(len(rows)),
            0.01,
        )
        assert_optimal(terms.set_index("term").coefficient[RAW_TERMS], 1e-6, *fit_args)


def test_grid_search_scores_in_order_and_refits_first_best_candidate(
    spark, medium_dir, tmp_path
):
    features, labels = brute_force.load_features_and_labels(
        "feature_vectors", medium_dir
    )
    weights = brute_force.class_weights(labels)
    grid = sorted(
        jobs.cross_validation_grid(spark, medium_dir, str(tmp_path)).collect()
    )
    assert [row[1:4] for row in grid] == [
        (reg_param, elastic_net, max_iter)
        for reg_param in (0.1, 0.01)
        for elastic_net in (0.0, 0.5, 1.0)
        for max_iter in (10, 50, 100)
    ]
    for row in grid[2::3]:
        coefs = brute_force.fit(
            features, labels, weights, row.reg_param, row.elastic_net, 150
        )
        is_correct = (brute_force.probabilities(features, coefs) > 0.5) == labels
        assert row.mean_accuracy == pytest.approx(
            np.average(is_correct, weights=weights), abs=0.04
        )
        assert row.mean_accuracy == pytest.approx(np.mean(row.fold_accuracies))
    assert len({row.mean_accuracy for row in grid}) >= 6

    best = max(grid, key=lambda row: row.mean_accuracy)
    assert [row for row in grid if row.is_best] == [best]
    refit_coefs = pd.read_parquet(tmp_path / "model").sort_values("term_no").coefficient
    assert_optimal(
        refit_coefs, 1e-6, features, labels, weights, best.reg_param, best.elastic_net
    )


def test_saved_model_scores_on_new_wave_match_reference_fit(spark, medium_dir):
    features, labels = brute_force.load_features_and_labels(
        "scaled_feature_vectors", medium_dir
    )
    coefs = brute_force.fit(features, labels, brute_force.class_weights(labels))
    new_inputs, new_labels = brute_force.load_features_and_labels(
        "encode_new_wave", medium_dir
    )
    scored = (
        jobs.train_and_score_new_wave(spark, medium_dir)
        .toPandas()
        .sort_values("message_id")
    )
    np.testing.assert_array_equal(scored.label, new_labels)
    assert (
        np.abs(scored.probability - brute_force.probabilities(new_inputs, coefs)).mean()
        < 0.001
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()


@pytest.mark.parametrize(
    ("job", "name", "term_names"),
    [
        (jobs.raw_model_report, "raw", RAW_TERMS),
        (jobs.scaled_model_report, "scaled", SCALED_TERMS),
    ],
)
def test_reported_coefficients_reproduce_reported_metrics(
    spark, medium_dir, balanced, tmp_path, job, name, term_names
):
    raw, labels = balanced
    features = brute_force.variant_inputs(name, raw, raw)
    report = job(spark, medium_dir, str(tmp_path)).toPandas().sort_values("line_no")
    items = report.set_index("item").item_value
    assert list(items.index) == term_names + METRICS
    assert_near_unpenalised_fit(items, features, labels)

    scores = brute_force.probabilities(features, items[term_names].to_numpy())
    assert np.mean((scores > 0.5) == labels) == pytest.approx(
        items.train_accuracy, abs=0.005
    )
    assert brute_force.auc(labels, scores) == pytest.approx(items.train_auc, abs=0.005)

    (report_path,) = (tmp_path / "reports" / f"model_name={name}").glob("*.txt")
    assert report_path.read_text().splitlines() == [
        f"Intercept: {items.intercept}",
        *(f"Feature: {term}, Coefficient: {items[term]}" for term in term_names[1:]),
        f"Train Accuracy: {items.train_accuracy}",
        f"Test Accuracy: {items.test_accuracy}",
        f"Train AUC: {items.train_auc}",
        f"Test AUC: {items.test_auc}",
        f"Running time: {items.fit_seconds} seconds",
    ]


def test_pca_models_approximate_reference_fits_on_same_components(
    spark, medium_dir, balanced
):
    raw, labels = balanced
    reports = (
        jobs.pca_model_reports(spark, medium_dir).toPandas().sort_values("line_no")
    )
    assert len(reports) == 48
    for k, report in reports.groupby("n_components"):
        items = report.set_index("item").item_value
        assert list(items.index) == [
            "intercept",
            *(f"PC{n + 1}" for n in range(k)),
            *METRICS,
        ]
        assert_near_unpenalised_fit(
            items, brute_force.variant_inputs(f"pca_{k}", raw, raw), labels
        )


def test_unpenalised_variants_match_reference_and_are_scale_invariant(
    spark, medium_dir, balanced
):
    raw, labels = balanced
    table = (
        jobs.unpenalised_model_comparison(spark, medium_dir)
        .toPandas()
        .set_index("model_name")
    )
    assert len(table) == 5
    for name, metrics in table.iterrows():
        assert_near_unpenalised_fit(
            metrics, brute_force.variant_inputs(name, raw, raw), labels
        )
    assert table.loc["raw"].tolist() == pytest.approx(table.loc["scaled"].tolist())


@pytest.mark.parametrize(
    "job",
    [
        jobs.class_weighted_fit,
        jobs.cross_validation_grid,
        jobs.leak_free_model_comparison,
        jobs.logistic_fit,
        jobs.pca_model_reports,
        jobs.penalty_grid_fits,
        jobs.raw_model_report,
        jobs.state_models,
        jobs.train_and_score_new_wave,
        jobs.tree_model_comparison,
        jobs.tuned_model_export,
    ],
)
def test_single_class_input_returns_empty_result(spark, one_class_dir, job):
    assert job(spark, one_class_dir).isEmpty()
