"""Single-machine reference implementations of the statistics, favouring clarity over speed."""

from __future__ import annotations

import numpy as np
import pandas as pd

from counterweight.plans import sql
from counterweight.plans.questionnaire import CATEGORICAL, NUMERIC
from tests.comparison import run_sql


def sql_result(name: str, data_dir: str) -> pd.DataFrame:
    """Run the SQL for a job or shared query and return the result."""
    return run_sql(sql.render_sql(name), data_dir).to_pandas()


def load_features_and_labels(name: str, data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels from a job's SQL result, ordered by its first column."""
    df = sql_result(name, data_dir)
    df = df.sort_values(df.columns[0])
    return np.stack(df.features), df.label.to_numpy()


def encode(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    """Build the raw feature matrix, indexing categories by their frequency in ``train_df``."""
    columns = []
    for name in CATEGORICAL:
        counts = train_df[name].value_counts()
        levels = sorted(
            counts.index, key=lambda level, counts=counts: (-counts[level], level)
        )
        columns.append(
            df[name].map({v: i for i, v in enumerate(levels)}).fillna(len(levels))
        )
    return np.column_stack([*columns, df[list(NUMERIC)]]).astype(float)


def scale(raw: np.ndarray, train_raw: np.ndarray) -> np.ndarray:
    """Return the min-max scaled numeric features followed by the category indexes."""
    n = len(CATEGORICAL)
    mins = train_raw[:, n:].min(axis=0)
    ranges = np.ptp(train_raw[:, n:], axis=0)
    scaled = np.where(
        ranges > 0, (raw[:, n:] - mins) / np.where(ranges > 0, ranges, 1), 0.5
    )
    return np.hstack([scaled, raw[:, :n]])


def components(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the explained variances and sign-normalized principal axes using SVD."""
    _, singular_values, axes = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    signed_axes = [row * np.sign(row[np.abs(row).argmax()]) for row in axes]
    return singular_values**2 / (len(features) - 1), np.column_stack(signed_axes)


def variant_inputs(variant: str, raw: np.ndarray, train_raw: np.ndarray) -> np.ndarray:
    """Return the feature matrix for the ``raw``, ``scaled`` or ``pca_<k>`` model variant."""
    if variant == "raw":
        return raw
    if variant == "scaled":
        return scale(raw, train_raw)
    axes = components(scale(train_raw, train_raw))[1]
    return scale(raw, train_raw) @ axes[:, : int(variant.removeprefix("pca_"))]


def class_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that balance the two classes, with weight 1 for the majority class."""
    class_counts = np.bincount(labels.astype(int))
    return class_counts.max() / class_counts[labels.astype(int)]


def weighted_std(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute frequency-weighted sample standard deviations; exactly 0 for constant features."""
    centred = features - np.average(features, axis=0, weights=weights)
    return np.sqrt(weights @ centred**2 / (weights.sum() - 1)) * (
        np.ptp(features, axis=0) > 0
    )


def probabilities(features: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Predict logistic regression probabilities, where ``params[0]`` is the intercept."""
    return np.exp(-np.logaddexp(0, -(params[0] + features @ params[1:])))


def objective(
    params: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    reg_param: float = 0.0,
    l1_ratio: float = 0.0,
) -> float:
    """Compute weighted mean log-loss plus the elastic-net penalty on standardized coefficients."""
    log_odds = params[0] + features @ params[1:]
    loss = np.average(np.logaddexp(0, log_odds) - labels * log_odds, weights=weights)
    beta = params[1:] * weighted_std(features, weights)
    return loss + reg_param * (
        l1_ratio * np.abs(beta).sum() + (1 - l1_ratio) / 2 * beta @ beta
    )


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    reg_param: float = 0.0,
    l1_ratio: float = 0.0,
    n_steps: int = 600,
) -> np.ndarray:
    """Find parameters that minimise :func:`objective` by accelerated proximal gradient descent."""
    mean = np.average(features, axis=0, weights=weights)
    std = weighted_std(features, weights)
    inv_std = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    design_matrix = np.column_stack([np.ones(len(labels)), (features - mean) * inv_std])
    norm_weights = weights / weights.sum()
    step_size = (
        4 / np.linalg.eigvalsh(design_matrix.T * norm_weights @ design_matrix).max()
    )
    params = lookahead = np.zeros(design_matrix.shape[1])
    for step in range(n_steps):
        residuals = 0.5 + np.tanh(design_matrix @ lookahead / 2) / 2 - labels
        updated = lookahead - step_size * (norm_weights * residuals) @ design_matrix
        prox = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * reg_param * l1_ratio, 0
        )
        updated[1:] = prox[1:] / (1 + step_size * reg_param * (1 - l1_ratio))
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    coefficients = params[1:] * inv_std
    return np.append(params[0] - mean @ coefficients, coefficients)


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    return float(placement_values(labels, scores)[0].mean())


def placement_values(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of negatives below each positive and of positives above each negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = np.sort(scores[labels == 1])
    negatives = np.sort(scores[labels == 0])

    def fraction_below(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
        rank_sum = reference.searchsorted(values, "left") + reference.searchsorted(
            values, "right"
        )
        return rank_sum / 2 / len(reference)

    return fraction_below(positives, negatives), 1 - fraction_below(
        negatives, positives
    )


def unpenalised_fit_metrics(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the training accuracy and AUC of an unpenalised logistic regression."""
    scores = probabilities(
        features, fit(features, labels, np.ones(len(labels)), n_steps=150)
    )
    return float(np.mean((scores > 0.5) == labels)), auc(labels, scores)
