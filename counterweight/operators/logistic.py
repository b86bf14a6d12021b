"""Binary logistic regression: the model, its regularization, and single-model fits with MLlib."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, lit

from counterweight.functions.columns import compiled_apart, double_sql
from counterweight.workspace import small_table

INTERCEPT = "intercept"
DECISION_THRESHOLD = 0.5


class ConvergenceWarning(UserWarning):
    """A fit that was expected to converge hit its iteration limit."""


def warn_not_converged(description: str) -> None:
    """Warn that the described fits did not converge, so their coefficients may be suboptimal."""
    warnings.warn(
        f"{description} did not converge within the limit",
        ConvergenceWarning,
        stacklevel=3,
    )


@dataclass(frozen=True)
class ElasticNetPenalty:
    """An elastic-net penalty on standardized coefficients, following MLlib's parameter names.

    ``reg_param`` is the regularization strength and ``elastic_net`` the L1 ratio (0 = L2, 1 = L1).
    """

    reg_param: float = 0.0
    elastic_net: float = 0.0


NO_PENALTY = ElasticNetPenalty()


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one coefficient per named feature."""

    names: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> LogisticModel | None:
        """Load a model from :func:`term_table` output, or return None if the table is empty."""
        rows = terms_df.collect()
        if not rows:
            return None
        intercept_row, *feature_rows = sorted(rows, key=lambda row: row.term_no)
        coefficients = np.array([row.coefficient for row in feature_rows])
        return cls(
            tuple(row.term for row in feature_rows),
            coefficients,
            intercept_row.coefficient,
        )

    def terms(self) -> list[tuple[str, float]]:
        """Return ``(name, coefficient)`` pairs: the intercept, then each feature in order."""
        feature_terms = zip(self.names, self.coefficients.tolist(), strict=True)
        return [(INTERCEPT, self.intercept), *feature_terms]

    def probability(self) -> Column:
        """Return the probability of label 1, computed from the ``features`` array column."""
        products = (
            f"features[{i}] * {double_sql(coef)}"
            for i, coef in enumerate(self.coefficients)
        )
        return sigmoid(
            expr(compiled_apart(" + ".join([double_sql(self.intercept), *products])))
        )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def prediction(probability_col: str = "probability") -> Column:
    """Return 1.0 where the probability exceeds 0.5, otherwise 0.0. Nulls propagate."""
    return (
        (col(probability_col) > DECISION_THRESHOLD).cast("double").alias("prediction")
    )


def term_table(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return ``(term_no, term, coefficient)`` with the intercept as term 0; empty if no model."""
    terms = [
        (term_no, *term) for term_no, term in enumerate(model.terms() if model else [])
    ]
    return small_table(spark, terms, "term_no int, term string, coefficient double")


def fit_logistic(
    vectors: DataFrame,
    names: Sequence[str],
    weight: Column | None = None,
    penalty: ElasticNetPenalty = NO_PENALTY,
    max_iter: int = 200,
) -> LogisticModel:
    """Fit a model on labelled vectors containing both classes. Warn if ``max_iter`` is reached."""
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=penalty.reg_param,
        elasticNetParam=penalty.elastic_net,
        maxIter=max_iter,
    )
    model = estimator.fit(
        vectors.select(
            "label",
            array_to_vector("features").alias("features"),
            (lit(1.0) if weight is None else weight).alias("weight"),
        )
    )
    if model.summary.totalIterations >= max_iter:
        warn_not_converged("the logistic fit")
    return LogisticModel(tuple(names), model.coefficients.toArray(), model.intercept)
