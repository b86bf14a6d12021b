"""Tests that logistic regression converges to the same optimum as MLlib and gradient descent."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from counterweight import Layout
from counterweight.operators.evaluation import extract_scores
from counterweight.operators.logistic import (
    fit_logistic,
)
from counterweight.operators.matrices import Block, cached_compactly, to_training_rows
from counterweight.workspace import cached

LAYOUT = Layout("id", "y", ("a",), ("x", "z"))


@pytest.fixture(scope="module")
def sample():
    """Build four splits whose label depends on two correlated features with different scales."""
    rng = np.random.default_rng(1)
    a = rng.integers(0, 4, 3000)
    x = rng.normal(0, 1, 3000)
    features = np.column_stack([a, 500 + 40 * (x + a / 2), rng.normal(0, 0.01, 3000)])
    labels = rng.random(3000) < 1 / (1 + np.exp(3 - a - x))
    return pd.DataFrame(
        {
            "features": features.tolist(),
            "label": labels.astype(float),
            "weight": rng.integers(1, 4, 3000).astype(float),
            "part": rng.integers(0, 4, 3000),
        }
    )


def to_training_df(spark, pdf):
    return to_training_rows(spark.createDataFrame(pdf), col("part"), col("weight"))


def to_arrays(pdf):
    return np.stack(pdf.features), pdf.label.to_numpy(), pdf.weight.to_numpy()


def get_coefficients(model):
    return np.array([coefficient for _, coefficient in model.terms()])


def test_compact_cache_returns_same_rows_using_under_a_third_of_the_memory(spark):
    def collect_with_cache_size(df):
        rows = df.collect()
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return (
            rows,
            max(sc.getRDDStorageInfo(), key=lambda rdd_info: rdd_info.id()).memSize(),
        )

    layout = Layout("id", "y", tuple(f"answer_{n}" for n in range(28)), tuple("abcde"))
    categorical_exprs = [
        "id * 1000",
        *(f"pmod(hash(id, {n}), {2 + n % 5})" for n in range(27)),
    ]
    numeric_exprs = [f"sqrt(id + {n})" for n in range(5)]
    features = f"array({', '.join(categorical_exprs + numeric_exprs)}) AS features"
    train_df = to_training_rows(
        spark.range(0, 3000, 1, 2).selectExpr("double(id % 2) AS label", features)
    )
    with cached(train_df) as baseline_df:
        expected, baseline_bytes = collect_with_cache_size(baseline_df)
    with cached_compactly(train_df, layout) as compact_df:
        actual, compact_bytes = collect_with_cache_size(compact_df)
    assert actual == expected
    assert 0 < 3 * compact_bytes < baseline_bytes
