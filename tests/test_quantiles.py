"""Tests that quantiles are exact regardless of column cardinality."""

import numpy as np
import pandas as pd
import pytest

from counterweight.operators import quantiles

PROBABILITIES = (0.25, 0.2501, 0.5, 0.75)


@pytest.mark.parametrize("n_rows", [7, 60_001])
@pytest.mark.parametrize(
    "collectable", [10**6, 2000, 1], ids=["counted", "narrowed", "ranked"]
)
@pytest.mark.usefixtures("many_ranges")
def test_all_strategies_return_exact_quantiles(spark, monkeypatch, collectable, n_rows):
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_VALUES", collectable)
    rng = np.random.default_rng(0)
    cauchy_values = rng.standard_cauchy(n_rows)
    pdf = pd.DataFrame(
        {
            "spread": cauchy_values,
            "rising": np.arange(n_rows),
            "heaped": np.where(rng.random(n_rows) < 0.4, 0.0, cauchy_values),
            "gappy": np.where(np.arange(n_rows) % 3, cauchy_values, np.nan),
            "blank": np.nan,
        }
    )
    actual = quantiles.exact_quantiles(
        spark.createDataFrame(pdf), list(pdf), PROBABILITIES
    )
    assert actual == {
        name: np.quantile(
            column.dropna(), PROBABILITIES, method="inverted_cdf"
        ).tolist()
        for name, column in pdf.drop(columns="blank").items()
    }
