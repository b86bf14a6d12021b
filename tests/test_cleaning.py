"""Tests for cleaning operators on small tables and for cleaning jobs with no reference SQL."""

import math

import numpy as np
import pandas as pd
import pytest

from counterweight import Layout
from counterweight.operators import outliers, quantiles
from counterweight.operators.cleaning import drop_incomplete, merge_duplicates, recode
from counterweight.operators.outliers import (
    Fence,
    is_within_fences,
    joint_fences,
    sequential_fences,
)
from counterweight.plans.questionnaire import KEY
from tests.brute_force import sql_result


def read_ids(spark, path):
    return sorted(
        row[KEY] for row in spark.read.parquet(str(path)).select(KEY).collect()
    )


def assert_near_quartiles(values, row):
    """Assert the quartiles are observed values within 5% rank error and the fences match them."""
    sorted_values = np.sort(values)
    for probability, quartile in ((0.25, row.q1), (0.75, row.q3)):
        ranks = np.flatnonzero(sorted_values == quartile) + 1
        assert (
            np.abs(ranks - probability * len(sorted_values)).min()
            <= 0.05 * len(sorted_values) + 1
        )
    assert row.lower_fence == row.q1 - 1.5 * (row.q3 - row.q1)
    assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)


def test_null_and_nan_are_missing_but_empty_string_is_not(spark):
    df = spark.createDataFrame(
        [(math.nan, "a"), (1.0, ""), (None, "b")], "a double, b string"
    )
    assert drop_incomplete(df).collect() == [(1.0, "")]
    assert drop_incomplete(df, ["b"]).count() == 3


def test_recoding_is_exact_and_does_not_chain(spark):
    df = spark.createDataFrame(
        [("a", "a"), ("b", "b"), ("A", "A"), (None, None)], ["x", "y"]
    )
    recoded_df = recode(df, {"x": {"a": "b", "b": "c"}})
    assert recoded_df.collect() == [("b", "a"), ("c", "b"), ("A", "A"), (None, None)]


def test_merge_duplicates_distinguishes_rows_that_collide_when_concatenated(spark):
    pairs = [("a\x1fb", "c"), ("a", "b\x1fc"), ("a", "b")]
    pairs += [("a", None), (None, "a"), ("a\x1fb", None)]
    records = [(i, "No", *pair) for i, pair in enumerate(pairs * 2)]
    df = spark.createDataFrame(records, "id long, y string, p string, q string")
    merged_df = merge_duplicates(df, Layout("id", "y", ("p", "q"), ()))
    assert sorted(merged_df.collect()) == [
        (*record, 2) for record in records[: len(pairs)]
    ]


def test_layout_infers_all_numeric_types_and_skips_unsupported_types(spark):
    ddl = "id long, y string, a tinyint, b string, c decimal(5, 2), d date, e float, f string"
    schema = spark.createDataFrame([], ddl).schema
    assert Layout.infer(schema, "id", "y", ["f"]) == Layout(
        "id", "y", ("b",), ("a", "c", "e")
    )
    with pytest.raises(ValueError, match="no such columns: z"):
        Layout.infer(schema, "id", "z")


@pytest.mark.parametrize(
    ("values", "kept"),
    [([1, 2, 3, 4, 7], 5), ([1, 2, 3, 4, 8], 4), ([0, 0, 0, 0, 5], 4), ([], 0)],
)
def test_fences_are_inclusive_and_zero_iqr_keeps_one_distinct_value(
    spark, values, kept
):
    df = spark.createDataFrame([(value,) for value in values], "x int")
    assert df.where(is_within_fences(sequential_fences(df, ["x"]))).count() == kept


def test_only_sequential_fences_depend_on_column_order(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 7), (100, 8)], ["x", "y"])
    assert df.where(is_within_fences(sequential_fences(df, ["x", "y"]))).count() == 3
    assert df.where(is_within_fences(sequential_fences(df, ["y", "x"]))).count() == 4
    assert df.where(is_within_fences(joint_fences(df, ["x", "y"]))).count() == 4


def test_sequential_fences_are_exact_when_all_estimates_are_wrong(spark):
    rng = np.random.default_rng(0)
    remaining = pd.DataFrame(
        rng.standard_cauchy((300, 4)).cumsum(axis=1), columns=list("abcd")
    )
    fences = sequential_fences(spark.createDataFrame(remaining), list("abcd"))
    for name, fence in zip("abcd", fences, strict=True):
        q1, q3 = np.quantile(remaining[name], [0.25, 0.75], method="inverted_cdf")
        assert fence == Fence(name, q1, q3)
        remaining = remaining[remaining[name].between(*outliers.tukey_fences(q1, q3))]


@pytest.mark.parametrize(
    ("decimals", "n_scans"), [(0, 2), (9, 10)], ids=["discrete", "continuous"]
)
def test_exact_fences_use_expected_scans_and_discard_none(
    spark, monkeypatch, decimals, n_scans
):
    scan_results = []

    def spy_on(scan_fn):
        return lambda *args: scan_results.append(scan_fn(*args)) or scan_results[-1]

    monkeypatch.setattr(quantiles, "MAX_COLLECTED_VALUES", 1000)
    monkeypatch.setattr(outliers, "sketch_columns", spy_on(quantiles.sketch_columns))
    for scan_name in ("sketch_columns", "_from_collected_counts", "ranked_values"):
        monkeypatch.setattr(quantiles, scan_name, spy_on(getattr(quantiles, scan_name)))
    values = np.random.default_rng(0).normal(0, 3, (20_000, 5)).round(decimals) + 0.0
    remaining = pd.DataFrame(values, columns=list("abcde"))
    for fence in sequential_fences(spark.createDataFrame(remaining), list("abcde")):
        quartiles = np.quantile(
            remaining[fence.feature], [0.25, 0.75], method="inverted_cdf"
        )
        assert [fence.q1, fence.q3] == quartiles.tolist()
        remaining = remaining[
            remaining[fence.feature].between(*outliers.tukey_fences(*quartiles))
        ]
    assert len(scan_results) == n_scans
    assert None not in scan_results
