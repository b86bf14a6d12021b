"""Tests that shuffling, splitting and oversampling are correctly distributed and deterministic."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from counterweight import Layout
from counterweight.functions.randomness import poisson_distribution
from counterweight.operators import balancing
from counterweight.operators.balancing import ClassImbalance
from counterweight.operators.sampling import Split
from counterweight.plans import balancing as jobs
from counterweight.plans.questionnaire import KEY, TARGET
from tests.brute_force import sql_result
from tests.comparison import assert_same_rows

NO_FEATURES_LAYOUT = Layout("id", "y", (), ())


def make_labelled_df(spark, n_yes, n_no):
    return spark.range(n_yes + n_no).selectExpr(
        "id", f"if(id < {n_yes}, 'Yes', 'No') AS y"
    )


@pytest.fixture(scope="module")
def reordered_dir(spark, awkward_dir, tmp_path_factory):
    """Rewrite the edge-case responses in a different row order across multiple files."""
    data_dir = tmp_path_factory.mktemp("reordered")
    for table in ("survey_responses.parquet", "recode_rules.parquet"):
        df = spark.read.parquet(f"{awkward_dir}/{table}")
        df.repartition(5).write.parquet(str(data_dir / table))
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.balance_survey,
        jobs.balanced_training_folds,
        jobs.minority_resample,
        jobs.shuffle_responses,
        jobs.train_test_split,
    ],
)
def test_output_is_independent_of_row_order_and_partitioning(
    spark, job, awkward_dir, reordered_dir
):
    assert_same_rows(
        job(spark, awkward_dir).toArrow(), job(spark, reordered_dir).toArrow()
    )


@pytest.mark.parametrize(("n_yes", "n_no"), [(3, 3), (0, 4), (4, 0)])
def test_oversample_is_noop_for_balanced_or_single_class_data(spark, n_yes, n_no):
    df = make_labelled_df(spark, n_yes, n_no)
    copy_counts = (
        balancing.oversample(df, ClassImbalance.of(df, NO_FEATURES_LAYOUT))
        .toPandas()
        .n_copies
    )
    assert copy_counts.tolist() == [1] * (n_yes + n_no)


@pytest.mark.parametrize(("n_yes", "n_no"), [(3, 10), (10, 3), (5, 10)])
def test_exact_copy_counts_balance_either_minority_class(spark, n_yes, n_no):
    df = make_labelled_df(spark, n_yes, n_no)
    copy_counts = balancing.exact_copy_counts(
        df, ClassImbalance.of(df, NO_FEATURES_LAYOUT)
    )
    assert sorted(df.groupBy("y").agg(F.sum(copy_counts)).collect()) == [
        ("No", 10),
        ("Yes", 10),
    ]


def test_copies_of_single_row_are_distributed_across_partitions(spark):
    n = 20 * balancing.COPIES_PER_RUN + 1
    df = spark.createDataFrame([(1, n), (2, 0)], ["id", "n_copies"]).coalesce(1)
    copies = (
        balancing.replicate(df, n).withColumn("task", spark_partition_id()).toPandas()
    )
    assert sorted(copies.copy_no) == list(range(1, n + 1))
    assert copies.task.nunique() >= min(2, spark.sparkContext.defaultParallelism)

    weights = (
        balancing.split_copies(df, n, ["id"], Split())
        .toPandas()
        .groupby("part")
        .weight.sum()
    )
    assert weights.sum() == n
    assert (weights / n).tolist() == pytest.approx([0.8 / 3] * 3 + [0.2], abs=0.015)


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1.0, 40.0, 1e7])
def test_poisson_distribution_has_expected_mean_and_variance(mean):
    min_count, cdf = poisson_distribution(mean)
    deviations = np.arange(min_count, min_count + len(cdf)) - mean
    pmf = np.diff(cdf, prepend=0)
    assert pmf @ deviations == pytest.approx(0, abs=1e-6)
    assert pmf @ deviations**2 == pytest.approx(mean, rel=1e-6)


def test_minority_resample_counts_follow_poisson_distribution(spark, medium_dir):
    class_counts = sql_result("class_distribution", medium_dir).set_index(TARGET).n_rows
    resampled = jobs.minority_resample(spark, medium_dir).toPandas()
    assert resampled[TARGET].value_counts().to_dict() == {"Yes": class_counts.Yes}
    mean = class_counts.No % class_counts.Yes / class_counts.Yes
    for k in range(10):
        expected = class_counts.Yes * math.exp(-mean) * mean**k / math.factorial(k)
        assert (
            abs((resampled.n_draws == k).sum() - expected)
            <= 5 * math.sqrt(expected) + 2
        )


def test_minority_resample_is_empty_for_single_class(spark, one_class_dir):
    assert jobs.minority_resample(spark, one_class_dir).isEmpty()


@pytest.mark.usefixtures("many_ranges")
def test_shuffle_is_permutation_uncorrelated_with_key_and_target(spark, medium_dir):
    shuffled = jobs.shuffle_responses(spark, medium_dir).toPandas()
    assert sorted(shuffled.shuffle_no) == list(range(1, len(shuffled) + 1))
    for series in (shuffled[KEY].rank(), shuffled[TARGET] == "Yes"):
        assert abs(shuffled.shuffle_no.corr(series)) <= 5 / math.sqrt(len(shuffled))


def test_split_keeps_ratio_within_groups_and_matches_written_output(
    spark, medium_dir, tmp_path
):
    splits = jobs.train_test_split(spark, medium_dir, str(tmp_path)).toPandas()
    for group_keys in (
        splits[TARGET].fillna("none"),
        splits[KEY] < splits[KEY].median(),
    ):
        for _, group in splits.data_split.groupby(group_keys):
            assert (
                abs((group == "train").sum() - 0.8 * len(group))
                <= 2 * math.sqrt(len(group)) + 1
            )
    for name, rows in splits.groupby("data_split"):
        written = pd.read_parquet(tmp_path / name)
        assert (sorted(written[KEY]), len(written.columns)) == (sorted(rows[KEY]), 41)


def test_folds_are_evenly_sized_and_only_training_rows_are_oversampled(
    spark, medium_dir
):
    assignments = jobs.balanced_training_folds(spark, medium_dir).toPandas()
    test, train = (rows for _, rows in assignments.groupby("data_split"))
    assert test.fold.isna().all()
    assert (test.n_copies == 1).all()
    fold_sizes = train.fold.value_counts()
    assert sorted(fold_sizes.index) == [0, 1, 2]
    assert (fold_sizes - len(train) / 3).abs().max() <= 2.5 * math.sqrt(len(train)) + 1
    copy_counts = train.groupby(TARGET).n_copies
    assert copy_counts.sum().Yes == copy_counts.sum().No == copy_counts.size().No
    assert copy_counts.max().Yes - copy_counts.min().Yes == 1
