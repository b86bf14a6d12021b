"""Jobs for measuring class imbalance, oversampling, and train/test splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from counterweight.operators import balancing
from counterweight.operators.balancing import N_COPIES, ClassImbalance
from counterweight.operators.cleaning import clean
from counterweight.operators.sampling import Split, shuffle_rows, with_shuffle_no
from counterweight.plans.questionnaire import KEY, LAYOUT, STATE, TARGET, Tables
from counterweight.sources.outputs import OutputFolder


def imbalance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance after cleaning and the number of copies needed to balance it."""
    tables = Tables(spark, data_dir)
    cleaned = clean(tables.responses, LAYOUT, tables.rules, keep=[TARGET]).rows
    return balancing.imbalance_report(cleaned, LAYOUT)


def state_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts and imbalance of the raw responses by state."""
    return balancing.imbalance_by_group(
        Tables(spark, data_dir).responses, LAYOUT, [STATE]
    )


def oversampled_responses(tables: Tables) -> tuple[DataFrame, ClassImbalance]:
    """Return the cleaned, labelled responses with ``n_copies``, and the original class counts."""
    cleaned = clean(tables.responses, LAYOUT, tables.rules).rows
    imbalance = ClassImbalance.of(cleaned, LAYOUT)
    return balancing.oversample(cleaned, imbalance), imbalance


def balance_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the cleaned responses by oversampling the minority class, and randomize row order.

    Writes the class counts before and after oversampling to the ``class_counts`` table.
    """
    output = OutputFolder.of_job(spark, "balance_survey", data_dir, output_dir)
    balanced, imbalance = oversampled_responses(Tables(spark, data_dir))
    output.write_table(
        "class_counts", balancing.class_counts_before_and_after(balanced, LAYOUT)
    )
    replicated = balancing.replicate(balanced, imbalance.factor)
    return shuffle_rows(
        replicated.select(KEY, "copy_no", *LAYOUT.modelled), [KEY, "copy_no"]
    )


def balanced_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned responses per class before and after oversampling."""
    balanced, _ = oversampled_responses(Tables(spark, data_dir))
    return balancing.class_counts_before_and_after(balanced, LAYOUT)


def minority_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each raw minority-class response is sampled on top of integer replication."""
    responses = Tables(spark, data_dir).responses.select(KEY, TARGET)
    imbalance = ClassImbalance.of(responses, LAYOUT)
    minority = responses.filter(imbalance.in_minority())
    return minority.withColumn("n_draws", imbalance.top_up_draws([KEY]))


def shuffle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each response a position in a reproducible random order."""
    return with_shuffle_no(Tables(spark, data_dir).responses.select(KEY, TARGET), [KEY])


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the responses 80/20 into ``train`` and ``test`` tables and return the assignments."""
    output = OutputFolder.of_job(spark, "train_test_split", data_dir, output_dir)
    responses = Tables(spark, data_dir).responses
    split = Split()
    is_train = split.is_train(KEY)
    output.write_tables(
        train=responses.filter(is_train), test=responses.filter(~is_train)
    )
    return responses.select(KEY, TARGET, split.side(KEY).alias("data_split"))


def balanced_training_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled response a split, fold and copy count without data leakage.

    Only training rows are oversampled, to exact balance, and all copies of a row share its fold.
    """
    labelled = (
        Tables(spark, data_dir).responses.filter(LAYOUT.has_class()).select(KEY, TARGET)
    )
    split = Split()
    is_train = split.is_train(KEY)
    train_df = labelled.filter(is_train)
    copy_counts = balancing.exact_copy_counts(
        train_df, ClassImbalance.of(train_df, LAYOUT)
    )
    return labelled.select(
        "*",
        split.side(KEY).alias("data_split"),
        when(is_train, split.fold(KEY)).alias("fold"),
        when(is_train, copy_counts).otherwise(1).alias(N_COPIES),
    )
