"""Jobs that fit, tune and evaluate logistic regression models of the outcome."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, exp, lit, zip_with

from counterweight.operators.balancing import ClassImbalance
from counterweight.operators.cleaning import clean, prepare_distinct_rows
from counterweight.operators.encoding import FeatureEncoder
from counterweight.operators.experiment import (
    Experiment,
    Protocol,
    balance_then_split,
    split_then_balance,
)
from counterweight.operators.joint_fits import fit_penalties, fit_per_group
from counterweight.operators.logistic import (
    LogisticModel,
    ElasticNetPenalty,
    fit_logistic,
    prediction,
    term_table,
)
from counterweight.operators.matrices import (
    cached_blocks,
    cached_compactly,
    repartition_by_row_count,
    to_training_rows,
)
from counterweight.operators.model_store import StoredModels
from counterweight.operators.revisions import MESSAGE_ID, deduplicate_messages
from counterweight.operators.sampling import Split
from counterweight.operators.trees import compare_with_trees
from counterweight.operators.tuning import (
    GRID,
    PCA_VARIANTS,
    RAW,
    SCALED,
    UNPENALISED,
    Variant,
    tune,
)
from counterweight.plans.features import encoded_deliveries
from counterweight.plans.questionnaire import KEY, LAYOUT, STATE, TARGET, Tables
from counterweight.plans.reports import (
    assessment_tables,
    metrics_table,
    search_table,
    write_experiment,
)
from counterweight.sources.outputs import OutputFolder
from counterweight.workspace import frees_scratch, run_concurrently, small_table

# Small states have few positive cases, so their models are regularised with a light ridge penalty.
STATE_PENALTY = ElasticNetPenalty(reg_param=0.01)

# Maximum rounding error allowed in a model's log odds after a save/load round trip.
RELOAD_TOLERANCE = 1e-7


def raw_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and report on the model using unscaled features of the balanced responses."""
    output = OutputFolder.of_job(spark, "raw_model_report", data_dir, output_dir)
    return _report_models(Tables(spark, data_dir), [RAW], output).drop("n_components")


def scaled_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and report on the model using min-max scaled features of the balanced responses."""
    output = OutputFolder.of_job(spark, "scaled_model_report", data_dir, output_dir)
    return _report_models(Tables(spark, data_dir), [SCALED], output).drop(
        "n_components"
    )


def pca_model_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and report on models using 5, 10 and 15 PCA components of the balanced responses."""
    output = OutputFolder.of_job(spark, "pca_model_reports", data_dir, output_dir)
    return _report_models(Tables(spark, data_dir), PCA_VARIANTS, output)


@frees_scratch
def unpenalised_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unpenalised fits of the five variants on balanced responses as a tuning baseline."""
    tables = Tables(spark, data_dir)
    return metrics_table(
        spark, _balanced_experiment(tables, Protocol(grid=UNPENALISED))
    )


@frees_scratch
def leak_free_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every distinct response with five models fitted on the training split only."""
    output = OutputFolder.of_job(
        spark, "leak_free_model_comparison", data_dir, output_dir
    )
    tables = Tables(spark, data_dir)
    distinct_df = prepare_distinct_rows(tables.responses, LAYOUT, tables.rules)
    experiment, scored_df = split_then_balance(distinct_df, LAYOUT, Protocol())
    write_experiment(output, experiment)
    return scored_df.withColumnRenamed("score", "probability")


@frees_scratch
def tree_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every distinct response with logistic regression, a random forest and boosted trees.

    All three use the same balanced training set, so the ``metrics``, ``confusion_matrices`` and
    ``roc_curves`` outputs show how much performance is lost by using a linear model.
    """
    output = OutputFolder.of_job(spark, "tree_model_comparison", data_dir, output_dir)
    tables = Tables(spark, data_dir)
    distinct_df = prepare_distinct_rows(tables.responses, LAYOUT, tables.rules)
    evaluation, scored_df = compare_with_trees(distinct_df, LAYOUT, Split())
    n_features = dict.fromkeys(
        evaluation.fit_seconds if evaluation else [], len(LAYOUT.features)
    )
    output.write_tables(**assessment_tables(spark, evaluation, n_features))
    return scored_df.withColumnRenamed("score", "probability")


@frees_scratch
def tuned_model_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune all five models, save them in full, and export them in the saved model terms format.

    The export is built from the reloaded models, after verifying that they give every cleaned
    response the same score as the trained models. It is written as ``saved_model_terms.parquet``,
    which the scoring jobs read when it is placed in a data folder.
    """
    output = OutputFolder.of_job(spark, "tuned_model_export", data_dir, output_dir)
    tables = Tables(spark, data_dir)
    cleaned_df = clean(tables.responses, LAYOUT, tables.rules).rows
    experiment = balance_then_split(
        cleaned_df, ClassImbalance.of(cleaned_df, LAYOUT), Protocol()
    )
    write_experiment(output, experiment)
    reloaded = StoredModels.load(spark, output.folder.uri, LAYOUT)
    if experiment:
        _check_same_scores(cleaned_df, experiment, reloaded)
    return output.write_table("saved_model_terms.parquet", reloaded.term_table()).drop(
        "term_id"
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients and odds ratios of an unpenalised fit on all complete responses."""
    df = Tables(spark, data_dir).labelled
    model = _fit_unpenalised(df, FeatureEncoder.fit(df, LAYOUT), weigh_classes=False)
    return term_table(spark, model).withColumn("odds_ratio", exp("coefficient"))


def class_weighted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on scaled features with balanced class weights and return its coefficients."""
    df = Tables(spark, data_dir).labelled
    model = _fit_unpenalised(
        df, FeatureEncoder.fit_scaled(df, LAYOUT), weigh_classes=True
    )
    return term_table(spark, model)


def train_and_score_new_wave(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the class-weighted model, then reload it to score the new survey wave."""
    output = OutputFolder.of_job(
        spark, "train_and_score_new_wave", data_dir, output_dir
    )
    tables = Tables(spark, data_dir)
    encoder = FeatureEncoder.fit_scaled(tables.labelled, LAYOUT)
    model = _fit_unpenalised(tables.labelled, encoder, weigh_classes=True)
    run_concurrently(
        spark,
        lambda: encoder.save(output),
        lambda: output.write_table("model", term_table(spark, model)),
    )
    return score_new_wave(tables, output.folder.uri)


def score_new_wave(tables: Tables, model_dir: str) -> DataFrame:
    """Score each message in the new wave with the model and encoder saved in ``model_dir``."""
    spark = tables.spark
    encoder, model = run_concurrently(
        spark,
        lambda: FeatureEncoder.load(spark, model_dir, LAYOUT),
        lambda: LogisticModel.from_table(spark.read.parquet(f"{model_dir}/model")),
    )
    probability = model.probability() if model else lit(None).cast("double")
    encoded_df = encoded_deliveries(tables, encoder).filter(lit(model is not None))
    scored_df = encoded_df.select(
        MESSAGE_ID, KEY, "label", probability.alias("probability")
    )
    return deduplicate_messages(scored_df).select("*", prediction())


def penalty_grid_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted model per grid penalty to show which coefficients remain non-zero."""
    penalties = list(dict.fromkeys(candidate.penalty for candidate in GRID))
    with _class_weighted_folds(Tables(spark, data_dir), Split()) as train_df:
        models = fit_penalties(train_df, LAYOUT.features, penalties)
    terms = [
        (penalty.reg_param, penalty.elastic_net, *term)
        for penalty, model in models.items()
        for term in model.terms()
    ]
    schema = "reg_param double, elastic_net double, term string, coefficient double"
    return small_table(spark, terms, schema)


def cross_validation_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each candidate's class-weighted accuracy from three-fold cross-validation.

    The best candidate is refitted on all rows and written to the ``model`` table.
    """
    output = OutputFolder.of_job(spark, "cross_validation_grid", data_dir, output_dir)
    split = Split()
    with _class_weighted_folds(Tables(spark, data_dir), split) as train_df:
        tuning = tune(train_df, LAYOUT, [RAW], split.n_folds)
    if not tuning.moments.has_both_classes:
        tuning = None
    output.write_table("model", term_table(spark, tuning and tuning.models[0].model))
    return search_table(spark, tuning).drop("model_name")


def state_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per state, with shared category indexes, to compare regional risk factors."""
    df = Tables(spark, data_dir).labelled
    encoded_df = FeatureEncoder.fit(df, LAYOUT).transform(df)
    return fit_per_group(encoded_df, STATE, LAYOUT.features, STATE_PENALTY)


def _check_same_scores(
    df: DataFrame, experiment: Experiment, reloaded: StoredModels
) -> None:
    # Apply both encoders first, so rows are sent to Python once and without their string columns.
    encoded_df = experiment.encoder.transform(df).withColumnRenamed(
        "features", "trained"
    )
    log_odds_df = reloaded.encoder.transform(encoded_df).select(
        experiment.tuning.log_odds("trained").alias("before"),
        reloaded.log_odds().alias("after"),
    )
    abs_diffs = zip_with("before", "after", lambda before, after: F.abs(before - after))
    (max_diff,) = log_odds_df.agg(F.max(array_max(abs_diffs))).first()
    if not max_diff <= RELOAD_TOLERANCE:
        raise RuntimeError(
            f"the stored models' log odds differ from the trained ones' by {max_diff}"
        )


def _balanced_experiment(tables: Tables, protocol: Protocol) -> Experiment | None:
    cleaned_df = clean(tables.responses, LAYOUT, tables.rules).rows
    return balance_then_split(
        cleaned_df, ClassImbalance.of(cleaned_df, LAYOUT), protocol
    )


@frees_scratch
def _report_models(
    tables: Tables, variants: Sequence[Variant], output: OutputFolder
) -> DataFrame:
    """Tune models on cleaned, balanced data, write the reports, and return one row per item."""
    experiment = _balanced_experiment(tables, Protocol(variants))
    write_experiment(output, experiment)
    report_rows = [
        (len(tuned.model.names), line_no, *item)
        for tuned in (experiment.tuning.models if experiment else [])
        for line_no, item in enumerate(
            [*tuned.model.terms(), *experiment.metrics(tuned.name).items()], start=1
        )
    ]
    schema = "n_components int, line_no int, item string, item_value double"
    return small_table(tables.spark, report_rows, schema)


def _fit_unpenalised(
    df: DataFrame, encoder: FeatureEncoder, *, weigh_classes: bool
) -> LogisticModel | None:
    """Fit an unpenalised model, or return None if either class is missing."""
    imbalance = ClassImbalance.of(df, LAYOUT)
    if not imbalance.n_minority:
        return None
    n_rows = imbalance.n_minority + imbalance.n_majority
    repartitioned_df = repartition_by_row_count(encoder.transform(df), n_rows, KEY)
    train_df = repartitioned_df.select(TARGET, "label", "features")
    with cached_compactly(train_df, LAYOUT, encoder.names) as cached_df:
        weight = imbalance.class_weight() if weigh_classes else None
        return fit_logistic(cached_df, encoder.names, weight)


@contextmanager
def _class_weighted_folds(tables: Tables, split: Split) -> Iterator[DataFrame]:
    """Yield all labelled responses as cached training rows with folds and balanced weights."""
    df = tables.labelled
    encoder, imbalance = run_concurrently(
        tables.spark,
        lambda: FeatureEncoder.fit(df, LAYOUT),
        lambda: ClassImbalance.of(df, LAYOUT),
    )
    weighted_df = to_training_rows(
        encoder.transform(df), split.fold(KEY), imbalance.class_weight()
    )
    with cached_blocks(weighted_df) as cached_df:
        yield cached_df
