"""Jobs for batch scoring, feature attribution and revalidation of saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from counterweight.operators.cleaning import recode
from counterweight.operators.evaluation import CONFUSION_CELLS
from counterweight.operators.revisions import ANSWERED_AT, MESSAGE_ID, latest_per_key
from counterweight.operators.roc import classification_metrics, rank_scores
from counterweight.operators.scoring import (
    ModelTable,
    attributions,
    top_contributions,
    explode_model_scores,
    probabilities,
    score,
)
from counterweight.plans.questionnaire import KEY, LAYOUT, STATE, Tables
from counterweight.plans.reports import report_lines
from counterweight.sources.outputs import OutputFolder
from counterweight.workspace import frees_scratch, small_table

TOP_RISKS_PER_STATE = 100

# Round probabilities to this precision before comparing, so identical inputs always tie.
DECIMALS = 9


def score_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every response with each saved model and write the ``scores`` table."""
    output = OutputFolder.of_job(spark, "score_responses", data_dir, output_dir)
    tables = Tables(spark, data_dir)
    scored = score(recode(tables.responses, tables.rules), tables.saved_models)
    return output.write_table(
        "scores", scored.select("model_name", KEY, "probability", "prediction")
    )


def top_risk_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk negative-class respondents per state, for preventive care."""
    tables = Tables(spark, data_dir)
    negatives = tables.responses.filter(LAYOUT.is_negative() & col(STATE).isNotNull())
    scored = score(recode(negatives, tables.rules), [tables.champion])
    # Spark applies the rank limit in each task before the shuffle, so large states cause no skew.
    window = Window.partitionBy(STATE).orderBy(
        F.round("probability", DECIMALS).desc(), KEY
    )
    rank = row_number().over(window).alias("risk_rank")
    ranked = scored.select(STATE, rank, KEY, "probability")
    return ranked.filter(col("risk_rank") <= TOP_RISKS_PER_STATE)


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each high-risk prediction."""
    tables = Tables(spark, data_dir)
    responses = recode(tables.responses, tables.rules)
    contributions = top_contributions(responses, tables.champion, how_many=3)
    return contributions.withColumnRenamed("rank", "driver_no")


@frees_scratch
def shapley_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each saved model's features by mean absolute Shapley value on the log-odds scale.

    Writes the values for every response and feature to the ``attributions`` table.
    """
    output = OutputFolder.of_job(
        spark, "shapley_feature_importance", data_dir, output_dir
    )
    tables = Tables(spark, data_dir)
    shap_values = attributions(
        recode(tables.responses, tables.rules), tables.saved_models, LAYOUT
    )
    grouped = output.write_table("attributions", shap_values).groupBy(
        "model_name", "feature"
    )
    importances = grouped.agg(
        expr("count(*) AS n_rows"),
        expr("min(mean_value) AS mean_value"),
        expr("avg(abs(attribution)) AS importance"),
    )
    window = Window.partitionBy("model_name").orderBy(
        F.round("importance", DECIMALS).desc()
    )
    return importances.withColumn("importance_rank", F.rank().over(window))


@frees_scratch
def saved_model_revalidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate saved models on the latest version of each later-wave response and write reports."""
    output = OutputFolder.of_job(
        spark, "saved_model_revalidation", data_dir, output_dir
    )
    tables = Tables(spark, data_dir)
    models = tables.saved_models
    messages = recode(tables.feed, tables.rules).withColumn("label", LAYOUT.label())
    if isinstance(models, ModelTable):
        scored = score(
            latest_per_key(messages, KEY).filter("label IS NOT NULL"), models
        )
    else:
        # Score before deduplicating so only a few values per message are shuffled.
        projected = messages.select(
            KEY, MESSAGE_ID, ANSWERED_AT, "label", probabilities(models)
        )
        scored = explode_model_scores(
            latest_per_key(projected, KEY).filter("label IS NOT NULL"), models
        )
    scored = scored.withColumn("score", F.round("probability", DECIMALS))
    metrics_df = classification_metrics(
        rank_scores(scored, ["model_name"]), ["model_name"]
    )
    metrics_by_model = {row.model_name: row.asDict() for row in metrics_df.collect()}

    count_columns = ["n_rows", *CONFUSION_CELLS]
    rate_columns = ["accuracy", "auc"]
    reports, rows = {}, []
    for model in models:
        metrics = metrics_by_model.get(model.name, {})
        rates = {name: metrics.get(name) for name in rate_columns}
        reports[model.name] = report_lines(model.coefficients(), rates)
        rows.append(
            (
                model.name,
                *(metrics.get(name, 0) for name in count_columns),
                *rates.values(),
            )
        )
    output.write_reports("reports", reports)
    metrics_ddl = (
        "n_rows long, tn long, fp long, fn long, tp long, accuracy double, auc double"
    )
    return small_table(spark, rows, f"model_name string, {metrics_ddl}")
