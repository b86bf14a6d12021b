"""Running counts and latest risk scores over a stream with late and duplicate messages.

Each job processes all available data into ``folder``, resumes from the checkpoint there, and
returns its cumulative result. Timestamps are timezone-naive UTC, so day and week boundaries do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from counterweight.layout import Layout
from counterweight.operators.evaluation import CONFUSION_CELLS, confusion_counts
from counterweight.operators.logistic import prediction
from counterweight.operators.revisions import (
    ANSWERED_AT,
    MESSAGE_ID,
    RECEIVED_AT,
    latest_per_key,
)
from counterweight.operators.scoring import Models, ModelTable, SavedModel, score
from counterweight.sources.folders import Folder
from counterweight.sources.keyed_table import KeyedTable
from counterweight.streaming.batches import (
    aggregate_batches,
    process_available,
    deduplicate_stream,
)
from counterweight.workspace import small_table

LATE_AFTER = "INTERVAL 24 HOURS"


def count_daily(
    messages: DataFrame, layout: Layout, group_col: str, folder: Folder
) -> DataFrame:
    """Count total, per-class and late messages by answer date and ``group_col``."""
    dated_df = messages.filter(col(ANSWERED_AT).isNotNull()).select(
        MESSAGE_ID,
        col(ANSWERED_AT).cast("date").alias("answer_date"),
        group_col,
        layout.label().alias("label"),
        expr(f"{RECEIVED_AT} > {ANSWERED_AT} + {LATE_AFTER} AS is_late"),
    )
    keys = ["answer_date", group_col]

    def count_messages(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*keys).agg(
            expr("count(*) AS n_messages"),
            expr("count_if(label = 1) AS n_yes"),
            expr("count_if(label = 0) AS n_no"),
            expr("count_if(is_late) AS n_late"),
        )

    return aggregate_batches(deduplicate_stream(dated_df), folder, keys, count_messages)


def monitor_models(
    messages: DataFrame, layout: Layout, models: Models, folder: Folder
) -> DataFrame:
    """Compute confusion counts, accuracy and mean probability per model and week (Monday start).

    Compiled models score messages before deduplication, which keeps state rows narrow. Models in a
    ``ModelTable`` score each micro-batch after deduplication.
    """
    keys = ["model_name", "week_start"]
    score_via_join = isinstance(models, ModelTable)
    labelled_df = messages.filter(col(ANSWERED_AT).isNotNull() & layout.has_class())

    def score_messages(df: DataFrame) -> DataFrame:
        return score(df, models).select(
            MESSAGE_ID,
            "model_name",
            trunc(col(ANSWERED_AT).cast("date"), "week").alias("week_start"),
            layout.label().alias("label"),
            "probability",
        )

    def aggregate_predictions(batch_df: DataFrame) -> DataFrame:
        grouped = (
            (score_messages(batch_df) if score_via_join else batch_df)
            .select("*", prediction())
            .groupBy(*keys)
        )
        return grouped.agg(
            *confusion_counts(), F.sum("probability").alias("probability")
        )

    n_messages_sql = " + ".join(CONFUSION_CELLS)
    if score_via_join:
        deduplicated_df = deduplicate_stream(
            labelled_df.select(MESSAGE_ID, ANSWERED_AT, *layout.modelled)
        )
    else:
        deduplicated_df = deduplicate_stream(
            score_messages(labelled_df), carried=["probability"]
        )
    return aggregate_batches(
        deduplicated_df, folder, keys, aggregate_predictions
    ).selectExpr(
        *keys,
        *CONFUSION_CELLS,
        f"(tn + tp) / ({n_messages_sql}) AS accuracy",
        f"probability / ({n_messages_sql}) AS mean_probability",
    )


def track_latest_risk(
    messages: DataFrame, model: SavedModel, folder: Folder
) -> DataFrame:
    """Upsert the score of each key's latest message into the ``risks`` table and return the table.

    An older message that arrives out of order is ignored. If the latest message cannot be scored,
    the risk is null rather than stale.
    """
    key = model.layout.key
    scored_df = messages.select(
        key, MESSAGE_ID, ANSWERED_AT, model.probability().alias("probability")
    )
    latest_df = latest_per_key(scored_df, key).select(
        key, MESSAGE_ID, "probability", prediction()
    )
    risks = KeyedTable(folder / "risks", key)
    process_available(latest_df, folder, lambda batch_df, _: risks.upsert(batch_df))
    return (
        risks.read()
        if risks.exists()
        else small_table(folder.spark, [], latest_df.schema.toDDL())
    )
