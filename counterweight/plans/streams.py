"""Streaming jobs run as backfills by replaying stored exports and messages as streams.

With ``output_dir``, an interrupted run resumes from its first unfinished batch; without it or an
output root, each run starts from scratch. ``state_partitions`` defaults to a value based on the
number of stored messages. To consume a live source, pass that stream to the functions in
:mod:`counterweight.streaming` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from counterweight.operators.cleaning import clean, recode
from counterweight.operators.revisions import ANSWERED_AT, MESSAGE_ID, RECEIVED_AT
from counterweight.plans.questionnaire import (
    ANSWERS,
    KEY,
    LAYOUT,
    SCHEMA,
    STATE,
    TARGET,
    Tables,
)
from counterweight.sources.csv_files import SOURCE_FILE, stream_csv
from counterweight.sources.csv_lines import file_id_from_path, restore_files
from counterweight.sources.folders import Folder
from counterweight.sources.outputs import resumable_folder
from counterweight.streaming.batches import (
    sum_by_keys,
    files_per_batch,
    land_once,
    replay_as_stream,
    state_partitions_for,
    streaming_session,
)
from counterweight.streaming.intake import clean_forms, ingest_files
from counterweight.streaming.monitoring import (
    count_daily,
    monitor_models,
    track_latest_risk,
)
from counterweight.workspace import run_concurrently

N_BATCHES = 3


def stream_csv_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV exports as they arrive, keep the complete rows, and count them per export."""
    tables = Tables(spark, data_dir)
    folder = resumable_folder(spark, "stream_csv_intake", data_dir, output_dir)
    landing_dir = land_once(folder, lambda path: restore_files(tables.csv_lines, path))
    stream = stream_csv(
        spark, landing_dir.uri, SCHEMA, files_per_batch(landing_dir, N_BATCHES)
    )
    file_counts = ingest_files(stream, LAYOUT, folder)
    export_counts = file_counts.withColumn(
        "file_id", file_id_from_path(col(SOURCE_FILE))
    ).drop(SOURCE_FILE)
    return sum_by_keys(export_counts, ["file_id"])


def stream_clean_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Clean incoming forms using the outlier fences computed on the main survey wave."""
    tables = _stateful_tables(spark, data_dir, state_partitions)
    folder = resumable_folder(spark, "stream_clean_feed", data_dir, output_dir)
    main_wave = Tables(spark, data_dir)
    cleaning_result, forms = run_concurrently(
        spark,
        lambda: clean(main_wave.responses, LAYOUT, main_wave.rules, keep=[]),
        lambda: replay_as_stream(tables.feed.select(*ANSWERS), N_BATCHES, folder),
    )
    return clean_forms(forms, LAYOUT, tables.rules, cleaning_result.fences, folder)


def stream_daily_class_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track message counts, class balance and late arrivals per day and state."""
    tables = _stateful_tables(spark, data_dir, state_partitions)
    folder = resumable_folder(spark, "stream_daily_class_counts", data_dir, output_dir)
    messages = tables.feed.select(MESSAGE_ID, ANSWERED_AT, RECEIVED_AT, TARGET, STATE)
    return count_daily(
        replay_as_stream(messages, N_BATCHES, folder), LAYOUT, STATE, folder
    )


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Score incoming forms and upsert each respondent's latest risk score."""
    tables = _stateful_tables(spark, data_dir, state_partitions)
    folder = resumable_folder(spark, "stream_latest_risk", data_dir, output_dir)
    return track_latest_risk(_recoded_messages(tables, folder), tables.champion, folder)


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Monitor the weekly performance of the saved models on incoming forms."""
    tables = _stateful_tables(spark, data_dir, state_partitions)
    folder = resumable_folder(spark, "stream_model_monitor", data_dir, output_dir)
    return monitor_models(
        _recoded_messages(tables, folder), LAYOUT, tables.saved_models, folder
    )


def _stateful_tables(
    spark: SparkSession, data_dir: str, state_partitions: int | None
) -> Tables:
    if state_partitions is None:
        state_partitions = state_partitions_for(Tables(spark, data_dir).feed.count())
    return Tables(streaming_session(spark, state_partitions), data_dir)


def _recoded_messages(tables: Tables, folder: Folder) -> DataFrame:
    messages = tables.feed.select(MESSAGE_ID, KEY, ANSWERED_AT, *LAYOUT.modelled)
    return recode(replay_as_stream(messages, N_BATCHES, folder), tables.rules)
