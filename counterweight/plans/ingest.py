"""Jobs for ingesting raw exports and later corrections into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from counterweight.operators.revisions import (
    MESSAGE_ID,
    ORIGIN,
    merge_messages,
    write_initial_responses,
)
from counterweight.plans.questionnaire import ANSWERS, KEY, SCHEMA, Tables
from counterweight.sources.csv_files import column_types, read_csv, read_csv_text
from counterweight.sources.csv_lines import check_headers, check_lines
from counterweight.sources.keyed_table import KeyedTable
from counterweight.sources.outputs import OutputFolder, resumable_folder
from counterweight.workspace import frees_scratch, run_concurrently


@frees_scratch
def survey_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV exports into the typed ``responses`` table, one row per non-blank line."""
    output = OutputFolder.of_job(spark, "survey_csv_load", data_dir, output_dir)
    responses = read_csv(spark, Tables(spark, data_dir).csv_folder, SCHEMA)
    return output.write_table("responses", responses)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all lines of the exports, and count its nulls."""
    return column_types(read_csv_text(spark, Tables(spark, data_dir).csv_folder))


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV lines that fail schema validation, recording the reason for each.

    A single partitioned write routes each data line to ``lines/verdict=quarantined`` or
    ``lines/verdict=sound``. The ``headers`` table holds each file's header validation result.
    """
    output = OutputFolder.of_job(spark, "csv_line_quarantine", data_dir, output_dir)
    lines = Tables(spark, data_dir).csv_lines
    status = when(isnull("reason"), "sound").otherwise("quarantined")
    validated = check_lines(lines, SCHEMA, KEY).withColumn("verdict", status)
    written_lines, _ = run_concurrently(
        spark,
        lambda: output.write_table("lines", validated, partition_by=["verdict"]),
        lambda: output.write_table("headers", check_headers(lines, SCHEMA)),
    )
    quarantined = written_lines.filter("verdict = 'quarantined'")
    return quarantined.select("line_id", "file_id", "line_no", "reason", "line_text")


def merge_feed_into_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the later wave's submissions and corrections into a stored copy of the responses.

    The first run initializes the table in ``output_dir``. Later runs apply only newer records,
    so the job is idempotent and safe to rerun after a completed or interrupted run.
    """
    tables = Tables(spark, data_dir)
    folder = resumable_folder(spark, "merge_feed_into_survey", data_dir, output_dir)
    target_table = KeyedTable(folder / "responses", KEY)
    if not target_table.exists():
        write_initial_responses(target_table, tables.responses)
    merge_messages(target_table, tables.feed)
    return target_table.read().select(KEY, ORIGIN, MESSAGE_ID, *ANSWERS)
