"""Test CSV ingestion, output folders, shared storage and keyed table upserts."""

import csv
import itertools
import math
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from counterweight.operators.revisions import merge_messages, write_initial_responses
from counterweight.plans import ingest, sql
from counterweight.plans.questionnaire import KEY, Tables
from counterweight.sources.csv_lines import check_headers
from counterweight.sources.folders import Folder
from counterweight.sources.keyed_table import KeyedTable
from counterweight.sources.outputs import OUTPUT_ROOT, OutputFolder, resumable_folder
from counterweight.workspace import (
    frees_scratch,
    materialize,
    run_concurrently,
    shared_folder,
)
from tests.comparison import assert_same_rows, run_sql


def test_headers_must_match_schema_columns_in_order(spark):
    headers = ["a,b", '"a","b"', "b,a", "a", "a,b,c", ""]
    lines_df = spark.createDataFrame(
        [(n, 1, text) for n, text in enumerate(headers)],
        ["file_id", "line_no", "line_text"],
    )
    result_df = check_headers(lines_df, StructType.fromDDL("a int, b int")).orderBy(
        "file_id"
    )
    assert [row.matches for row in result_df.collect()] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_each_data_line_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    quarantined = ingest.csv_line_quarantine(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    valid = pd.read_parquet(tmp_path / "lines" / "verdict=sound")
    lines = pd.read_parquet(f"{awkward_dir}/survey_csv_lines.parquet").query(
        "line_no > 1"
    )
    assert sorted([*quarantined.line_id, *valid.line_id]) == sorted(lines.line_id)
    assert pd.read_parquet(tmp_path / "headers").matches.tolist() == [True] * 5


def test_csv_load_overwrites_previous_output(
    spark, awkward_dir, one_class_dir, tmp_path
):
    for data_dir in (awkward_dir, one_class_dir):
        ingest.survey_csv_load(spark, data_dir, str(tmp_path))
    assert len(pd.read_parquet(tmp_path / "responses")) == 8


def test_output_folder_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path))


def test_materialize_writes_to_shared_folder(spark):
    (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert urlparse(file_uri).path.startswith(urlparse(shared_folder(spark).uri).path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_job_deletes_its_scratch_tables_unless_result_reads_them(spark):
    def get_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    def write_scratch(n):
        return materialize(spark.range(n, numPartitions=1))

    existing_df, created = write_scratch(1), []

    @frees_scratch
    def inner():
        created.extend(
            run_concurrently(spark, lambda: write_scratch(2), lambda: write_scratch(3))
        )
        return created[1]

    @frees_scratch
    def outer():
        created.append(materialize(inner().union(existing_df)))
        return created[2]

    assert outer().count() == 4
    assert [get_path(df).exists() for df in [existing_df, *created]] == [
        True,
        False,
        False,
        True,
    ]


def test_output_root_makes_job_folders_stable_across_sessions(spark, tmp_path):
    sessions = [spark.newSession(), spark.newSession()]
    for session in sessions:
        session.conf.set(OUTPUT_ROOT, str(tmp_path))
    first, second = (
        resumable_folder(session, "job", "data", None).uri for session in sessions
    )
    assert (
        first
        == second
        == OutputFolder.of_job(sessions[0], "job", "data", None).folder.uri
    )
    assert first.startswith(str(tmp_path))
    assert not resumable_folder(spark, "job", "data", None).uri.startswith(
        str(tmp_path)
    )


def test_upserts_survive_compaction_and_failed_writes(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), "id", max_changes=3)
    failing_df = spark.range(9).selectExpr(
        "id", "if(id = 8, raise_error('stopped'), 0) AS step"
    )
    expected = {}
    for step in range(6):
        table.upsert(spark.range(step, step + 3).selectExpr("id", f"{step} AS step"))
        expected |= dict.fromkeys(range(step, step + 3), step)
        with pytest.raises(Exception, match="stopped"):
            table.upsert(failing_df)
        assert sorted(table.read().collect()) == sorted(expected.items())
    committed = sorted(path.parent.name[11:] for path in tmp_path.glob("*/_COMMITTED"))
    assert committed == ["changes", "changes", "snapshot"]


def test_keyed_table_preserves_folders_from_previous_runs(spark, tmp_path):
    KeyedTable(Folder(spark, str(tmp_path)), "id").upsert(spark.range(2))
    reopened = KeyedTable(Folder(spark, str(tmp_path)), "id", max_changes=1)
    reopened.upsert(spark.range(1, 3))
    assert reopened.folder.names() == ["0000000001-snapshot", "0000000003-snapshot"]
    assert reopened.read().count() == 3


def test_merge_is_idempotent_and_independent_of_batching(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    expected = run_sql(sql.render_sql("merge_feed_into_survey"), awkward_dir)
    target_table = KeyedTable(
        OutputFolder(spark, str(tmp_path)).folder / "responses", KEY
    )
    write_initial_responses(target_table, tables.responses)
    for predicate in (
        "message_id >= 250",
        "message_id < 100",
        "message_id BETWEEN 50 AND 300",
    ):
        merge_messages(target_table, tables.feed.where(predicate))
    assert_same_rows(
        target_table.read().select(expected.column_names).toArrow(), expected
    )

    rerun_df = ingest.merge_feed_into_survey(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df.toArrow(), expected)
    assert pd.read_parquet(max((tmp_path / "responses").iterdir())).empty
