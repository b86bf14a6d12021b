"""Test that streaming results match batch results after failures, restarts and redeliveries."""

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from counterweight.operators.cleaning import clean, recode
from counterweight.plans import sql, streams
from counterweight.plans.questionnaire import ANSWERS, LAYOUT, STATE, Tables
from counterweight.sources.folders import Folder
from counterweight.sources.keyed_table import KeyedTable
from counterweight.streaming.batches import (
    STATE_SETTINGS,
    BatchTable,
    process_available,
    replay_as_stream,
    state_partitions_for,
    streaming_session,
)
from counterweight.streaming.intake import clean_forms
from counterweight.streaming.monitoring import (
    count_daily,
    monitor_models,
    track_latest_risk,
)
from tests.comparison import assert_same_rows, run_sql


def follow_clean_feed(tables, messages, folder):
    fences = clean(tables.responses, LAYOUT, tables.rules, keep=[]).fences
    return clean_forms(messages.select(*ANSWERS), LAYOUT, tables.rules, fences, folder)


def follow_daily_counts(_, messages, folder):
    return count_daily(messages, LAYOUT, STATE, folder)


def follow_latest_risk(tables, messages, folder):
    return track_latest_risk(recode(messages, tables.rules), tables.champion, folder)


def follow_models(tables, messages, folder):
    return monitor_models(
        recode(messages, tables.rules), LAYOUT, tables.saved_models, folder
    )


def fail_after_second_write(patch):
    """Fail the stream after its second micro-batch is written, before the checkpoint commit."""
    writes = []

    def inject_failure(write):
        def write_then_fail(*args):
            write(*args)
            writes.append(args)
            if len(writes) == 2:
                raise OSError("stopped for the test")

        return write_then_fail

    patch.setattr(BatchTable, "append", inject_failure(BatchTable.append))
    patch.setattr(KeyedTable, "upsert", inject_failure(KeyedTable.upsert))


@pytest.mark.parametrize(
    ("job", "follow"),
    [
        ("stream_clean_feed", follow_clean_feed),
        ("stream_daily_class_counts", follow_daily_counts),
        ("stream_latest_risk", follow_latest_risk),
        ("stream_model_monitor", follow_models),
    ],
)
def test_matches_batch_after_failure_and_late_redelivery(
    spark, awkward_dir, tmp_path, job, follow
):
    spark = streaming_session(spark, state_partitions=2)
    tables = Tables(spark, awkward_dir)
    inbox = str(tmp_path / "inbox")
    folder = Folder(spark, str(tmp_path / "state"))
    tables.feed.where("message_id >= 150").repartition(2).write.parquet(inbox)
    messages = spark.readStream.load(
        inbox, "parquet", tables.feed.schema, maxFilesPerTrigger=1
    )

    with pytest.MonkeyPatch.context() as patch:
        fail_after_second_write(patch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            follow(tables, messages, folder)

    tables.feed.where("message_id < 250").coalesce(1).write.mode("append").parquet(
        inbox
    )
    result_df = follow(tables, messages, folder)
    assert_same_rows(result_df.toArrow(), run_sql(sql.render_sql(job), awkward_dir))


@pytest.mark.parametrize(
    "job", [streams.stream_csv_intake, streams.stream_daily_class_counts]
)
def test_failed_backfill_resumes_from_staged_files(spark, awkward_dir, tmp_path, job):
    with pytest.MonkeyPatch.context() as patch:
        fail_after_second_write(patch)
        with pytest.raises(StreamingQueryException):
            job(spark, awkward_dir, str(tmp_path))
    result_df = job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        result_df.toArrow(), run_sql(sql.render_sql(job.__name__), awkward_dir)
    )
    assert len(list((tmp_path / "inbox").iterdir())) == 1


def test_clean_forms_returns_no_rows_without_outlier_fences(
    spark, awkward_dir, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    forms = replay_as_stream(
        Tables(spark, awkward_dir).feed.select(*ANSWERS), 1, folder
    )
    assert clean_forms(forms, LAYOUT, {}, [], folder).isEmpty()


def test_replay_emits_micro_batches_without_changing_session_config(spark, tmp_path):
    sums, folder = [], Folder(spark, str(tmp_path))
    stream = replay_as_stream(spark.range(100, numPartitions=1), 3, folder)
    process_available(
        stream, folder, lambda batch, _: sums.append(batch.agg(F.sum("id")).first()[0])
    )
    assert (len(sums), sum(sums)) == (3, 4950)
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_state_partitions_scale_with_input_in_isolated_session(
    spark, awkward_dir, tmp_path
):
    assert [state_partitions_for(n) for n in (0, 10**7, 10**11)] == [4, 5, 50_000]
    base_conf = spark.conf.getAll
    streams.stream_daily_class_counts(
        spark, awkward_dir, str(tmp_path), state_partitions=3
    )
    assert len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*"))) == 3
    assert spark.conf.getAll == base_conf
    stream_conf = streaming_session(spark, 3).conf
    assert (
        stream_conf.get("spark.sql.session.timeZone")
        == base_conf["spark.sql.session.timeZone"]
    )
    assert all(stream_conf.get(name) == value for name, value in STATE_SETTINGS.items())
