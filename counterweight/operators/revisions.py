"""Deduplicate and upsert form messages, where a later message supersedes earlier ones per key.

Each message has a ``message_id`` and an ``answered_at`` time. Redeliveries are exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from counterweight.sources.keyed_table import KeyedTable

MESSAGE_ID = "message_id"
ANSWERED_AT = "answered_at"
RECEIVED_AT = "received_at"
ORIGIN = "origin"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages. All columns are compared, so select the required ones first."""
    return messages.distinct()


def latest_per_key(messages: DataFrame, key: str) -> DataFrame:
    """Return the latest message per key by ``answered_at``, for batch or streaming input.

    Null timestamps sort first, and the highest ``message_id`` breaks ties. Partial aggregation
    means each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in messages.columns if name != key]
    latest = max_by(struct(*value_cols), _version()).alias("latest")
    return messages.groupBy(key).agg(latest).select(key, "latest.*")


def write_initial_responses(table: KeyedTable, responses: DataFrame) -> None:
    """Load the initial responses into an empty table, with null message metadata."""
    initial_metadata = {
        ORIGIN: lit("kept"),
        MESSAGE_ID: lit(None).cast("bigint"),
        ANSWERED_AT: lit(None).cast("timestamp_ntz"),
    }
    table.upsert(responses.withColumns(initial_metadata))


def merge_messages(table: KeyedTable, messages: DataFrame) -> None:
    """Upsert the latest message per key, unless the stored version is the same or newer.

    Each row records its source message, so the merge is idempotent and batches may arrive out of
    order. ``origin`` is set to ``updated`` for keys from the initial load and to ``inserted`` for
    all others.
    """
    target = table.read()
    stored_versions = target.select(
        table.key,
        _version().alias("_held"),
        (col(ORIGIN) != "inserted").alias("_first_wave"),
    )
    changes = (
        latest_per_key(messages, table.key)
        .join(stored_versions, table.key, "left")
        .filter(isnull("_held") | (_version() > col("_held")))
        .withColumn(ORIGIN, when(col("_first_wave"), "updated").otherwise("inserted"))
    )
    table.upsert(changes.select(*target.columns))


def _version() -> Column:
    return struct(ANSWERED_AT, MESSAGE_ID)
