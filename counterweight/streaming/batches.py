"""Shared streaming utilities: query execution, checkpoint recovery and exactly-once writes."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from counterweight.sources.folders import Folder
from counterweight.workspace import small_table

LANDED = "_LANDED"
MAX_FILES_PER_BATCH = 10_000

# Forms can arrive weeks late and must not be dropped, so there is no watermark to evict state.
# State is kept in RocksDB on disk rather than on the heap, with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target rows per state store partition, and the minimum number of partitions.
ROWS_PER_STATE_PARTITION = 2_000_000
MIN_STATE_PARTITIONS = 4


def state_partitions_for(n_rows: int) -> int:
    """Return the number of state partitions for a stream of about ``n_rows`` rows in total."""
    return max(math.ceil(n_rows / ROWS_PER_STATE_PARTITION), MIN_STATE_PARTITIONS)


def streaming_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Create a session for one stateful stream, with inherited config and state store defaults.

    The checkpoint permanently fixes the number of partitions when the stream first starts, and
    adaptive query execution does not resize them. The original session is not modified.
    """
    session = spark.newSession()
    parent_conf = {
        key: value for key, value in spark.conf.getAll.items() if value is not None
    }
    overrides = parent_conf.items() - session.conf.getAll.items()
    defaults = {
        key: value for key, value in STATE_SETTINGS.items() if key not in parent_conf
    }
    for key, value in [*overrides, *defaults.items()]:
        with suppress(
            AnalysisException
        ):  # Application-wide configs cannot be set per session.
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one partition per micro-batch.

    Writes are idempotent: a batch replayed after a restart overwrites its own partition.
    """

    folder: Folder
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        batch_df.write.mode("overwrite").parquet(
            (self.folder / f"batch_no={batch_id}").uri
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches written so far."""
        spark = self.folder.spark
        if not self.folder.names():
            return small_table(spark, [], self.schema.toDDL())
        return spark.read.schema(self.schema).parquet(self.folder.uri).drop("batch_no")


def process_available(
    stream: DataFrame, folder: Folder, on_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all available data in micro-batches, then stop.

    Progress and state are checkpointed in ``folder``. A later call with the same folder resumes
    from the checkpoint, whether the previous run completed or failed.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", (folder / "checkpoint").uri)
        .trigger(availableNow=True)
        .foreachBatch(on_batch)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    The ``carried`` columns are kept in the output but excluded from the deduplication key.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas aggregation
    combines them before the shuffle. ``current_timestamp`` is the batch timestamp, even on replay,
    so a row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    timestamp_aggs = [F.min("_now").alias("_first"), F.max("_now").alias("_last")]
    aggregated_df = (
        stream.withColumn("_now", current_timestamp())
        .groupBy(*[name for name in stream.columns if name not in carried])
        .agg(*[F.min(name).alias(name) for name in carried], *timestamp_aggs)
    )
    return aggregated_df.filter("_first = _last").drop("_first", "_last")


def aggregate_batches(
    stream: DataFrame,
    folder: Folder,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``agg_fn`` to each available batch, store the subtotals, and return their sums by key.

    ``agg_fn`` must return the key columns and otherwise only additive measures.
    """
    empty_df = small_table(stream.sparkSession, [], stream.schema.toDDL())
    subtotals = BatchTable(folder / "subtotals", agg_fn(empty_df).schema)
    process_available(
        stream,
        folder,
        lambda batch_df, batch_id: subtotals.append(agg_fn(batch_df), batch_id),
    )
    return sum_by_keys(subtotals.read(), keys)


def sum_by_keys(subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    measure_cols = [name for name in subtotals.columns if name not in keys]
    return subtotals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measure_cols]
    )


def land_once(folder: Folder, write_files: Callable[[str], None]) -> Folder:
    """Return a backfill's landing folder, calling ``write_files`` unless it is already populated.

    Each attempt writes to its own folder, so the stream never reads an interrupted attempt's files.
    """
    attempts_dir = folder / "inbox"
    for name in attempts_dir.names():
        if (attempts_dir / name).holds(LANDED):
            return attempts_dir / name
    landing_dir = attempts_dir / uuid.uuid4().hex
    write_files(landing_dir.uri)
    landing_dir.mark(LANDED)
    return landing_dir


def replay_as_stream(df: DataFrame, n_batches: int, folder: Folder) -> DataFrame:
    """Replay ``df`` as a stream of about ``n_batches`` micro-batches, or more for huge inputs."""

    def write_files(path: str) -> None:
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )

    landing_dir = land_once(folder, write_files)
    reader = df.sparkSession.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", files_per_batch(landing_dir, n_batches)
    ).parquet(landing_dir.uri)


def files_per_batch(landing_dir: Folder, n_batches: int) -> int:
    """Return the number of files per batch, capped to limit reprocessing after a restart."""
    return min(
        max(1, math.ceil(landing_dir.count_files() / n_batches)), MAX_FILES_PER_BATCH
    )
