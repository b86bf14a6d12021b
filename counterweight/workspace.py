"""Shared storage for intermediate tables, and helpers to move small data to and from the driver.

All intermediate data is written under the directory configured in ``spark.checkpoint.dir``, so it
survives executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import octet_length, struct, to_json, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterweight.sources.folders import Folder

# Scratch folders created by the innermost active function decorated with `frees_scratch`.
_created_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch folders", default=None
)


def shared_folder(spark: SparkSession) -> Folder:
    """Return this application's folder on storage shared by all executors.

    Falls back to a temporary directory only in local mode when no checkpoint directory is set.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="counterweight-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / "counterweight" / sc.applicationId


def scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty shared folder that is deleted no later than application exit."""
    folder = shared_folder(spark) / "scratch" / uuid.uuid4().hex
    folder.create_until_exit()
    _track_folders([folder])
    return folder


def frees_scratch(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to clean up the scratch folders it created when it returns.

    Folders scanned by the returned DataFrame are retained. The result must not reference a folder
    only in a subquery, because such reads are not detected.
    """

    @wraps(function)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        created: list[Folder] = []
        token = _created_folders.set(created)
        try:
            result_df = function(*args, **kwargs)
        finally:
            _created_folders.reset(token)
        input_path_parts = {
            part for path in result_df.inputFiles() for part in path.split("/")
        }
        for folder in created:
            if folder.name not in input_path_parts:
                folder.remove()
        _track_folders(
            [folder for folder in created if folder.name in input_path_parts]
        )
        return result_df

    return wrapper


def _track_folders(folders: Sequence[Folder]) -> None:
    if (created := _created_folders.get()) is not None:
        created.extend(folders)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint, but also allows column pruning downstream and
    gives the planner accurate size statistics for broadcast decisions.
    """
    spark = df.sparkSession
    path = (scratch_folder(spark) / "rows").uri
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's summary row, for any number of groups.

    The summary is materialized first so the planner sees its actual size. A small summary is
    broadcast, which avoids shuffling ``df``; otherwise, adaptive query execution handles join skew.
    """
    return df.join(materialize(summary_df), list(join_keys))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in executor memory, spilling to disk, for the duration of the context.

    The lineage is preserved, so partitions can be recomputed after executor loss.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df``, or return None if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_if_inlinable(
    df: DataFrame, max_rows: int, max_row_bytes: int
) -> list[Row] | None:
    """Collect a table, such as a rule set, so it can be inlined into expressions.

    Returns None if the row count or any row's size exceeds its limit, in which case the caller
    falls back to a join.
    """
    row_struct = struct(*df.columns)
    collected = collect_if_small(
        df.select(when(octet_length(to_json(row_struct)) <= max_row_bytes, row_struct)),
        max_rows,
    )
    rows = [row[0] for row in collected or []]
    return None if collected is None or None in rows else rows


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted coefficients, and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
