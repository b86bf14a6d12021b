"""Output folders for a job's tables, CSV exports and text reports."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from counterweight.sources.folders import Folder
from counterweight.workspace import (
    run_concurrently,
    scratch_folder,
    shared_folder,
    small_table,
)

MARKER = "_COUNTERWEIGHT"

# Session config key for the root folder of all job outputs and checkpoints. It lets a later
# application overwrite or resume earlier runs without specifying a folder for each job.
OUTPUT_ROOT = "spark.counterweight.outputRoot"

# Maximum table partitions a task writes concurrently. Beyond this, Spark sorts the remaining rows.
MAX_OPEN_FILES = 8
_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class OutputFolder:
    """A folder of named outputs, each of which overwrites any earlier output with the same name.

    The folder must be new, empty or contain the marker file from an earlier run, so that a
    mistyped path cannot overwrite unrelated files.
    """

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, uri)
        entries = self.folder.names()
        if not entries:
            self.folder.mark(MARKER)
        elif MARKER not in entries:
            raise FileExistsError(
                f"{uri} holds other files; name a new or empty folder"
            )

    @classmethod
    def of_job(
        cls, spark: SparkSession, job_name: str, data_dir: str, output_dir: str | None
    ) -> OutputFolder:
        """Open ``output_dir`` if given, else a folder derived from the job name and input path.

        The default is under the output root if one is set, else in the application's shared folder.
        """
        if output_dir is None:
            root = spark.conf.get(OUTPUT_ROOT, None)
            parent = Folder(spark, root) if root else shared_folder(spark) / "outputs"
            data_dir_hash = hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
            output_dir = (parent / f"{job_name}-{data_dir_hash}").uri
        return cls(spark, output_dir)

    def path(self, name: str) -> str:
        """Return the URI of the named output."""
        return (self.folder / name).uri

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        with (
            _concurrent_file_writers(df.sparkSession) if partition_by else nullcontext()
        ):
            _overwrite_writer(df).partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Write Parquet tables concurrently and return DataFrames that read them back, in order."""
        writes = [lambda item=item: self.write_table(*item) for item in tables.items()]
        return run_concurrently(self.spark, *writes)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as CSV with a header, one file per partition."""
        _overwrite_writer(df).csv(
            self.path(name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_reports(self, name: str, reports: Mapping[str, Sequence[str]]) -> None:
        """Write each model's report as one text file under ``<name>/model_name=<model>``."""
        rows = [(model_name, "\n".join(lines)) for model_name, lines in reports.items()]
        reports_df = small_table(self.spark, rows, "model_name string, report string")
        _overwrite_writer(reports_df).partitionBy("model_name").text(self.path(name))


def resumable_folder(
    spark: SparkSession, job_name: str, data_dir: str, output_dir: str | None
) -> Folder:
    """Return a job's checkpoint location: its output folder if configured, else a scratch one."""
    if output_dir or spark.conf.get(OUTPUT_ROOT, None):
        return OutputFolder.of_job(spark, job_name, data_dir, output_dir).folder
    return scratch_folder(spark)


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already sets a limit.

    By default each task sorts all its rows by partition first, which spills them uncompressed.
    """
    if spark.conf.get(_OPEN_FILES_CONF_KEY, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_CONF_KEY, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_CONF_KEY)


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole output, including partitions absent from ``df``."""
    # Coalesce driver-local data, such as fitted state, to write one file instead of one per core.
    output_df = df.coalesce(1) if df.isLocal() else df
    return output_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
