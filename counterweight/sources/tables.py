"""Input tables, stored as one Parquet file or folder per table in a single data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the given DDL schema, or infer it if omitted."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
