"""CSV exports archived as a table of lines: ``(file_id, line_no, line_text)``, header first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_extract, regexp_replace, trim, when
from pyspark.sql.types import NumericType, StructField, StructType

from counterweight.functions.columns import array_of, nested_literal, quoted
from counterweight.functions.numerals import parse_sql
from counterweight.sources.csv_files import split_fields

HEADER_LINE = 1
LINES_PER_FILE = 100_000


def restore_files(
    lines: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write the archived lines to a new folder as CSV files with headers.

    An export longer than ``lines_per_file`` is split into files that each repeat the header, so
    that no single task has to write a huge export. Unnecessary quotes are stripped from headers,
    so that exports with the same columns have identical header lines.
    """
    chunk_id = expr(f"line_no div {lines_per_file}").alias("piece")
    is_header = col("line_no") == HEADER_LINE
    normalised_header = regexp_replace("line_text", r'(^|,)"([^",]+)"(?=,|$)', "$1$2")
    text = (
        when(is_header, normalised_header)
        .otherwise(col("line_text"))
        .alias("line_text")
    )
    chunked_lines = lines.select("file_id", chunk_id, "line_no", text)
    headers = chunked_lines.filter(is_header).drop("piece")
    headerless_chunks = (
        chunked_lines.filter(col("piece") > 0).select("file_id", "piece").distinct()
    )
    (
        chunked_lines.unionByName(headerless_chunks.join(headers, "file_id"))
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_id", "piece")
        .text(path)
    )


def file_id_from_path(path: Column) -> Column:
    """Extract the export's ``file_id`` from the path of a file written by :func:`restore_files`."""
    return regexp_extract(path, r"/file_id=(-?\d+)/piece=\d+/[^/]+$", 1).cast("bigint")


def check_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's header and whether it exactly matches the schema's columns, in order."""
    headers = _with_fields(lines.filter(col("line_no") == HEADER_LINE), schema)
    actual_names = array_of(
        (f"fields.{quoted(name)}" for name in schema.names), "string"
    )
    expected_names = nested_literal(schema.names, "array<string>")
    matches = (col("n_fields") == len(schema)) & (actual_names == expected_names)
    return headers.select(
        "file_id", col("line_text").alias("header"), matches.alias("matches")
    )


def check_lines(lines: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Return the data lines with a ``reason`` column: the first failed check, or null if valid."""

    def parses_to_null_sql(field: StructField) -> str:
        return f"{parse_sql(f'fields.{quoted(field.name)}', field.dataType)} IS NULL"

    bad_number_conditions = [
        f"(fields.{quoted(field.name)} IS NOT NULL AND {parses_to_null_sql(field)})"
        for field in schema
        if isinstance(field.dataType, NumericType) and field.name != key
    ]
    reason = (
        when(trim("line_text") == "", "empty_line")
        .when(col("unquoted").contains('"'), "unclosed_quote")
        .when(col("n_fields") < len(schema), "too_few_fields")
        .when(col("n_fields") > len(schema), "too_many_fields")
        .when(expr(parses_to_null_sql(schema[key])), "bad_id")
        .when(expr(" OR ".join(bad_number_conditions) or "false"), "bad_number")
    )
    data_lines = _with_fields(lines.filter(col("line_no") != HEADER_LINE), schema)
    return data_lines.select(*lines.columns, reason.alias("reason"))


def _with_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed string fields, the field count, and the line with quoted sections removed."""
    unquoted = regexp_replace("line_text", '"[^"]*"', "")
    n_commas = expr("octet_length(unquoted) - octet_length(replace(unquoted, ',', ''))")
    fields = split_fields(col("line_text"), schema.names)
    return lines.withColumn("unquoted", unquoted).withColumns(
        {"n_fields": n_commas + 1, "fields": fields}
    )
