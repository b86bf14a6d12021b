"""Streaming ingestion of files and forms into cleaned tables.

Each job processes all available data into ``folder``, resumes from the checkpoint there, and
returns its cumulative result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from counterweight.functions.columns import is_complete
from counterweight.layout import Layout
from counterweight.operators.cleaning import (
    RecodeRules,
    drop_incomplete,
    pack_answers,
    recode,
    unpack_answers,
)
from counterweight.operators.outliers import Fence, is_within_fences
from counterweight.sources.csv_files import SOURCE_FILE
from counterweight.sources.folders import Folder
from counterweight.streaming.batches import (
    BatchTable,
    process_available,
    deduplicate_stream,
)
from counterweight.workspace import cached


def ingest_files(stream: DataFrame, layout: Layout, folder: Folder) -> DataFrame:
    """Append the complete rows of a CSV stream to the ``responses`` table.

    Returns counts of all rows, complete rows, and complete rows per class for each source file.
    """

    def count_by_file(batch_df: DataFrame) -> DataFrame:
        complete = col("_complete")
        return (
            batch_df.withColumn("_complete", is_complete(batch_df))
            .groupBy(SOURCE_FILE)
            .agg(
                count("*").alias("n_rows"),
                count_if(complete).alias("n_complete"),
                count_if(complete & layout.is_positive()).alias("n_yes"),
                count_if(complete & layout.is_negative()).alias("n_no"),
            )
        )

    responses = BatchTable(folder / "responses", stream.drop(SOURCE_FILE).schema)
    file_counts = BatchTable(folder / "file_counts", count_by_file(stream).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            responses.append(drop_incomplete(batch_df).drop(SOURCE_FILE), batch_id)
            file_counts.append(count_by_file(batch_df), batch_id)

    process_available(stream, folder, write_batch)
    return file_counts.read()


def clean_forms(
    forms: DataFrame,
    layout: Layout,
    rules: RecodeRules,
    fences: Sequence[Fence],
    folder: Folder,
) -> DataFrame:
    """Recode complete forms, drop outliers and duplicates, and append to the ``clean`` table.

    ``forms`` must contain only answer columns. The outlier fences are fixed; if any numeric feature
    lacks one, the forms cannot be validated and all are dropped.
    """
    has_all_fences = {fence.feature for fence in fences} >= set(layout.numeric)
    valid_df = recode(drop_incomplete(forms), rules).filter(
        is_within_fences(fences) & lit(has_all_fences)
    )
    # The state store compares keys by their bytes, so add zero to normalise -0.0 to 0.0.
    normalised_cols = {name: col(name) + 0 for name in layout.numeric}
    answers_df = valid_df.select(*layout.modelled).withColumns(normalised_cols)
    clean_table = BatchTable(folder / "clean", answers_df.schema)
    deduplicated_df = deduplicate_stream(pack_answers(answers_df, layout.categorical))
    process_available(
        unpack_answers(deduplicated_df, layout.categorical).select(*layout.modelled),
        folder,
        clean_table.append,
    )
    return clean_table.read()
