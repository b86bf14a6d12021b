"""Sequence packing: pack token chunks into as few fixed-length training sequences as possible.

Spark computes a histogram of chunk lengths, ``packing_plan`` turns it into layouts, and each chunk
is assigned a position from its row number among chunks of the same length. Row numbering is
distributed across tasks, so a very common length does not become a hot key. Token ids are shuffled
only if the caller includes them in the input.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    reduce,
    sort_array,
    struct,
    when,
    xxhash64,
)

from counterweight.llm.packing_plan import Layout, plan_sequences
from counterweight.operators.ordering import with_row_numbers
from counterweight.workspace import frees_scratch, materialize, small_table

_RUN_SCHEMA = (
    "length long, first long, last long, each long, sequence_id long, offset long"
)


@frees_scratch
def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both from 0 with no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Input columns are preserved, except that existing ``sequence_id``
    and ``offset`` columns are replaced. Duplicate rows and rows with a null id each get their own
    position.
    """
    pieces_df = materialize(pieces.drop("sequence_id", "offset"))
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    # The plan's size is bounded by the capacity: a few runs per length.
    runs_df = small_table(
        pieces.sparkSession, _runs(plan_sequences(histogram)), _RUN_SCHEMA
    )
    rows_df = pieces_df.select("length", struct("*").alias("row"))
    numbered_df = with_row_numbers(
        rows_df, ["length"], [xxhash64("row.doc_id", "row.piece")], "number"
    )
    assigned_df = numbered_df.join(broadcast(runs_df), "length").filter(
        "number BETWEEN first AND last"
    )
    return assigned_df.selectExpr(
        "row.*",
        "sequence_id + (number - first) div each AS sequence_id",
        "offset + (number - first) % each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its ``doc_ids`` and ``lengths``."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return sequences_df.select(
        "sequence_id",
        reduce("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _runs(layouts: Sequence[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_RUN_SCHEMA`` row per layout run with its row number range and start position."""
    assigned_counts, sequence_id = Counter(), 0
    for n_sequences, runs in layouts:
        offset = 0
        for length, per_sequence in runs:
            first_row = assigned_counts[length] + 1
            assigned_counts[length] += n_sequences * per_sequence
            yield length, first_row, assigned_counts[
                length
            ], per_sequence, sequence_id, offset
            offset += length * per_sequence
        sequence_id += n_sequences
