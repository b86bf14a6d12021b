"""Skew-resistant joins that stay parallel when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    explode,
    octet_length,
    struct,
    to_json,
)

from counterweight.functions.columns import unique_column_name
from counterweight.operators.lookups import salt_bucket, salted_join
from counterweight.workspace import materialize

# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 << 20


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Column | str,
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never moves a group to one task.

    Groups are aggregated map-side, and each result is replicated only to the salt buckets its rows
    use, so hot keys are joined across many partitions without inflating small groups. Rows with
    a null key are dropped.
    """
    salted = df.withColumn("_salt", salt_bucket(spread_by))
    group_aggs = salted.groupBy(*keys).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    salted_aggs = group_aggs.withColumn("_salt", explode("_salt"))
    return salted.join(salted_aggs, [*keys, "_salt"]).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the limit.

    Broadcasting avoids shuffling the texts in a join on a unique key. Larger tables need a shuffle.
    """
    materialized = materialize(df)
    return broadcast(materialized) if _is_broadcastable(materialized) else materialized


def look_up(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    spread_by: Column | str,
) -> DataFrame:
    """Left join a two-column key-value table to add ``output_col``, null for unmatched rows.

    The lookup table is broadcast if its measured size is small, to avoid shuffling wide rows.
    Larger tables use a salted join.
    """
    join_key = unique_column_name(df, "_key")
    keyed = df.withColumn(join_key, key)
    materialized = materialize(lookup_df.toDF(join_key, output_col))
    if _is_broadcastable(materialized):
        return keyed.join(broadcast(materialized), join_key, "left").drop(join_key)
    return salted_join(keyed, materialized, [join_key], spread_by, "left").drop(
        join_key
    )


def _is_broadcastable(df: DataFrame) -> bool:
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES
