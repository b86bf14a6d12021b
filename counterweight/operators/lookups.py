"""Salted joins and lookups that handle skewed keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    struct,
    xxhash64,
)

from counterweight.functions.columns import (
    array_of,
    quoted,
    text_at,
    unique_column_name,
)
from counterweight.workspace import materialize

N_SALT_BUCKETS = 1024
LOOKUP_RESULT_COLUMN = "_found"


def salt_bucket(salt_by: Column | str) -> Column:
    """Hash ``salt_by`` into one of ``N_SALT_BUCKETS`` salt buckets."""
    return pmod(xxhash64(salt_by), lit(N_SALT_BUCKETS)).cast("short")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join, replicating lookup rows only for the salts their key uses.

    A hot key is split across ``N_SALT_BUCKETS`` buckets, while rare keys avoid that replication.
    """
    salt_col = unique_column_name(df, "_salt")
    salted_df = df.withColumn(salt_col, salt_bucket(salt_by))
    salted_lookup_df = lookup_df.join(
        salted_df.select(*join_keys, salt_col).distinct(), list(join_keys)
    )
    return salted_df.join(salted_lookup_df, [*join_keys, salt_col], how).drop(salt_col)


def look_up_answers(
    df: DataFrame, conditions: Mapping[str, str], lookup_df: DataFrame
) -> DataFrame:
    """Add ``_found``, a map from column name to the lookup value for that column's answer.

    ``lookup_df`` has three columns: column name, answer and value. ``conditions`` maps each column
    to the SQL predicate under which its answer is looked up. Rows that need no lookup are not
    shuffled, and all lookups share a single join regardless of the number of columns.
    """
    needs_lookup = expr(f"({' OR '.join(conditions.values())}) IS TRUE")
    # Materialize the row IDs so that they stay stable across task retries.
    pending_df = materialize(
        df.filter(needs_lookup).withColumn("_row", monotonically_increasing_id())
    )
    answer_exprs = (
        f"if({condition}, {quoted(name)}, NULL)"
        for name, condition in conditions.items()
    )
    answers_df = pending_df.select(
        "_row", posexplode_outer(array_of(answer_exprs, "string"))
    ).dropna()
    answers_df = answers_df.select(
        "_row", text_at(list(conditions), col("pos")).alias("name"), "col"
    )
    matched_df = salted_join(
        answers_df, lookup_df.toDF("name", "col", "value"), ["name", "col"], "_row"
    )
    result_map = map_from_entries(collect_list(struct("name", "value"))).alias(
        LOOKUP_RESULT_COLUMN
    )
    enriched_df = pending_df.join(
        matched_df.groupBy("_row").agg(result_map), "_row", "left"
    ).drop("_row")
    return df.filter(~needs_lookup).unionByName(enriched_df, allowMissingColumns=True)
