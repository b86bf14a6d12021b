"""Class imbalance metrics and minority class oversampling.

Oversampling assigns each row a replication count, ``n_copies``, which training uses as a sample
weight. Rows are only physically duplicated when :func:`replicate` is called.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    transform,
    when,
)

from counterweight.functions.randomness import DEFAULT_SEED, random_bits
from counterweight.layout import Layout
from counterweight.operators.ordering import with_row_numbers
from counterweight.operators.sampling import Split, bootstrap_count

N_COPIES = "n_copies"

# Rows with more copies than this are split into runs that separate tasks can expand.
COPIES_PER_RUN = 1_000


@dataclass(frozen=True)
class ClassImbalance:
    """Row counts of the two classes. On a tie, the positive class is treated as the minority."""

    layout: Layout
    n_positive: int
    n_negative: int

    @classmethod
    def of(cls, df: DataFrame, layout: Layout) -> ClassImbalance:
        """Count the positive and negative rows in ``df``."""
        counts = df.agg(*_class_counts(layout)).first()
        return cls(layout, counts.n_yes, counts.n_no)

    @property
    def n_minority(self) -> int:
        """Row count of the minority class, or 0 if a class is absent."""
        return min(self.n_positive, self.n_negative)

    @property
    def n_majority(self) -> int:
        """Row count of the majority class."""
        return max(self.n_positive, self.n_negative)

    @property
    def factor(self) -> int:
        """Replication factor: the majority-to-minority ratio, rounded down."""
        return self.n_majority // self.n_minority if self.n_minority else 1

    @property
    def remainder(self) -> int:
        """Number of minority rows still needed after replicating by ``factor``."""
        return self.n_majority % self.n_minority if self.n_minority else 0

    def in_minority(self) -> Column:
        """Return a predicate that matches minority class rows."""
        if self.n_positive <= self.n_negative:
            return self.layout.is_positive()
        return self.layout.is_negative()

    def class_weight(self) -> Column:
        """Return a sample weight that balances the classes, with 1 for majority rows."""
        ratio = self.n_majority / self.n_minority if self.n_minority else 1.0
        return when(self.in_minority(), ratio).otherwise(1.0)

    def top_up_draws(self, id_cols: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
        """Return how often a minority row is sampled, with replacement, to fill the remainder."""
        return bootstrap_count(self.remainder / max(self.n_minority, 1), id_cols, seed)


def imbalance_report(df: DataFrame, layout: Layout) -> DataFrame:
    """Return a one-row summary of class sizes, imbalance ratio and replication factor."""
    positive_is_majority = col("n_yes") > col("n_no")
    classes = df.agg(*_class_counts(layout)).select(
        when(positive_is_majority, layout.positive)
        .otherwise(layout.negative)
        .alias("majority_class"),
        when(positive_is_majority, layout.negative)
        .otherwise(layout.positive)
        .alias("minority_class"),
        greatest("n_yes", "n_no").alias("n_majority"),
        least("n_yes", "n_no").alias("n_minority"),
        "n_other",
    )
    return classes.selectExpr(
        "*",
        "try_divide(n_majority, n_minority) AS imbalance_ratio",
        "n_majority div nullif(n_minority, 0) AS replication_factor",
        "try_mod(n_majority, n_minority) AS n_remainder",
    )


def imbalance_by_group(
    df: DataFrame, layout: Layout, group_cols: Sequence[str]
) -> DataFrame:
    """Return class counts, positive rate and imbalance ratio per group."""
    counts = df.groupBy(*group_cols).agg(*_class_counts(layout))
    return counts.selectExpr(
        "*",
        "try_divide(n_yes, n_yes + n_no) AS yes_share",
        "try_divide(greatest(n_yes, n_no), least(n_yes, n_no)) AS imbalance_ratio",
    )


def oversample(
    df: DataFrame, imbalance: ClassImbalance, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labeled rows with an ``n_copies`` column that approximately balances the classes.

    Minority rows get the replication factor plus a bootstrap count that covers the remainder.
    Sampling depends on the modeled columns as well as the key, since raw exports may contain
    duplicate keys.
    """
    layout = imbalance.layout
    extra_copies = imbalance.top_up_draws([layout.key, *layout.modelled], seed)
    copies = when(
        imbalance.in_minority(), extra_copies.cast("bigint") + imbalance.factor
    ).otherwise(1)
    return df.filter(layout.has_class()).withColumn(N_COPIES, copies)


def exact_copy_counts(
    df: DataFrame, imbalance: ClassImbalance, seed: int = DEFAULT_SEED
) -> Column:
    """Return the per-row replication count that balances the classes of ``df`` exactly.

    Minority rows are ordered randomly, and the first ``remainder`` rows get one extra copy.
    """
    copies = lit(imbalance.factor)
    if imbalance.remainder:
        key = imbalance.layout.key
        key_hash = random_bits("top-up", seed, key)
        hashed = df.filter(imbalance.in_minority()).select(key_hash.alias("_lot"), key)
        ordered = with_row_numbers(hashed, [], ["_lot", key], "_place")
        cutoff = ordered.filter(col("_place") == imbalance.remainder).first()
        is_sampled = (key_hash < cutoff["_lot"]) | (
            (key_hash == cutoff["_lot"]) & (col(key) <= cutoff[key])
        )
        copies = copies + is_sampled.cast("bigint")
    return when(imbalance.in_minority(), copies).otherwise(1).cast("bigint")


def class_counts_before_and_after(oversampled: DataFrame, layout: Layout) -> DataFrame:
    """Return the row count of each class before and after oversampling."""
    return oversampled.groupBy(layout.target).agg(
        count("*").alias("n_before"), F.sum(N_COPIES).alias("n_after")
    )


def replicate(df: DataFrame, max_copies_hint: int) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbered from 1 in ``copy_no``.

    ``max_copies_hint`` is an estimate of the largest replication count. It only determines
    whether the data is repartitioned before the copies are exploded.
    """
    copy_no = explode(col("_run").cast("array<int>"))
    copies = _explode_copy_runs(df, max_copies_hint).withColumn("copy_no", copy_no)
    return copies.drop("_run", N_COPIES)


def split_copies(
    df: DataFrame, max_copies_hint: int, id_cols: Sequence[str], split: Split
) -> DataFrame:
    """Assign each copy of a row to a fold or the test set without materializing the copies.

    Returns one row per input row and assigned ``part``, with the number of copies in that part
    as ``weight``.
    """
    parts = transform("_run", lambda copy_no: split.part(*id_cols, copy_no))
    assigned = _explode_copy_runs(df, max_copies_hint).withColumn("_parts", parts)
    # explode_outer stops the optimizer from recomputing the assignment in an inferred filter.
    exploded = assigned.withColumn("part", explode_outer(array_distinct("_parts")))
    weight = expr("double(size(_parts) - size(array_remove(_parts, part)))")
    return exploded.withColumn("weight", weight).drop("_run", "_parts", N_COPIES)


def _explode_copy_runs(df: DataFrame, max_copies_hint: int) -> DataFrame:
    """Explode each row into one row per run of copies, with the copy numbers in array ``_run``."""
    starts = expr(f"sequence(1L, {N_COPIES}, {COPIES_PER_RUN})")
    runs = df.withColumn("_first", explode(when(col(N_COPIES) > 0, starts)))
    if max_copies_hint > COPIES_PER_RUN:
        runs = runs.repartition(df.sparkSession.sparkContext.defaultParallelism)
    copy_numbers = expr(
        f"sequence(_first, least(_first + {COPIES_PER_RUN - 1}, {N_COPIES}))"
    )
    return runs.withColumn("_run", copy_numbers).drop("_first")


def _class_counts(layout: Layout) -> list[Column]:
    return [
        count_if(layout.is_positive()).alias("n_yes"),
        count_if(layout.is_negative()).alias("n_no"),
        count_if(layout.label().isNull()).alias("n_other"),
    ]
