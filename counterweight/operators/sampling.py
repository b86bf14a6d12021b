"""Deterministic shuffling, train/test splits, cross-validation folds and sampling.

``id_cols`` are the columns that uniquely identify a row. Each row's assignment depends only on
those columns and the seed, never on the order or partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, when

from counterweight.functions.randomness import (
    DEFAULT_SEED,
    poisson,
    random_bits,
    uniform,
)
from counterweight.operators.ordering import with_row_numbers

TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class Split:
    """An unstratified train/test split, with the training rows divided into folds."""

    train_share: float = 0.8
    n_folds: int = 3
    seed: int = DEFAULT_SEED

    @property
    def test_part(self) -> int:
        """The index that :meth:`part` assigns to test rows: one past the last fold."""
        return self.n_folds

    def is_train(self, *id_cols: Column | str) -> Column:
        """Return a boolean column that is true for training rows."""
        return uniform("split", self.seed, *id_cols) < self.train_share

    def side(self, *id_cols: Column | str) -> Column:
        """Return the row's split name, ``train`` or ``test``."""
        return when(self.is_train(*id_cols), TRAIN).otherwise(TEST)

    def fold(self, *id_cols: Column | str) -> Column:
        """Return the row's zero-based fold index, independent of its train/test assignment."""
        return floor(uniform("fold", self.seed, *id_cols) * self.n_folds).cast("int")

    def part(self, *id_cols: Column | str) -> Column:
        """Return the fold index for training rows and :attr:`test_part` for test rows."""
        return when(self.is_train(*id_cols), self.fold(*id_cols)).otherwise(
            self.test_part
        )


def shuffle_rows(
    df: DataFrame, id_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomize row order, using hash partitioning to avoid the sampling pass of a global sort."""
    repartitioned = df.repartition(random_bits("deal", seed, *id_cols))
    return repartitioned.sortWithinPartitions(random_bits("shuffle", seed, *id_cols))


def with_shuffle_no(
    df: DataFrame, id_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``shuffle_no``, the one-based row number in a random global ordering."""
    return with_row_numbers(
        df, [], [random_bits("shuffle", seed, *id_cols), *id_cols], "shuffle_no"
    )


def bootstrap_count(
    fraction: float, id_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> Column:
    """Return how often a row is drawn when sampling ``fraction`` of the rows with replacement."""
    return poisson(fraction, uniform("sample", seed, *id_cols))
