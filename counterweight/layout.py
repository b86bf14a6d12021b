"""Column roles (key, target and features) for an observation table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructType

from counterweight.functions.columns import numeric_columns


@dataclass(frozen=True)
class Layout:
    """The key, target and feature columns of a dataset.

    The two classes are set explicitly rather than inferred from their frequencies, so label 1 means
    ``positive`` before and after balancing. Any other target value is treated as unlabelled.
    Columns not listed here are included in completeness checks but excluded from models.
    """

    key: str
    target: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    positive: str = "Yes"
    negative: str = "No"

    def __post_init__(self) -> None:
        names = (self.key, *self.modelled)
        if len(set(names)) < len(names):
            raise ValueError("a column can play only one role")
        if invalid := [name for name in names if "." in name or "`" in name]:
            raise ValueError(
                f"rename the columns with dots or backticks: {', '.join(invalid)}"
            )

    @classmethod
    def infer(
        cls,
        schema: StructType,
        key: str,
        target: str,
        unused: Collection[str] = (),
        positive: str = "Yes",
        negative: str = "No",
    ) -> Layout:
        """Infer categorical (string) and numeric features from column types, in schema order."""
        reserved = {key, target, *unused}
        missing = reserved.difference(schema.names)
        if missing:
            raise ValueError(f"no such columns: {', '.join(sorted(missing))}")
        categorical = tuple(
            field.name
            for field in schema
            if isinstance(field.dataType, StringType) and field.name not in reserved
        )
        numeric = tuple(numeric_columns(schema, exclude=reserved))
        return cls(key, target, categorical, numeric, positive, negative)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns, categorical ones first."""
        return self.categorical + self.numeric

    @property
    def modelled(self) -> tuple[str, ...]:
        """The non-key columns retained after cleaning: the target, then the features."""
        return (self.target, *self.features)

    def is_positive(self) -> Column:
        """Return a predicate for rows of the positive class."""
        return col(self.target) == self.positive

    def is_negative(self) -> Column:
        """Return a predicate for rows of the negative class."""
        return col(self.target) == self.negative

    def has_class(self) -> Column:
        """Return a predicate for rows of either class."""
        return col(self.target).isin(self.positive, self.negative)

    def label(self) -> Column:
        """Encode the target as 1.0 for positive, 0.0 for negative and null otherwise."""
        return when(self.is_positive(), 1.0).when(self.is_negative(), 0.0)
