"""Feature encoding: category indexing, min-max scaling and label encoding.

Categories are encoded by frequency rank rather than one-hot. This keeps one coefficient per
feature, at the cost of treating the rank as a magnitude.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    length,
    sort_array,
    struct,
    when,
)

from counterweight.functions.columns import (
    array_of,
    compiled_apart,
    nested_literal,
    lookup_sql,
    min_max_scale_sql,
    number_sql,
    quoted,
    text_sql,
    not_in_sql,
)
from counterweight.layout import Layout
from counterweight.operators.frequencies import answer_counts
from counterweight.operators.lookups import LOOKUP_RESULT_COLUMN, look_up_answers
from counterweight.operators.ordering import with_row_numbers
from counterweight.sources.outputs import OutputFolder
from counterweight.workspace import (
    collect_if_small,
    materialize,
    run_concurrently,
    small_table,
)

# Per-feature limits on the answers and characters inlined as literals. Free text can make a
# vocabulary as large as the table, so the remaining answers are looked up with a single join.
MAX_INLINE_ANSWERS = 128
MAX_INLINE_CHARACTERS = 20_000

VOCABULARY_SCHEMA = "feature string, answer string, n_rows bigint, answer_index bigint"

Ranges = Mapping[str, tuple[float, float]]


@dataclass(frozen=True)
class Vocabularies:
    """Per-feature answer indexes, ordered by descending frequency with ties broken by code point.

    ``table`` holds all answers as ``(feature, answer, n_rows, answer_index)``, ``sizes`` holds
    each feature's cardinality, and ``inline`` is a driver-side copy of the frequent answers.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    inline: Mapping[str, Mapping[str, int]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> Vocabularies:
        """Index the answers of all columns in one scan. ``weight`` names a sample weight column."""
        counts = answer_counts(
            df, columns, n_rows=F.sum(weight) if weight else count("*")
        )
        inlinable_answer = when(
            length("answer") <= MAX_INLINE_CHARACTERS, col("answer")
        )
        rows = collect_if_small(
            counts.withColumn("answer", inlinable_answer),
            MAX_INLINE_ANSWERS * len(columns),
        )
        if rows is None or any(row.answer is None for row in rows):
            ranked = with_row_numbers(
                counts, ["feature"], [desc("n_rows"), "answer"], "rank"
            )
            table = ranked.selectExpr(*counts.columns, "rank - 1 AS answer_index")
            return cls.from_table(materialize(table), columns)

        answers: dict[str, list[str]] = {name: [] for name in columns}
        entries = []
        for feature, answer, n_rows in sorted(
            rows, key=lambda row: (-row.n_rows, row.answer)
        ):
            entries.append((feature, answer, n_rows, len(answers[feature])))
            answers[feature].append(answer)
        return cls(
            small_table(df.sparkSession, entries, VOCABULARY_SCHEMA),
            sizes={name: len(vocab) for name, vocab in answers.items()},
            inline={
                name: _build_inline_vocabulary(enumerate(vocab))
                for name, vocab in answers.items()
            },
        )

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> Vocabularies:
        """Build vocabularies from a stored table, collecting only sizes and frequent answers."""
        is_inlinable = f"answer_index < {MAX_INLINE_ANSWERS} AND length(answer) <= {MAX_INLINE_CHARACTERS}"
        summaries = table.groupBy("feature").agg(
            count("*"),
            expr(
                f"collect_list(struct(answer_index, answer)) FILTER (WHERE {is_inlinable})"
            ),
        )
        sizes = dict.fromkeys(columns, 0)
        inline: dict[str, dict[str, int]] = {name: {} for name in columns}
        for feature, size, top_answers in summaries.filter(
            col("feature").isin(*columns)
        ).collect():
            sizes[feature] = size
            inline[feature] = _build_inline_vocabulary(sorted(top_answers))
        return cls(table, sizes, inline)

    def look_up(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``df``, joined to any non-inlined answers, and the SQL for each feature's index.

        Null and unseen answers get an index equal to the vocabulary size.
        """
        indexes, lookup_filters = [], {}
        for name, size in self.sizes.items():
            index = lookup_sql(name, self.inline[name], size)
            if len(self.inline[name]) < size:
                lookup_filters[name] = not_in_sql(name, self.inline[name])
                index = f"coalesce({compiled_apart(f'{LOOKUP_RESULT_COLUMN}[{text_sql(name)}]')}, {index})"
            indexes.append(index)
        if lookup_filters:
            df = look_up_answers(
                df,
                lookup_filters,
                self.table.select("feature", "answer", "answer_index"),
            )
        return df, indexes

    def answer_lists(self) -> DataFrame:
        """Return one row per ``feature`` with its ``answers`` sorted by index."""
        ordered = sort_array(collect_list(struct("answer_index", "answer")))
        return self.table.groupBy("feature").agg(ordered["answer"].alias("answers"))

    def count_unseen(self, indexes: Column) -> Column:
        """Count the entries of an index array that represent a null or unseen answer."""
        sizes = nested_literal(list(self.sizes.values()), "array<double>")
        return F.size(F.filter(indexes, lambda index, pos: index == sizes[pos]))


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes rows as a ``label`` and an array of ``features``.

    Without ``ranges``, the array holds the category indexes followed by the unscaled numeric
    values. With ``ranges``, it holds the min-max scaled values (not clipped), then the indexes.
    """

    layout: Layout
    vocabularies: Vocabularies
    ranges: Ranges | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, layout: Layout, weight: str | None = None
    ) -> FeatureEncoder:
        """Fit an encoder that leaves numeric features unscaled."""
        return cls(layout, Vocabularies.fit(df, layout.categorical, weight))

    @classmethod
    def fit_scaled(cls, df: DataFrame, layout: Layout) -> FeatureEncoder:
        """Fit an encoder that min-max scales numeric features using their ranges in ``df``."""
        vocabularies, ranges = run_concurrently(
            df.sparkSession,
            lambda: Vocabularies.fit(df, layout.categorical),
            lambda: _fit_ranges(df, layout.numeric),
        )
        return cls(layout, vocabularies, ranges)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, layout: Layout) -> FeatureEncoder:
        """Load an encoder written to ``folder`` by :meth:`save`."""
        table = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/vocabularies")
        range_rows = spark.read.parquet(f"{folder}/ranges").head(len(layout.numeric))
        ranges = {feature: (low, high) for feature, low, high in range_rows}
        return cls(
            layout, Vocabularies.from_table(table, layout.categorical), ranges or None
        )

    def save(self, output: OutputFolder) -> None:
        """Write the ``vocabularies`` and ``ranges`` tables."""
        ranges = [(name, *bounds) for name, bounds in (self.ranges or {}).items()]
        output.write_tables(
            vocabularies=self.vocabularies.table,
            ranges=small_table(
                output.spark, ranges, "feature string, low double, high double"
            ),
        )

    @property
    def names(self) -> tuple[str, ...]:
        """Source column names in feature vector order."""
        if self.ranges is None:
            return self.layout.categorical + self.layout.numeric
        return self.layout.numeric + self.layout.categorical

    @property
    def knows_nothing(self) -> bool:
        """Whether all vocabularies are empty, for example after fitting on an empty DataFrame."""
        return not any(self.vocabularies.sizes.values())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``label`` and ``features``. Numeric features must have no missing values."""
        layout = self.layout
        joined, indexes = self.vocabularies.look_up(df)
        if self.ranges is None:
            features = [*indexes, *map(quoted, layout.numeric)]
        else:
            scaled = [
                min_max_scale_sql(name, *self.ranges[name]) for name in layout.numeric
            ]
            features = [*scaled, *indexes]
        output_cols = {
            "label": layout.label(),
            "features": array_of(features, "double"),
        }
        return joined.withColumns(output_cols).drop(
            *set(joined.columns).difference(df.columns)
        )

    def count_unseen(self) -> Column:
        """Count the null or unseen answers in each transformed row."""
        start = 1 if self.ranges is None else len(self.layout.numeric) + 1
        indexes = F.slice("features", start, len(self.layout.categorical))
        return self.vocabularies.count_unseen(indexes)


def _build_inline_vocabulary(
    indexed_answers: Iterable[tuple[int, str]],
) -> dict[str, int]:
    """Map a feature's most frequent answers to their indexes, within the inline limits."""
    inline = {}
    remaining_chars = MAX_INLINE_CHARACTERS
    for index, answer in indexed_answers:
        if index < MAX_INLINE_ANSWERS and len(answer) <= remaining_chars:
            inline[answer] = index
            remaining_chars -= len(answer)
    return inline


def _fit_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Compute each column's minimum and maximum. A column with no values is treated as constant."""
    values = [number_sql(name) for name in columns]
    mins, maxes = df.agg(
        array_of((f"coalesce(min({value}), 0)" for value in values), "double"),
        array_of((f"coalesce(max({value}), 0)" for value in values), "double"),
    ).first()
    return dict(zip(columns, zip(mins, maxes, strict=True), strict=True))
