"""Data cleaning: drop incomplete rows, recode values, deduplicate and remove outliers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from counterweight.functions.columns import (
    array_of,
    nested_literal,
    is_complete,
    quoted,
)
from counterweight.layout import Layout
from counterweight.operators.lookups import LOOKUP_RESULT_COLUMN, look_up_answers
from counterweight.operators.outliers import Fence, is_within_fences, sequential_fences
from counterweight.workspace import collect_if_inlinable, materialize

# Either a {column: {old value: new value}} mapping or a DataFrame of column, old and new value.
RecodeRules = Mapping[str, Mapping[str, str]] | DataFrame

# Rule sets within these limits are inlined as literals. Larger ones are applied with a join.
MAX_INLINE_RULES = 1_000
MAX_INLINE_RULE_BYTES = 10_000

UNIT_SEPARATOR = "\x1f"


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all). Empty strings are kept."""
    return df.filter(is_complete(df, columns))


def rules_from_table(rules: DataFrame) -> RecodeRules:
    """Load recode rules from a DataFrame with ``column_name``, ``old_value`` and ``new_value``."""
    rules_df = rules.select("column_name", "old_value", "new_value")
    rows = collect_if_inlinable(rules_df, MAX_INLINE_RULES, MAX_INLINE_RULE_BYTES)
    if rows is None:
        return rules_df
    by_column: dict[str, dict[str, str]] = {}
    for column, old, new in sorted(rows):
        by_column.setdefault(column, {})[old] = new
    return by_column


def columns_with_rules(df: DataFrame, rules: RecodeRules) -> list[str]:
    """Return the string columns of ``df`` that have a recode rule."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    if isinstance(rules, DataFrame):
        column_names_df = (
            rules.select("column_name")
            .filter(col("column_name").isin(string_cols))
            .distinct()
        )
        rules = {name: {} for (name,) in column_names_df.collect()}
    return [name for name in string_cols if name in rules]


def recode(df: DataFrame, rules: RecodeRules) -> DataFrame:
    """Replace strings that exactly match a rule. Each is replaced once, so rules never chain."""
    columns = columns_with_rules(df, rules)
    if not isinstance(rules, DataFrame) or not columns:
        mappings = {
            name: nested_literal(dict(rules[name]), "map<string, string>")
            for name in columns
        }
        return df.withColumns(
            {name: coalesce(mappings[name][df[name]], name) for name in columns}
        )
    if df.isStreaming:
        return _recode_stream(df, rules, columns)
    joined = look_up_answers(
        df, {name: f"{quoted(name)} IS NOT NULL" for name in columns}, rules
    )
    recoded = joined.withColumns(
        {name: coalesce(joined[LOOKUP_RESULT_COLUMN][name], name) for name in columns}
    )
    return recoded.drop(LOOKUP_RESULT_COLUMN)


def _recode_stream(
    stream: DataFrame, rules: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Recode a stream with one join per column, since regrouping unpivoted values is stateful."""
    for name in columns:
        column_rules = (
            rules.filter(col("column_name") == name)
            .drop("column_name")
            .toDF("_old", "_new")
        )
        joined = stream.join(column_rules, col(name) == col("_old"), "left")
        stream = joined.withColumn(name, coalesce("_new", name)).drop("_old", "_new")
    return stream


def pack_answers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack string columns into one delimited string, which halves the cost of grouping by them.

    Rows that contain a null or the separator would not round-trip, so they also store their
    values as an array. Packed rows are therefore equal if and only if the original rows are.
    """
    is_splittable = ~concat(lit(""), *columns).contains(UNIT_SEPARATOR)
    packed = {
        "_joined": concat_ws(UNIT_SEPARATOR, *columns),
        "_apart": when(is_splittable, None).otherwise(
            array_of(map(quoted, columns), "string")
        ),
    }
    return df.withColumns(packed).drop(*columns)


def unpack_answers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse :func:`pack_answers`, appending the restored columns to the end of the schema."""
    split = df.withColumn(
        "_answers", coalesce("_apart", F.split("_joined", UNIT_SEPARATOR))
    )
    restored = [
        f"_answers[{index}] AS {quoted(name)}" for index, name in enumerate(columns)
    ]
    return split.selectExpr("* EXCEPT (_joined, _apart, _answers)", *restored)


def merge_duplicates(
    df: DataFrame, layout: Layout, usable: Column | None = None
) -> DataFrame:
    """Deduplicate on target and features, keeping the lowest key and the row count ``n_merged``.

    If ``usable`` is given, rows that fail it are only counted: they collapse into one row per
    class with null features. The ``_usable`` flag distinguishes them from the usable rows.
    """
    key = layout.key
    flags = [] if usable is None else [usable.alias("_usable")]
    projected = df.select(key, *layout.modelled, *flags)
    packed = pack_answers(projected, layout.categorical)
    if flags:
        keep_conditions = dict.fromkeys(
            [*layout.numeric, "_joined", "_apart"], col("_usable")
        )
        keep_conditions[layout.target] = col("_usable") | layout.has_class()
        packed = packed.withColumns(
            {
                name: when(keep_conditions[name], packed[name])
                for name in keep_conditions
            }
        )
    grouped = packed.groupBy(*[name for name in packed.columns if name != key])
    merged = grouped.agg(F.min(key).alias(key), count("*").alias("n_merged"))
    return unpack_answers(merged, layout.categorical).select(
        *projected.columns, "n_merged"
    )


def prepare_distinct_rows(
    df: DataFrame, layout: Layout, rules: RecodeRules
) -> DataFrame:
    """Drop incomplete rows, recode values, drop unused columns and deduplicate.

    Completeness is checked first, so a missing value in an unused column still drops the row.
    """
    return merge_duplicates(recode(drop_incomplete(df), rules), layout)


@dataclass(frozen=True)
class CleaningResult:
    """The output of cleaning: the source, its materialized distinct rows and the outlier fences.

    ``tally`` holds the source's target column, the ``_usable`` flag and the row count ``n_merged``.
    """

    layout: Layout
    source: DataFrame
    tally: DataFrame
    distinct: DataFrame
    fences: Sequence[Fence]

    @property
    def rows(self) -> DataFrame:
        """The rows that pass every cleaning stage."""
        return self.distinct.filter(is_within_fences(self.fences))

    def stage_counts(self) -> DataFrame:
        """Return row, non-key column and class counts after each of the four cleaning stages."""
        n_source_cols = len(self.source.columns) - 1
        n_model_cols = len(self.layout.modelled)
        n_merged, one = col("n_merged"), lit(1)
        source_stages = array(
            self._stage(1, "read", n_source_cols, n_merged),
            self._stage(2, "complete", n_source_cols, when(col("_usable"), n_merged)),
        )
        distinct_stages = array(
            self._stage(3, "distinct", n_model_cols, one),
            self._stage(4, "inliers", n_model_cols, when(col("_passes"), one)),
        )
        distinct = self.distinct.withColumn("_passes", is_within_fences(self.fences))
        stages = self.tally.agg(source_stages.alias("stages")).union(
            distinct.agg(distinct_stages.alias("stages"))
        )
        return stages.select(inline("stages"))

    def losses(self, group_exprs: Mapping[str, Column]) -> DataFrame:
        """Count the source rows dropped at each stage and the rows retained, per group."""
        key = self.layout.key
        source = self.source.select(
            key,
            is_complete(self.source).alias("_complete"),
            *[column.alias(name) for name, column in group_exprs.items()],
        )
        distinct = self.distinct.select(
            key, is_within_fences(self.fences).alias("_inlier")
        )
        return (
            source.join(distinct, key, "left")
            .groupBy(*group_exprs)
            .agg(
                expr("count(*) AS n_read"),
                expr("count_if(NOT _complete) AS n_incomplete"),
                expr("count_if(_complete AND _inlier IS NULL) AS n_duplicate"),
                expr("count_if(NOT _inlier) AS n_outlier"),
                expr("count_if(_inlier) AS n_kept"),
            )
        )

    def _stage(
        self, stage_no: int, name: str, n_columns: int, n_rows: Column
    ) -> Column:
        def count_rows(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, n_rows)), lit(0))

        return struct(
            lit(stage_no).alias("stage_no"),
            lit(name).alias("stage"),
            count_rows(lit(True)).alias("n_rows"),
            lit(n_columns).alias("n_columns"),
            count_rows(self.layout.is_positive()).alias("n_yes"),
            count_rows(self.layout.is_negative()).alias("n_no"),
        )


def clean(
    df: DataFrame,
    layout: Layout,
    rules: RecodeRules,
    *,
    keep: Sequence[str] | None = None,
    rank_error: float = 0.0,
    tally: bool = False,
) -> CleaningResult:
    """Materialize the distinct rows once and fit the outlier fences on them, column by column.

    ``keep`` lists the columns to retain in addition to the numeric features. It defaults to the
    key, the target and the categorical features. If ``tally`` is set, the same pass also counts
    the incomplete rows, so that the stage counts do not rescan the source.
    """
    if keep is None:
        keep = (layout.key, layout.target, *layout.categorical)
    columns = [*keep, *layout.numeric]
    if tally:
        merged = merge_duplicates(recode(df, rules), layout, usable=is_complete(df))
        required_cols = dict.fromkeys([*columns, layout.target, "_usable", "n_merged"])
        counts = materialize(merged.select(*required_cols))
        distinct = counts.filter("_usable").select(*columns)
    else:
        counts = df.withColumns({"_usable": is_complete(df), "n_merged": lit(1)})
        distinct = materialize(
            prepare_distinct_rows(df, layout, rules).select(*columns)
        )
    fences = sequential_fences(
        distinct.select(*layout.numeric), layout.numeric, rank_error
    )
    return CleaningResult(layout, df, counts, distinct, fences)
