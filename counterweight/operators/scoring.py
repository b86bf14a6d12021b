"""Score rows with saved logistic models whose terms include vocabularies and scaling bounds.

A saved model compiles to a column expression, so scoring needs no join, shuffle or Python worker
and works on both batch and streaming input. Models that are too numerous or too large to inline
stay in their table and are joined to the rows' feature values, with the same results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    isnull,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sort_array,
    when,
)

from counterweight.functions.columns import (
    array_of,
    nested_literal,
    double_sql,
    is_complete,
    lookup_sql,
    min_max_scale_sql,
    number_sql,
    quoted,
    text_at,
)
from counterweight.layout import Layout
from counterweight.operators.logistic import INTERCEPT, prediction, sigmoid
from counterweight.operators.lookups import salted_join
from counterweight.workspace import collect_if_inlinable, join_summary, materialize

# Limits on the total term count and the size per term for inlining models into the query.
INLINE_TERMS = 500
INLINE_TERM_BYTES = 20_000


@dataclass(frozen=True)
class Term:
    """A feature's coefficient, with its category vocabulary or min-max scaling bounds."""

    coefficient: float
    answers: Sequence[str] = ()
    scale_min: float = 0.0
    scale_max: float = 1.0


@dataclass(frozen=True)
class SavedModel:
    """A named logistic model with one term per layout feature, in the model's term order."""

    name: str
    layout: Layout
    intercept: float
    terms: dict[str, Term]

    def coefficients(self) -> list[tuple[str, float]]:
        """Return ``(name, coefficient)`` pairs in term order, starting with the intercept."""
        feature_coefficients = (
            (name, term.coefficient) for name, term in self.terms.items()
        )
        return [(INTERCEPT, self.intercept), *feature_coefficients]

    def values(self) -> list[str]:
        """Return a SQL expression for each term's encoded feature value.

        Categories map to their vocabulary index, or to the vocabulary size if null or unseen.
        Numeric features are min-max scaled without clipping.
        """
        exprs = []
        for name, term in self.terms.items():
            if name in self.layout.categorical:
                category_indices = {
                    category: i for i, category in enumerate(term.answers)
                }
                exprs.append(
                    lookup_sql(name, category_indices, default=len(category_indices))
                )
            else:
                exprs.append(min_max_scale_sql(name, term.scale_min, term.scale_max))
        return exprs

    def contributions(self) -> list[str]:
        """Return a SQL expression for each term's contribution to the log odds."""
        pairs = zip(self.terms.values(), self.values(), strict=True)
        return [f"{double_sql(term.coefficient)} * {value}" for term, value in pairs]

    def probability(self) -> Column:
        """Return the positive-class probability, or null if a numeric feature is missing."""
        return sigmoid(
            F.expr(" + ".join([double_sql(self.intercept), *self.contributions()]))
        )


@dataclass(frozen=True)
class ModelTable:
    """Models backed by a DataFrame of terms. Iteration loads them lazily onto the driver."""

    terms: DataFrame
    layout: Layout

    def __iter__(self) -> Iterator[SavedModel]:
        return _models_from_rows(
            self.terms.orderBy("model_name").toLocalIterator(), self.layout
        )

    def term_values(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return ``(id_col, model_name, term, coefficient, x)`` for every row and term."""
        layout = self.layout
        categories = array_of(map(quoted, layout.categorical), "string")
        numeric_exprs = ["NULL"] * len(layout.categorical) + [
            *map(number_sql, layout.numeric),
            "1",
        ]
        unpivoted = df.select(
            id_col,
            nested_literal([*layout.features, INTERCEPT], "array<string>").alias(
                "term"
            ),
            categories.alias("answer"),
            array_of(numeric_exprs, "double").alias("number"),
        ).select(id_col, inline(arrays_zip("term", "answer", "number")))
        category_index = F.expr(
            "coalesce(nullif(array_position(answers, answer), 0) - 1, size(answers))"
        )
        scaled = F.expr(
            "coalesce(try_divide(number - scale_min, scale_max - scale_min), 0.5D)"
        )
        feature_value = when(isnull("number"), category_index).otherwise(scaled)
        x = when(col("term") == INTERCEPT, 1.0).otherwise(feature_value)
        joined = salted_join(unpivoted, self.terms, ["term"], id_col)
        return joined.select(id_col, "model_name", "term", "coefficient", x.alias("x"))


Models = Sequence[SavedModel] | ModelTable


def models_from_table(terms: DataFrame, layout: Layout) -> Models:
    """Load models, ordered by name, from a table with one row per model and term."""
    rows = collect_if_inlinable(terms, INLINE_TERMS, INLINE_TERM_BYTES)
    if rows is None:
        return ModelTable(terms, layout)
    return list(_models_from_rows(sorted(rows, key=lambda row: row.model_name), layout))


def load_model(terms: DataFrame, layout: Layout, name: str) -> SavedModel:
    """Load one model by name without collecting the rest of the terms table."""
    return _model_from_rows(
        name, terms.filter(col("model_name") == name).collect(), layout
    )


def probabilities(models: Sequence[SavedModel]) -> Column:
    """Return the ``probabilities`` array column, with one probability per model."""
    model_probabilities = array(*[model.probability() for model in models])
    return model_probabilities.cast("array<double>").alias("probabilities")


def explode_model_scores(df: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Explode ``probabilities`` into one row per model.

    Adds ``model_name``, ``probability`` and ``prediction``, and drops rows with a null probability.
    """
    # posexplode_outer stops the optimizer from inferring a filter that recomputes the scores.
    exploded = df.select(
        "*", posexplode_outer("probabilities").alias("_model", "probability")
    )
    model_name = text_at([model.name for model in models], col("_model")).alias(
        "model_name"
    )
    scored = exploded.filter("probability IS NOT NULL").select(
        "*", model_name, prediction()
    )
    return scored.drop("probabilities", "_model")


def score(df: DataFrame, models: Models) -> DataFrame:
    """Score each row with every model, skipping rows with missing numeric features.

    The output has the same format as :func:`explode_model_scores`.
    """
    if not isinstance(models, ModelTable):
        return explode_model_scores(df.select("*", probabilities(models)), models)
    complete_rows = df.filter(is_complete(df, models.layout.numeric))
    # Materialize the generated row IDs so they stay stable across task retries.
    indexed_rows = materialize(
        complete_rows.withColumn("_row", monotonically_increasing_id())
    )
    probability = sigmoid(F.expr("sum(coefficient * x)")).alias("probability")
    scores = (
        models.term_values(indexed_rows, "_row")
        .groupBy("_row", "model_name")
        .agg(probability)
    )
    return indexed_rows.join(scores, "_row").drop("_row").select("*", prediction())


def attributions(df: DataFrame, models: Models, layout: Layout) -> DataFrame:
    """Compute Shapley values, in log odds, for each model and row with no missing numeric features.

    Features are assumed to be independent, so ``attribution`` is the coefficient times the
    difference between the row's value and the feature's ``mean_value`` over those rows.
    """
    complete_rows = df.filter(is_complete(df, layout.numeric))
    join_keys = ["model_name", "term"]
    if isinstance(models, ModelTable):
        values = models.term_values(complete_rows, layout.key).filter(
            col("term") != INTERCEPT
        )
    else:
        term_records = [
            {"model_name": model.name, "term": name, "coefficient": term.coefficient}
            for model in models
            for name, term in model.terms.items()
        ]
        schema = "array<struct<model_name: string, term: string, coefficient: double>>"
        value_array = array_of(
            (value for model in models for value in model.values()), "double"
        )
        exploded = complete_rows.select(layout.key, value_array.alias("values")).select(
            layout.key, posexplode_outer("values").alias("place", "x")
        )
        values = exploded.dropna(subset="place").withColumn(
            "of", nested_literal(term_records, schema)[exploded.place]
        )
        values = values.select(layout.key, "of.*", "x")
    # Use the exact value as the mean of a constant feature to avoid floating-point error in avg().
    mean = F.expr("if(min(x) = max(x), min(x), avg(x)) AS mean_value")
    return join_summary(values, values.groupBy(*join_keys).agg(mean), join_keys).select(
        "model_name",
        layout.key,
        col("term").alias("feature"),
        "mean_value",
        F.expr("coefficient * (x - mean_value) AS attribution"),
    )


def top_contributions(df: DataFrame, model: SavedModel, how_many: int) -> DataFrame:
    """Find the features with the largest log-odds contributions for each row predicted positive.

    Returns ``(key, rank, feature, contribution, probability)``. Ties are broken by term order.
    """
    layout = model.layout
    scored = df.select(
        layout.key,
        model.probability().alias("probability"),
        array_of((f"-({expr})" for expr in model.contributions()), "double").alias(
            "negated"
        ),
        nested_literal(list(range(len(model.terms))), "array<int>").alias("term"),
    )
    sorted_terms = sort_array(arrays_zip("negated", "term"))
    # Other rows get a null array, which posexplode drops. A filter would recompute every score.
    top_terms = when(prediction() == 1, F.slice(sorted_terms, 1, how_many))
    return scored.select("*", posexplode(top_terms).alias("place", "entry")).select(
        layout.key,
        (col("place") + 1).alias("rank"),
        text_at(list(model.terms), col("entry.term")).alias("feature"),
        (0.0 - col("entry.negated")).alias("contribution"),
        "probability",
    )


def _models_from_rows(
    rows_sorted_by_model: Iterable[Row], layout: Layout
) -> Iterator[SavedModel]:
    for name, term_rows in groupby(rows_sorted_by_model, lambda row: row.model_name):
        yield _model_from_rows(name, term_rows, layout)


def _model_from_rows(name: str, term_rows: Iterable[Row], layout: Layout) -> SavedModel:
    rows_by_term = {
        row.term: row for row in sorted(term_rows, key=lambda row: row.term_id)
    }
    mismatched = {INTERCEPT, *layout.features}.symmetric_difference(rows_by_term)
    if mismatched:
        raise ValueError(
            f"model {name} has missing or unknown terms: {sorted(mismatched)}"
        )
    terms = {
        term: Term(row.coefficient, row.answers, row.scale_min, row.scale_max)
        for term, row in rows_by_term.items()
        if term != INTERCEPT
    }
    return SavedModel(name, layout, rows_by_term[INTERCEPT].coefficient, terms)
