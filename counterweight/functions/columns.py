"""Helpers for building expressions over many columns of a wide table.

Expressions are built from SQL strings or a single literal because each Column operation costs a JVM
call. Across forty columns, that overhead exceeds the runtime of many queries.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, from_json, lit
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

# Most answers are Yes or No. Comparing those directly is much faster than a map lookup.
_MAX_DIRECT_COMPARISONS = 2


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def double_sql(value: float) -> str:
    """Format a number as a SQL double that round-trips exactly."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def text_sql(text: str) -> str:
    """Format a string as a SQL literal, escaping all characters outside a safe ASCII subset."""
    return (
        "'"
        + re.sub(r"[^A-Za-z0-9 ,.()+-]", lambda m: f"\\U{ord(m[0]):08x}", text)
        + "'"
    )


def compiled_apart(expression: str) -> str:
    """Wrap a SQL expression so codegen emits a separate method for it. The value is unchanged.

    Whole-stage codegen puts a projection into one method, and the JVM interprets methods over
    8,000 bytes instead of JIT-compiling them, which is several times slower. Repeating the
    expression triggers subexpression elimination, which evaluates it once in a separate method.
    """
    return f"least({expression}, {expression})"


def nested_literal(value: Sequence[Any] | Mapping[str, Any], data_type: str) -> Column:
    """Convert a nested Python value to an array, map or struct that Catalyst constant-folds."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def text_at(values: Sequence[str], index: Column) -> Column:
    """Return the string at a zero-based index of a constant list."""
    return nested_literal(list(values), "array<string>")[index]


def numeric_columns(schema: StructType, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def array_of(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array of the given element type from SQL expressions, preserving their order."""
    elements = ", ".join(
        f"CAST({expression} AS {element_type})" for expression in expressions
    )
    return F.expr(f"CAST(array({elements}) AS array<{element_type}>)")


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def missing_sql(df: DataFrame, name: str) -> str:
    """Return a SQL predicate for null or NaN values. Empty strings do not count as missing."""
    column = quoted(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


def is_complete(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """Return a predicate for rows with no null or NaN in the given columns (all by default)."""
    names = df.columns if columns is None else columns
    return F.expr(
        " AND ".join(f"NOT {missing_sql(df, name)}" for name in names) or "true"
    )


def matching_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in input order."""
    exprs = (
        f"if({condition}, {text_sql(name)}, '')"
        for name, condition in conditions.items()
    )
    return array_remove(array_of(map(compiled_apart, exprs), "string"), "")


def lookup_sql(name: str, mapping: Mapping[str, float], default: float) -> str:
    """Return SQL mapping a string column to numbers, with ``default`` for null or unmapped values.

    The lookup is a linear scan, so list the most frequent keys first.
    """
    entries = [(text_sql(key), double_sql(value)) for key, value in mapping.items()]
    direct = entries[:_MAX_DIRECT_COMPARISONS]
    remaining = entries[_MAX_DIRECT_COMPARISONS:]
    expr = double_sql(default)
    if remaining:
        expr = f"coalesce(map({', '.join(map(', '.join, remaining))})[{quoted(name)}], {expr})"
    if direct:
        cases = " ".join(f"WHEN {key} THEN {value}" for key, value in direct)
        expr = f"CASE {quoted(name)} {cases} ELSE {expr} END"
    return compiled_apart(expr)


def not_in_sql(name: str, values: Iterable[str]) -> str:
    """Return a SQL predicate for non-null strings that are not in ``values``."""
    in_list = ", ".join(map(text_sql, values))
    return (
        f"({quoted(name)} NOT IN ({in_list}))"
        if in_list
        else f"({quoted(name)} IS NOT NULL)"
    )


def min_max_scale_sql(name: str, low: float, high: float) -> str:
    """Return SQL that scales ``[low, high]`` to [0, 1] without clipping.

    All values map to 0.5 if the bounds are equal. Null and NaN always map to null.
    """
    value = number_sql(name)
    if low == high:
        return f"nvl2({value}, 0.5D, NULL)"
    return f"(({value} - {double_sql(low)}) / {double_sql(high - low)})"
