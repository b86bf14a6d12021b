"""Reference SQL queries that tests compare with the job results.

Queries use the DuckDB dialect and read each table through a view of the same name. In a template,
``$name`` expands to one of the column lists below, or otherwise to ``name.sql`` as a subquery.
The ``parts`` directory holds subqueries shared by multiple queries.
"""

from __future__ import annotations

import re
from pathlib import Path

from counterweight.functions.columns import numeric_columns
from counterweight.plans.questionnaire import (
    ANSWERS,
    CATEGORICAL,
    KEY,
    LAYOUT,
    NUMERIC,
    SCHEMA,
)

_FOLDER = Path(__file__).parent
_NUMBERS = numeric_columns(SCHEMA, exclude=[KEY])
_COLUMN_LISTS = {
    "answers": ANSWERS,
    "numbers": _NUMBERS,
    "texts": [name for name in ANSWERS if name not in _NUMBERS],
    "categorical": CATEGORICAL,
    "numeric": NUMERIC,
    "modelled": LAYOUT.modelled,
    "features": LAYOUT.features,
}


def has_sql(job_name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return (_FOLDER / f"{job_name}.sql").exists()


def render_sql(name: str) -> str:
    """Render the SQL for a job or shared subquery with all placeholders expanded."""
    folder = _FOLDER if has_sql(name) else _FOLDER / "parts"
    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: _expand(match[1]), template)


def _expand(name: str) -> str:
    """Expand a placeholder, e.g. ``$numeric`` to columns or ``$numeric_names`` to a string list."""
    if name in _COLUMN_LISTS:
        return ", ".join(_COLUMN_LISTS[name])
    if name.removesuffix("_names") in _COLUMN_LISTS:
        return str(list(_COLUMN_LISTS[name.removesuffix("_names")]))
    return f"(\n{render_sql(name)})"
