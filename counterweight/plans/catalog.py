"""Job registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from counterweight.plans import (
    balancing,
    cleaning,
    evaluation,
    features,
    ingest,
    profiling,
    scoring,
    streams,
    study,
    training,
)

_MODULES = (
    study,
    ingest,
    cleaning,
    profiling,
    balancing,
    features,
    training,
    evaluation,
    scoring,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all plan modules, keyed by name."""
    return discover_jobs(*_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions defined in ``modules`` that take ``(spark, data_dir)`` first."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
