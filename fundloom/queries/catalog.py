"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundloom.queries import (
    dashboard,
    feeds,
    loads,
    metrics,
    models,
    research,
    series,
    warehouse,
)
from fundloom.sources.inputs import Tables

Query = Callable[[SparkSession, Tables], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            loads,
            metrics,
            series,
            warehouse,
            dashboard,
            research,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
