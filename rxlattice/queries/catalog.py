"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxlattice.queries import (
    cleaning,
    files,
    graph,
    mentions,
    predictions,
    sales,
    streams,
    updates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in this package that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            files,
            cleaning,
            mentions,
            graph,
            updates,
            sales,
            streams,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
