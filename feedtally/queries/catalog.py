"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedtally.queries import (
    comparisons,
    estimates,
    incremental,
    loading,
    names,
    predictions,
    reports,
    streams,
    vulnerabilities,
)

_MODULES = (
    loading,
    reports,
    comparisons,
    names,
    vulnerabilities,
    incremental,
    streams,
    estimates,
    predictions,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
