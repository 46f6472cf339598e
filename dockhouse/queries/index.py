"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockhouse.queries import (
    feeds,
    history,
    loading,
    maintenance,
    orders,
    ridership,
    trips,
    uploads,
    weather,
)

_MODULES = (
    loading,
    uploads,
    weather,
    ridership,
    trips,
    orders,
    maintenance,
    history,
    feeds,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
