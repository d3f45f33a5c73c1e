"""The ready-made queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    collection,
    exports,
    incidents,
    insights,
    sentiment,
    streams,
    themes,
    warehouse,
)

MODULES = (
    collection,
    exports,
    sentiment,
    insights,
    incidents,
    themes,
    warehouse,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the query modules; each takes a session and a data folder."""
    return {
        name: query
        for module in MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
