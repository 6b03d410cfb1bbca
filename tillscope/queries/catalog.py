"""Registry of the predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillscope.queries import (
    customers,
    estimates,
    loading,
    metrics,
    models,
    products,
    quality,
    reviews,
    runs,
    sales,
    streams,
)

_MODULES = (
    metrics,
    runs,
    loading,
    quality,
    reviews,
    sales,
    customers,
    products,
    estimates,
    models,
    streams,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


QUERIES = {
    name: Query(
        function, inspect.getdoc(function), getattr(module, f"{name.upper()}_SQL", None)
    )
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
