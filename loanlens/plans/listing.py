"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import (
    exploration,
    features,
    maintenance,
    models,
    monitoring,
    portfolio,
    quality,
    storage,
    streams,
)

_QUERY_MODULES = (
    storage,
    quality,
    maintenance,
    exploration,
    portfolio,
    features,
    models,
    monitoring,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }
