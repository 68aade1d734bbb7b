"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that run a job use a fresh scratch lake and return the output read back from it. Each module
has a companion ``NAME_sql`` module with equivalent DuckDB SQL for independent validation.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all functions in this package that take ``spark`` and ``data_dir``, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
