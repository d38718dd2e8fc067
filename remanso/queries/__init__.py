"""Predefined queries that run the library's jobs on a folder of retail tables.

Each query is a function that takes `(spark, data_dir)` and returns a DataFrame. Queries that write data
use a new folder under `spark.checkpoint.dir`. If a query has a DuckDB SQL equivalent, it is defined
next to the function as a constant named `<QUERY_NAME>_SQL`.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "streams",
    "windows",
    "lake",
    "tables",
    "catalog",
    "etl",
    "quality",
    "reports",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
