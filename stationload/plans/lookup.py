"""Discovery and lookup of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationload import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions with signature `(spark, data_dir)`, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(query).parameters)
            if parameters == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = query
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that defines a query's expected result, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
