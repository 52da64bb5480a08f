"""Query discovery and lookup by name.

A query is a function ``query_<name>(spark, store_dir)`` that returns a DataFrame without modifying
the store. Some queries also accept an ``as_of`` date or a ``period``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_PREFIX = "query_"
_QUERY_PACKAGES = ("analytics", "models", "plans", "sources", "streaming")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name.removeprefix(_QUERY_PREFIX): function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_QUERY_PREFIX) and function.__module__ == module.__name__
    }


def discover_queries() -> dict[str, Query]:
    """Return all training store queries, keyed by name in alphabetical order."""
    queries = {}
    for package_name in _QUERY_PACKAGES:
        package = importlib.import_module(f"stridelake.{package_name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return dict(sorted(queries.items()))


def read_reference_sql(query: Query) -> str | None:
    """Read a query's DuckDB reference SQL from its module's directory, or return None if absent."""
    sql_path = Path(inspect.getfile(query)).with_name(
        f"{query.__name__.removeprefix(_QUERY_PREFIX)}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
