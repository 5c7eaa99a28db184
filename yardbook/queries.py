"""Discovery of the built-in queries that run over a data folder.

Any function in ``PACKAGES`` named ``query_<name>`` takes a session and a data folder and returns
a DataFrame. A ``<name>.sql`` file next to its module defines the same result in DuckDB SQL; it
documents the query and serves as the reference implementation in tests.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "audits",
    "models",
    "operators",
    "plans",
    "players",
    "rosters",
    "sources",
    "streaming",
    "teams",
    "upkeep",
)

_QUERY_PREFIX = "query_"


def discover_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed and sorted by name."""
    queries = {}
    for package in (importlib.import_module(f"yardbook.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith(_QUERY_PREFIX):
                    queries[name.removeprefix(_QUERY_PREFIX)] = function
    return dict(sorted(queries.items()))


def get_sql_definition(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = (
        resources.files(package) / f"{query.__name__.removeprefix(_QUERY_PREFIX)}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
