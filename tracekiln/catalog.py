"""Catalog of named queries and the reference SQL available for most of them.

A named query is a function in a `queries` module that takes a SparkSession and a data directory.
Its reference SQL lives in the adjacent `sql` directory. The SQL targets DuckDB, favors simplicity
over scalability, and is the specification the Spark jobs are tested against. `$salt` is a
placeholder for the masking salt.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "plans", "quality", "analytics", "streaming", "models")
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    modules = (import_module(f"tracekiln.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(salt: str) -> dict[str, str]:
    """Return a self-contained statement for each named query that has reference SQL."""
    files = _load_sql_files()
    return {
        name: resolve_sql_dependencies(files[name], salt)
        for name in named_queries()
        if name in files
    }


def resolve_sql_dependencies(query: str, salt: str) -> str:
    """Inline the SQL files in the query's `-- Uses:` line as CTEs and substitute `$salt`."""
    files, ctes = _load_sql_files(), {}

    def collect_ctes(sql: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
            if name not in ctes:
                collect_ctes(files[name])
                ctes[name] = f"{name} AS (\n{files[name]})"

    collect_ctes(query)
    statement = (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )
    return statement.replace("$salt", "'" + salt.replace("'", "''") + "'")


def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
