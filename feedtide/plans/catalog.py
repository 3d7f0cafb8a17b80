"""Discover named queries and load their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    subpackages = (
        info.name for info in pkgutil.iter_modules([str(_PLANS_DIR)]) if info.ispkg
    )
    modules = (
        importlib.import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_query_sql(query: Query) -> str | None:
    """Load the DuckDB SQL from the adjacent file named after ``query``, or return None if it does not exist."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    """Read a SQL file, recursively replacing each ``${name}`` with the matching CTEs from ``shared_sql``."""
    sql = path.read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_PLANS_DIR / "shared_sql" / f"{match[1]}.sql"),
        sql,
    )
