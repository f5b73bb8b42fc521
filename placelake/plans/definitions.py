"""Look up the predefined queries and their SQL definitions by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    subpackages = (
        module.name
        for module in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module.ispkg
    )
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_sql_names() -> list[str]:
    """List the names of all SQL definitions, including those used only as dependencies of others."""
    return sorted(path.stem for path in _PLANS_DIR.glob("*/*.sql"))


def build_sql_definition(name: str) -> str:
    """Build a single DuckDB statement over the input tables, including the definition's dependencies as CTEs."""
    sql_paths = {path.stem: path for path in _PLANS_DIR.glob("*/*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_paths and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
