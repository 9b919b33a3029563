"""Registry of named queries and their SQL specifications."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from billsentry.plans import alerts, estimates, inputs, reports, series, streams, upkeep

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (alerts, inputs, series, upkeep, streams, reports, estimates)
_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in (__package__, *_QUERY_MODULES)
    for file in resources.files(package).iterdir()
    if file.name.endswith(".sql")
}

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def load_sql_specifications() -> dict[str, str]:
    """Return the :func:`build_statement` result for each query with a SQL file, keyed by name."""
    return {
        name: build_statement(_load_sql(name)) for name in QUERIES if name in _SQL_FILES
    }


def build_statement(sql: str) -> str:
    """Wrap a query in a self-contained DuckDB statement over the raw tables.

    The query can reference the typed relations in ``typed_tables.sql`` and include another SQL file
    as a subquery with ``${name}``.
    """
    return f"{_load_sql('typed_tables')}SELECT * FROM (\n{_expand_includes(sql)})"


def _load_sql(name: str) -> str:
    return _expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def _expand_includes(sql: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: _load_subquery(match[1]), sql)


def _load_subquery(name: str) -> str:
    return f"(\n{_load_sql(name)})"
