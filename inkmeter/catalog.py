"""Discover analyses and jobs by name, for the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def _is_public_query(name: str, func: Callable) -> bool:
    signature = inspect.signature(func)
    has_query_params = list(signature.parameters)[:3] == [
        "spark",
        "data_dir",
        "settings",
    ]
    return (
        has_query_params
        and signature.return_annotation is DataFrame
        and not name.startswith("_")
    )


def _discover_queries(*packages: str) -> dict[str, Query]:
    """Find the public functions that take ``(spark, data_dir, settings, ...)`` and return a DataFrame."""
    queries = {}
    for package in map(importlib.import_module, packages):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries.update(
                (name, func) for name, func in functions if _is_public_query(name, func)
            )
    return {
        name: query
        for name, query in sorted(queries.items())
        if query.__module__.startswith(packages)
    }


def get_analyses() -> dict[str, Query]:
    """Return the queries that only compute a result, keyed by name."""
    return _discover_queries("inkmeter.plans", "inkmeter.models")


def jobs() -> dict[str, Query]:
    """Return the queries that write to an output directory, keyed by name."""
    return _discover_queries("inkmeter.jobs", "inkmeter.streaming")


def get_query_description(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0].replace("``", "")
