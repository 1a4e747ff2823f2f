"""Discovery of reporting queries and jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline import jobs, learning, plans, sources, streaming

Query = Callable[..., DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all public `(spark, data_dir, ...) -> DataFrame` functions, keyed by name."""
    queries = {}
    for package in (jobs, learning, plans, sources, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query(function):
                    queries[name] = function
    return queries


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]


def _is_query(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation in (DataFrame, "DataFrame")
    )
