"""Discover queries and run them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradecredit import queries
from tradecredit.policy import Policy


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query packages' public functions that take ``spark`` and ``folder`` first."""
    queries_by_name = {}
    for package in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{package.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "folder",
            ]
            if has_query_signature and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def run_query(name: str, spark: SparkSession, folder: str, policy: Policy) -> DataFrame:
    """Run a query by name, passing ``policy`` if the query accepts one."""
    query = discover_queries()[name]
    accepts_policy = "policy" in inspect.signature(query).parameters
    return query(spark, folder, policy) if accepts_policy else query(spark, folder)
