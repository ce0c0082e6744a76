"""Predefined jobs and reports over a folder of Parquet tables.

Every query takes ``(spark, data_dir)``. Queries that write use their own temporary lake in the
shared scratch folder and never modify ``data_dir``. Where the result can be expressed in SQL,
an equivalent DuckDB query is defined next to the function and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and name[0] != "_"
                and member.__annotations__["return"] is DataFrame
            ):
                queries[name] = member
    return queries
