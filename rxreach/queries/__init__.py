"""Predefined queries over a directory of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

They use the default settings and write job outputs to a new scratch directory. To use other settings or keep a
job's outputs, call the underlying operators and jobs directly.

Where a query can be expressed in plain SQL, the ``<NAME>_SQL`` constant below it holds the DuckDB equivalent. This
reference SQL documents the semantics, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
