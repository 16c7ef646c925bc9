"""Predefined queries that take a SparkSession and a raw table directory and return a DataFrame.

Queries run the models, reports and plans with the default periods. A query that loads a table
writes to its own scratch warehouse and returns the stored rows. `sql/` holds independent DuckDB
reference implementations, one file per query, and the tests compare the two sets of results.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from stratafold.plans.rebuild import Periods

PERIODS = Periods()


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the reference SQL of each query that has one, keyed by query name."""
    sql_files = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }
