"""Predefined jobs over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

A plan only orchestrates: it reads its tables, passes them to the operators and jobs, and returns the result.
Plans that write data use a new warehouse in the session's shared directory. Where a plan can be expressed in
SQL, `sql/<plan>.sql` contains the equivalent DuckDB query, and the tests compare the two results.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

_PLAN_MODULES = "ingest streams views facts dashboard quality exports delivery reliability signals enrichment".split()


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in _PLAN_MODULES
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
