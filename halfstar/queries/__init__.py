"""Predefined analyses of the service's stored tables, using the default parameters.

Each takes `(spark, data_dir)` and returns a DataFrame. Analyses that run a job write its outputs to
scratch space; call the job in `halfstar.plans` or `halfstar.streaming` directly to persist them.

The `*_sql` modules contain the equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = ("deliveries", "profiling", "holdouts", "tuning", "study", "serving", "live")


def discover_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
