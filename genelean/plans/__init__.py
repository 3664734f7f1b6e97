"""Predefined queries and jobs: functions that take a Spark session and an input table directory.

Plans that write tables also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, ``<NAME>_SQL`` next to the
function is a straightforward DuckDB reference query, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
