"""Predefined queries over a directory of tables.

Each query takes ``(spark, data_dir)``, uses default settings and returns a DataFrame. Any tables,
models or reports that the underlying job writes go to a new directory under
``spark.checkpoint.dir``. For streaming jobs, the input table is replayed as a stream.

``sql/`` contains equivalent queries in plain DuckDB SQL, as an executable specification.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [import_module(info.name) for info in module_infos if not info.ispkg]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
