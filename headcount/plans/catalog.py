"""Look up the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from headcount import plans

_HELPER_MODULES = ("catalog", "common", "common_sql")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in this package's query modules, keyed by name."""
    module_names = [
        module_info.name for module_info in pkgutil.iter_modules(plans.__path__)
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{n}")
        for n in module_names
        if n not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
