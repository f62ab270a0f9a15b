"""Discovery of built-in jobs: functions that take a SparkSession and a directory of source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "maintenance",
    "exports",
    "quality",
    "reports",
    "operations",
    "streaming",
    "network",
    "estimates",
    "models",
)


def discover_jobs() -> dict[str, Job]:
    """Return the jobs defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"skyledger.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
