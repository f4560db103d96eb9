"""Discover the built-in jobs from the library's ``run_*`` functions."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "etl", "quality", "plans", "reports", "models", "streaming")


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name. Each takes a SparkSession and a source data directory, and returns a DataFrame."""
    modules = [
        import_module(f"tillhouse.{package}.{module_info.name}")
        for package in _PACKAGES
        for module_info in pkgutil.iter_modules(
            import_module(f"tillhouse.{package}").__path__
        )
    ]
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("run_")
    }
