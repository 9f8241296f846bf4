"""Registry of built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("sources", "plans", "quality", "analytics", "streaming", "models")


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [
        importlib.import_module(f"starflow.{package}.jobs") for package in PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
