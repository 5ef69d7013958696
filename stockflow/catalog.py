"""Registry of named queries: the public functions of each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "sources",
    "maintenance",
    "quality",
    "analytics",
    "streaming",
    "models",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return query functions by name. Each takes a SparkSession and the input table directory."""
    modules = [
        import_module(f"stockflow.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
