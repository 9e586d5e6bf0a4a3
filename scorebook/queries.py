"""Registry of built-in queries. Each takes a SparkSession and a feed folder, and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("jobs", "streaming", "reports", "quality", "models", "plans")


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"scorebook.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def parameters(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a query's optional parameters and their default values."""
    signature_params = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in signature_params
        if param.default is not param.empty
    }
