"""Discovery of the library's queries: public functions that take a SparkSession and a data directory."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "changes",
    "streaming",
    "reports",
    "network",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    queries = {}
    for package in PACKAGES:
        package_path = import_module(f"reelmart.{package}").__path__
        for module_info in pkgutil.iter_modules(package_path, f"reelmart.{package}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
