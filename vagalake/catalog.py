"""Query discovery. A query is a public function whose first two parameters are ``spark`` and ``source_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = ("sources", "plans", "reports", "analytics", "models")


def find_queries() -> dict[str, Query]:
    queries = {}
    for package in (
        importlib.import_module(f"{__package__}.{name}") for name in QUERY_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries |= {
                name: function for name, function in functions if _is_query(function)
            }
    return queries


def takes(query: Query, param_name: str) -> bool:
    """Return whether the query has a parameter named ``param_name``."""
    return param_name in inspect.signature(query).parameters


def _is_query(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == [
        "spark",
        "source_dir",
    ] and not function.__name__.startswith("_")
