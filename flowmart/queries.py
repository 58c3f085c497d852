"""Finding the ready-made queries: the functions that take a session and a data folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "flowmart.network.queries",
    "flowmart.network.lookups",
    "flowmart.shop.queries",
    "flowmart.shop.lookups",
    "flowmart.plans.queries",
    "flowmart.plans.upkeep",
    "flowmart.streaming.queries",
    "flowmart.models.queries",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the query modules, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith("_")
    }
