"""Registry of named queries: the public ``(spark, folder)`` functions in ``queries`` modules."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

AREAS = ("silver", "gold", "dashboard", "quality", "analytics", "models", "plans")


def get_named_queries(*areas: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions by name for the given areas, defaulting to all areas."""
    modules = (import_module(f"patronage.{area}.queries") for area in areas or AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
