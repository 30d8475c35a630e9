"""Registry for looking up queries by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from redletter.queries import (
    cleaning,
    corrections,
    dashboards,
    deliveries,
    orders,
    patterns,
    places,
    predictions,
    quality,
    streams,
    warehouse,
)

_MODULES = (
    deliveries,
    cleaning,
    warehouse,
    quality,
    corrections,
    streams,
    dashboards,
    places,
    patterns,
    orders,
    predictions,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
