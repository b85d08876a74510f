"""Discover the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.plans import (
    archive,
    climate,
    fetching,
    ingest,
    load,
    monitors,
    planning,
    report,
    topic,
    upkeep,
)

MODULES = (
    planning,
    fetching,
    ingest,
    topic,
    load,
    monitors,
    archive,
    upkeep,
    report,
    climate,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
