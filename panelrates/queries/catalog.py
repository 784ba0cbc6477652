"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelrates.queries import (
    areas,
    deliveries,
    exploration,
    feeds,
    models,
    predictions,
    profiling,
    rows,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            exploration,
            profiling,
            rows,
            areas,
            models,
            predictions,
            deliveries,
            feeds,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
