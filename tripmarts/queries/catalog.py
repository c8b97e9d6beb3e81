"""Discover the predefined queries and look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmarts.queries import (
    analysis,
    dashboard,
    estimates,
    ingest,
    marts,
    models,
    quality,
    staging,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return, by name, the query modules' public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (
            ingest,
            staging,
            marts,
            dashboard,
            quality,
            updates,
            analysis,
            estimates,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
