"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallygram.plans import (
    corpus,
    estimates,
    formats,
    forum,
    ingestion,
    merges,
    models,
    names,
    reports,
    search,
    steps,
    storage,
    streams,
)

QueryFunction = Callable[..., DataFrame]

QUERY_MODULES = (
    reports,
    ingestion,
    merges,
    storage,
    corpus,
    search,
    names,
    forum,
    streams,
    estimates,
    models,
    formats,
    steps,
)


def discover_queries() -> dict[str, QueryFunction]:
    """Return all public functions in the query modules annotated to return a DataFrame, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and member.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }


def get_reference_sql(query: QueryFunction) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
