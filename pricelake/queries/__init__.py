"""Predefined queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries never modify the dataset; any writes go to a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricelake.queries import (
    flattening,
    ingestion,
    layers,
    learning,
    markets,
    metrics,
    quality,
    quotes,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    flattening,
    metrics,
    layers,
    streams,
    quality,
    quotes,
    markets,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
