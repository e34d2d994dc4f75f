"""Catalog of the built-in queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowsieve.graph import queries as graph
from flowsieve.models import queries as models
from flowsieve.operators import queries as operators
from flowsieve.plans import queries as plans
from flowsieve.quality import queries as quality
from flowsieve.sources import queries as sources
from flowsieve.streaming import queries as streaming
from flowsieve.traffic import queries as traffic

type Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find the public functions in the ``queries`` modules that map a session and a data directory to a DataFrame."""
    return {
        name: function
        for module in (
            sources,
            operators,
            plans,
            quality,
            traffic,
            graph,
            models,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
