"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetloom.analytics import queries as analytics
from fleetloom.models import queries as models
from fleetloom.monitoring import queries as monitoring
from fleetloom.plans import queries as plans
from fleetloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of each registered ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (plans, streaming, monitoring, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
