"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airshed.plans import (
    forecasts,
    ingest,
    quality,
    reports,
    series,
    spatial,
    stations,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    ingest,
    quality,
    warehouse,
    reports,
    series,
    spatial,
    stations,
    streams,
    forecasts,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
