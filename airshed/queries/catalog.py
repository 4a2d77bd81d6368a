"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.queries import (
    cleaning,
    datasets,
    features,
    ingest,
    modelling,
    profiling,
    results,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            cleaning,
            features,
            datasets,
            profiling,
            modelling,
            results,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
