"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that produce output write it to a new directory under ``spark.checkpoint.dir``; to choose the
location, call the underlying job in :mod:`shelfwatch.plans` or :mod:`shelfwatch.streaming`. Modules ending in
``_sql`` hold the equivalent DuckDB SQL, and the tests compare the results of the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.queries import (
    files,
    listings,
    models,
    offers,
    pages,
    statements,
    streams,
    vacancies,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            pages,
            files,
            listings,
            offers,
            vacancies,
            models,
            streams,
            statements,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
