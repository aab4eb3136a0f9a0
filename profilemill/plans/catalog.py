"""Registry of predefined queries, looked up by name from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from profilemill.plans import (
    editor,
    ingest,
    pictures,
    producer,
    scoring,
    topic,
    training,
    vectors,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            producer,
            topic,
            ingest,
            editor,
            pictures,
            training,
            scoring,
            vectors,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    queries = all_queries()
    if name not in queries:
        raise LookupError(
            f"there is no query '{name}'; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]
