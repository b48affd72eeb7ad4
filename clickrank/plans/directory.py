"""Registry of queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickrank.plans import (
    application,
    comparison,
    content,
    keywords,
    preparation,
    ranking,
    reading,
    site,
    streams,
    text,
)

QUERY_MODULES = (
    preparation,
    text,
    reading,
    content,
    ranking,
    keywords,
    comparison,
    application,
    site,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
