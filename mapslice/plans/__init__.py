"""Built-in queries. Each takes ``(spark, data_dir)``, reads the input tables there and returns a flat DataFrame.

Queries that write files or tables put them in a new directory under ``spark.checkpoint.dir`` and derive their result
from that output. To set the destination, area or options, call the underlying job or operator directly.
"""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "areas",
    "building",
    "downloads",
    "exports",
    "mirroring",
    "profiling",
    "replays",
    "selecting",
)
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function in the query :func:`catalog`."""
    _queries[function.__name__] = function
    return function


def catalog() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    for module in _MODULES:
        import_module(f"{__name__}.{module}")
    return dict(sorted(_queries.items()))
