"""Codegen-friendly array helpers. Spark evaluates higher-order functions and their inputs in interpreted mode."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, flatten, greatest, lit, size, when

from mapslice.functions.text import sql_string


def string_array(values: Iterable[str]) -> Column:
    return expr(f"array({', '.join(map(sql_string, values))})")


def array_where(cases: Iterable[tuple[Column, Column | str | int]]) -> Column:
    """Build an array from ``(condition, value)`` pairs, keeping the values whose condition is true."""
    empty_array = array()
    case_arrays = (
        when(condition, array(lit(value))).otherwise(empty_array)
        for condition, value in cases
    )
    return flatten(array(empty_array, *case_arrays))


def size_or_zero(collection: Column | str) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return greatest(size(collection), lit(0))
