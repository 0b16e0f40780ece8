"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mapslice.sources.tables import SCHEMAS, table_path


def collect_rows(result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple):
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return (
        [isinstance(value, float) for value in row],
        non_floats,
        [round(v, 4) for v in row if isinstance(v, float)],
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected) -> None:
    actual, expected = sorted(collect_rows(actual), key=_sort_key), sorted(
        collect_rows(expected), key=_sort_key
    )
    if len(actual) == len(expected) and all(
        len(a) == len(b) and all(map(_values_equal, a, b))
        for a, b in zip(actual, expected)
    ):
        return
    actual_counts, expected_counts = (
        Counter(
            tuple(float(f"{v:.7g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )
        for rows in (actual, expected)
    )
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)}; unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return conn.sql(statement).to_arrow_table()
