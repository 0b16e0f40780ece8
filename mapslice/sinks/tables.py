"""Writers for plain Parquet result tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from mapslice import files
from mapslice.runtime import run_concurrently


def write_table(rows: DataFrame, path: str, *folder_columns: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it. Fails rather than overwriting an existing path."""
    rows.write.partitionBy(*folder_columns).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each table to ``<name>.parquet`` concurrently, in the layout that the readers expect."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, files.join(out_dir, f"{name}.parquet"))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))
