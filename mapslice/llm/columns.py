"""Helpers for adding derived columns alongside a caller's existing columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform

from mapslice.operators.ranking import number_rows


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def look_up(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` column (null-safe), adding the match as the struct ``name``."""
    packed_df = lookup_df.select(struct("*").alias(name))
    return df.join(packed_df, join_key.eqNullSafe(col(name)["key"]), "left")


def add_group_row_number(df: DataFrame, group_key: Column, name: str) -> DataFrame:
    """Number the rows of each group from 1 in arbitrary order, without shuffling a whole group to one partition."""
    packed_df = df.select(struct("*").alias("row"), group_key.alias("tie"))
    return number_rows(packed_df, ["tie"], [], "number").select(
        "row.*", col("number").alias(name)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Spark would otherwise recompute it per lambda call."""
    return transform(array(value), lambda x: body(x))[0]
