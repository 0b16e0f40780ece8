"""A container and helpers for the raw node, way and relation tables."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode

from mapslice import schema
from mapslice.runtime import of_datasets, union_all

# Ids are unique only within a dataset and element type: datasets overlap, and ids are reused across types.
KEY = ["dataset", "id"]
TYPED_KEY = ["dataset", "element_type", "id"]
# Keys for large joins and aggregations. Spark sorts fast only on the leading column, and dataset has low cardinality.
BY_ID = ["id", "dataset"]
BY_REF = ["ref", "dataset"]


def filter_by_element_type(df: DataFrame, element_type: str) -> DataFrame:
    return df.where(col("element_type") == element_type)


class Elements(NamedTuple):
    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    @classmethod
    def split(cls, df: DataFrame) -> "Elements":
        """Split a DataFrame by ``element_type``, selecting the columns in each type's schema."""
        return cls(
            *(
                filter_by_element_type(df, kind).select(*schema.element_fields(kind))
                for kind in schema.ELEMENT_TYPES
            )
        )

    def stacked(self) -> DataFrame:
        """Union the three tables with an ``element_type`` column; columns that a type lacks are null."""
        return union_all(
            self.each(lambda kind, table: table.withColumn("element_type", lit(kind)))
        )

    def each(self, transform: Callable[[str, DataFrame], DataFrame]) -> "Elements":
        """Apply ``transform(element_type, table)`` to each of the three tables."""
        return Elements(*map(transform, schema.ELEMENT_TYPES, self))

    def where(self, condition: Column | str) -> "Elements":
        return self.each(lambda _, table: table.where(condition))

    def of_datasets(self, datasets: Collection[str]) -> "Elements":
        return self.each(lambda _, table: of_datasets(table, datasets))

    def only(self, keys: DataFrame) -> "Elements":
        """Keep the elements that match ``keys`` on ``(dataset, element_type, id)``, using a semi join."""
        return self.each(
            lambda kind, table: _filter_by_keys(
                table, filter_by_element_type(keys, kind), "left_semi"
            )
        )

    def without(self, keys: DataFrame) -> "Elements":
        """Drop the elements that match ``keys`` on ``(dataset, element_type, id)``, using an anti join."""
        return self.each(
            lambda kind, table: _filter_by_keys(
                table, filter_by_element_type(keys, kind), "left_anti"
            )
        )


def _filter_by_keys(table: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    non_key_cols = (f"`{name}`" for name in table.columns if name not in KEY)
    return table.join(keys.select(KEY), BY_ID, how).select(*KEY, *non_key_cols)


def explode_way_nodes(ways: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode ways into one row per node reference: ``dataset``, ``id``, zero-based ``position`` and ``ref``."""
    return ways.select(*KEY, *extra_cols, posexplode("nodes").alias("position", "ref"))


def explode_relation_members(
    relations: DataFrame, member_type: str | None = None
) -> DataFrame:
    """Explode members, optionally of one type, into ``dataset``, ``id``, ``position``, ``ref_type`` and ``ref``."""
    members = (
        relations.select(*KEY, posexplode("members").alias("position", "member"))
        .selectExpr("*", "member.type AS ref_type", "member.ref AS ref")
        .drop("member")
    )
    return (
        members
        if member_type is None
        else members.where(col("ref_type") == member_type)
    )


def key_by_ref(elements: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Key elements by ``(dataset, ref)`` for joining to exploded way nodes or relation members."""
    return elements.select("dataset", col("id").alias("ref"), *extra_cols)
