"""Reader for user-supplied region, country and province boundaries."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    get,
    lit,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, StructType

from mapslice import schema
from mapslice.functions import geometry
from mapslice.runtime import stage, union_all
from mapslice.sources.wkb import from_wkb

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoundaryTable:
    """Source DataFrame and column mapping for the boundaries of one level.

    The geometry column may hold a geometry, an array of geometries, or WKB, in longitude and latitude. Only the
    geometry and name columns are required. Without a ``country_field``, provinces are identified by name alone.
    IDs come from ``id_field``, which defaults to ``boundary_id``. If that column is missing or not of an integer
    type, deterministic IDs are generated.
    """

    rows: DataFrame
    name_field: str = "name"
    country_field: str | None = None
    id_field: str | None = None
    geometry_field: str = "the_geom"

    def __post_init__(self):
        for field in filter(
            None,
            (self.name_field, self.country_field, self.id_field, self.geometry_field),
        ):
            schema.validate_choice(field, self.rows.columns, "boundary field")


def read_boundaries(tables: Mapping[str, BoundaryTable]) -> DataFrame:
    """Normalize the per-level tables to a common schema, union them and apply :func:`with_shapes`."""

    def normalize_table(level: str, table: BoundaryTable) -> DataFrame:
        column_types = {field.name: field.dataType for field in table.rows.schema}
        geometries = col(table.geometry_field)
        if isinstance(column_types[table.geometry_field], BinaryType):
            geometries = from_wkb(geometries)
        elif isinstance(column_types[table.geometry_field], StructType):
            geometries = array_compact(array(geometries))
        id_field = table.id_field or "boundary_id"
        df = table.rows.select(
            (col(id_field) if id_field in column_types else lit("")).alias(
                "boundary_id"
            ),
            lit(schema.validate_choice(level, schema.LEVELS, "level")).alias(
                "area_level"
            ),
            col(table.name_field).cast("string").alias("name"),
            (col(table.country_field) if table.country_field else lit(None))
            .cast("string")
            .alias("country"),
            lit(bool(table.country_field)).alias("has_country_field"),
            geometries.alias("the_geom"),
        )
        if isinstance(column_types.get(id_field), IntegralType):
            return df.withColumn("boundary_id", col("boundary_id").cast("bigint"))
        return stage(
            df.withColumn("boundary_id", xxhash64("*")).dropDuplicates(["boundary_id"]),
            "boundaries",
        )

    return with_shapes(
        union_all(normalize_table(level, table) for level, table in tables.items())
    )


def with_shapes(boundaries: DataFrame) -> DataFrame:
    """Replace the geometry collection ``the_geom`` with ``geom``, a multipolygon of its pieces with positive area.

    Points, lines and zero-area polygons are dropped and counted in ``n_dropped``. Adjacent or overlapping pieces are
    left as is: the spatial joins treat a shape as the union of its pieces, so no dissolve is needed.
    """
    polygons = expr(
        "flatten(filter(the_geom, member -> member.kind = 'polygon').pieces)"
    )
    valid_polygons = coalesce(
        F.filter(polygons, lambda piece: geometry.ring_area(get(piece, 0)) > 0), array()
    )
    return (
        boundaries.withColumn("geom", geometry.make_geometry("polygon", valid_polygons))
        .withColumn(
            "n_dropped",
            expr("greatest(size(flatten(the_geom.pieces)), 0) - size(geom.pieces)"),
        )
        .drop("the_geom")
    )


def report_empty_shapes(boundaries: DataFrame) -> int:
    """Log a warning for each boundary with an empty geometry, which matches no features, and return the count."""
    empty_boundaries = boundaries.where("size(geom.pieces) = 0").select(
        "area_level", "name", "boundary_id"
    )
    n_empty = 0
    for n_empty, row in enumerate(empty_boundaries.toLocalIterator(), 1):
        log.warning("the %s %r with id %s has an empty shape and selects nothing", *row)
    return n_empty
