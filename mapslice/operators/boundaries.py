"""Select boundaries by name and derive the names of their extracts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lower, size, when

from mapslice import schema
from mapslice.functions import geometry
from mapslice.functions.text import matches_ilike, slugify

EXTRACT_KEY = ["area_level", "area_name", "area_country"]


def is_named(level: str, name: str | None = None, country: str | None = None) -> Column:
    """Return whether a boundary is at ``level`` and matches the patterns (whole name, case-insensitive).

    ``country`` disambiguates provinces with the same name; if omitted, all of them match. Other levels ignore it.
    """
    condition = col("area_level") == schema.validate_choice(
        level, schema.LEVELS, "level"
    )
    if name is not None:
        condition &= matches_ilike(col("name"), name)
    if country is not None and level == "province":
        condition &= matches_ilike(col("country"), country)
    return condition


def select_boundaries(
    boundaries: DataFrame,
    level: str,
    name: str | None = None,
    country: str | None = None,
) -> DataFrame:
    return boundaries.where(is_named(level, name, country))


def list_geographies(boundaries: DataFrame) -> DataFrame:
    """List the distinct exportable names at each level in their original spelling, with the country for provinces."""
    country = when(col("area_level") == "province", col("country")).alias("country")
    return (
        boundaries.where("name IS NOT NULL")
        .select("area_level", "name", country)
        .distinct()
    )


def _is_keyed_by_country(boundaries: DataFrame) -> Column:
    """Return whether the extract key includes the country: true for provinces unless their table lacks that field."""
    is_province = col("area_level") == "province"
    return (
        is_province & col("has_country_field")
        if "has_country_field" in boundaries.columns
        else is_province
    )


def with_extract_key(boundaries: DataFrame) -> DataFrame:
    """Add the lower-cased grouping keys ``area_name`` and ``area_country``, dropping boundaries with a null key."""
    country = when(_is_keyed_by_country(boundaries), lower("country")).otherwise("")
    return boundaries.withColumns(
        {"area_name": lower("name"), "area_country": country}
    ).dropna(subset=EXTRACT_KEY)


def list_extracts(boundaries: DataFrame) -> DataFrame:
    """Return one row per area in a batch export, with its directory (``area_country``) and file name (``stem``).

    An extract is ``refused`` if its path collides with another, has an empty stem, or escapes the output directory.
    """
    stem = when(
        _is_keyed_by_country(boundaries),
        concat_ws("_", slugify("area_country"), slugify("area_name")),
    )
    folder = col("area_country")
    is_duplicate = (
        count("*").over(Window.partitionBy("area_level", "area_country", "stem")) > 1
    )
    return (
        with_extract_key(boundaries)
        .groupBy(*EXTRACT_KEY, stem.otherwise(slugify("area_name")).alias("stem"))
        .agg(
            count("*").cast("int").alias("n_boundaries"),
            F.min("boundary_id").alias("extract_id"),
        )
        .withColumn(
            "refused",
            is_duplicate
            | (col("stem") == "")
            | folder.rlike(r"[/\\]")
            | folder.isin(".", ".."),
        )
    )


def with_boundary_names(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``boundary_name`` and ``boundary_country`` by joining on ``boundary_id``."""
    names = boundaries.selectExpr(
        "boundary_id", "name AS boundary_name", "country AS boundary_country"
    )
    return df.join(names, "boundary_id")


def describe_boundaries(boundaries: DataFrame) -> DataFrame:
    """Summarise each boundary: counts of retained and dropped pieces, holes and vertices, and its bounding box."""
    n_pieces = size("geom.pieces")
    return boundaries.select(
        "boundary_id",
        "area_level",
        "name",
        "country",
        n_pieces.alias("n_pieces"),
        "n_dropped",
        (size(geometry.rings()) - n_pieces).alias("n_holes"),
        geometry.n_vertices(),
        *(bound.alias(name) for name, bound in geometry.extent().items()),
    )
