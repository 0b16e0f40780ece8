"""Classify stacked features by theme instead of by geometry type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    inline_outer,
    lit,
    nvl,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
)

from mapslice.functions.arrays import array_where, string_array
from mapslice.functions.text import folded
from mapslice.operators.layers import pack_tags, union_datasets, unpack_tags

# The highway hierarchy, in descending order of importance.
ROAD_CLASSES = (
    "motorway",
    "trunk",
    "primary",
    "secondary",
    "tertiary",
    "unclassified",
    "residential",
    "service",
    "track",
)
NATURAL_WATERWAYS = ("river", "stream", "wadi")
ARTIFICIAL_WATERWAYS = ("canal", "ditch", "drain")
PROTECTED_BOUNDARIES = ("protected_area", "national_park")

# ``leisure`` values that count as land use without a ``landuse`` tag, and land uses that maps render as natural.
LEISURE_LAND = (
    "park",
    "garden",
    "nature_reserve",
    "recreation_ground",
    "golf_course",
    "common",
)
NATURAL_LANDUSES = ("forest", "reservoir", "basin")


def subject_themes() -> Column:
    """Return a row's subject themes as an array of ``(theme, feature_class)``. The class is the defining tag's value."""

    def theme_rule(
        name: str, layer: str, tag: str, is_present: bool = True
    ) -> tuple[Column, Column]:
        condition = (col("geom_layer") == layer) & (col(tag).isNotNull() == is_present)
        return condition, struct(
            lit(name).alias("theme"), col(tag).alias("feature_class")
        )

    return array_where(
        [
            theme_rule("buildings", "polygon", "building"),
            theme_rule("places", "point", "place"),
            theme_rule("points", "point", "place", is_present=False),
            theme_rule("roads", "line", "highway"),
            theme_rule("railways", "line", "railway"),
        ]
    )


def land_cover_themes() -> Column:
    """Return a row's land cover themes as an array of ``(theme, source_tag, feature_class)``.

    ``landuse`` classifies polygons by land use, including parks and reserves. ``natural`` covers woods, water and
    other natural ground, plus every waterway line so that rivers are complete. A row can be in both themes.
    """
    is_polygon = col("geom_layer") == "polygon"
    is_natural_landuse = folded("landuse").isin(*NATURAL_LANDUSES)

    def theme_entry(theme: str, tag: str, condition: Column) -> Column:
        value = folded(tag)
        entry = struct(
            lit(theme).alias("theme"),
            lit(tag).alias("source_tag"),
            value.alias("feature_class"),
        )
        return when(condition & ~value.isin("", "no"), entry)

    landuse = coalesce(
        theme_entry("landuse", "landuse", is_polygon & ~is_natural_landuse),
        theme_entry(
            "landuse", "leisure", is_polygon & folded("leisure").isin(*LEISURE_LAND)
        ),
        theme_entry(
            "landuse",
            "boundary",
            is_polygon & folded("boundary").isin(*PROTECTED_BOUNDARIES),
        ),
    )
    natural = coalesce(
        theme_entry("natural", "natural", is_polygon),
        theme_entry("natural", "landuse", is_polygon & is_natural_landuse),
        theme_entry("natural", "waterway", col("geom_layer") != "point"),
        theme_entry("natural", "water", is_polygon),
        theme_entry("natural", "wetland", is_polygon),
    )
    return array_compact(array(landuse, natural))


def explode_themes(features: DataFrame, themes: Column) -> DataFrame:
    """Return one row per distinct feature and entry of ``themes``, with the entry's fields as columns."""
    packed = pack_tags(features.withColumn("themes", themes))
    exploded = (
        packed.select("*", inline_outer("themes"))
        .where("theme IS NOT NULL")
        .drop("themes")
    )
    return unpack_tags(union_datasets(exploded))


def road_class() -> Column:
    """Return the normalised ``highway`` value. Slip roads (``*_link``) take the class of the road they serve."""
    return regexp_replace(folded("highway"), r"_link\z", "")


def classify_roads(
    features: DataFrame, lowest_level: int = len(ROAD_CLASSES)
) -> DataFrame:
    """Return roads at levels 1 to ``lowest_level``, with ``road_class``, ``road_level`` and ``track_grade`` for tracks."""
    grade = regexp_extract("tracktype", r"\Agrade([1-5])\z", 1).try_cast("int")
    return (
        features.where("highway IS NOT NULL")
        .withColumn("road_class", road_class())
        .withColumns(
            {
                "road_level": array_position(
                    string_array(ROAD_CLASSES), col("road_class")
                ).cast("int"),
                "track_grade": when(col("road_class") == "track", grade),
            }
        )
        .where(col("road_level").between(1, lowest_level))
    )


def classify_waterways(features: DataFrame) -> DataFrame:
    """Return waterways with ``water_kind`` (``natural``, ``artificial`` or ``other``) and ``is_intermittent``."""
    waterway = folded("waterway")
    kind = when(waterway.isin(*NATURAL_WATERWAYS), "natural").when(
        waterway.isin(*ARTIFICIAL_WATERWAYS), "artificial"
    )
    return features.where(waterway != "no").withColumns(
        {
            "water_kind": kind.otherwise("other"),
            "is_intermittent": nvl(folded("intermittent") != "no", lit(False)),
        }
    )


def admin_and_protected_areas(features: DataFrame, lowest_level: int = 6) -> DataFrame:
    """Return protected areas, and admin areas down to ``lowest_level``, with ``area_kind`` and ``level_no``."""
    boundary = folded("boundary")
    level = regexp_extract(trim("admin_level"), r"\A([0-9]{1,2})\z", 1).try_cast("int")
    is_admin = (boundary == "administrative") & (level <= lowest_level)
    kind = when(boundary.isin(*PROTECTED_BOUNDARIES), "protected").when(
        is_admin, "administrative"
    )
    return (
        features.where("boundary IS NOT NULL")
        .withColumns({"area_kind": kind, "level_no": when(is_admin, level)})
        .where("area_kind IS NOT NULL")
    )
