"""Queries on boundaries and the features in or near them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from mapslice import schema
from mapslice.functions import geometry
from mapslice.functions.arrays import array_where
from mapslice.functions.text import folded
from mapslice.operators import (
    area_reports,
    boundaries,
    cover,
    lengths,
    nearest,
    nesting,
    spatial_join,
)
from mapslice.operators.layers import select_with_feature_key, drop_null_ids
from mapslice.operators.tag_filter import rule_matches
from mapslice.plans import inputs, query
from mapslice.sources import boundaries as outlines
from mapslice.sources.tables import read_features, read_layer, read_table
from mapslice.sources.tagsets import preset

# (level, name pattern, country pattern), as they would be passed to an export.
REQUESTS = (
    ("region", "LAKES & UPLANDS", None),
    ("country", "tavrenia", None),
    ("country", "île d'orvey", None),
    ("country", "%dulme_h", None),
    ("province", "high marches", None),
    ("province", "high marches", "olm%"),
)


@query
def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each boundary after reducing its geometry collection to the parts with non-zero area."""
    table = read_table(spark, data_dir, "boundaries")
    shapes = outlines.read_boundaries(
        {
            level: outlines.BoundaryTable(
                table.where(col("area_level") == level), country_field="country"
            )
            for level in schema.LEVELS
        }
    )
    outlines.report_empty_shapes(shapes)
    return boundaries.describe_boundaries(shapes)


@query
def select_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries that match each entry in ``REQUESTS``."""
    request_numbers = array_where(
        (boundaries.is_named(*request), number)
        for number, request in enumerate(REQUESTS, 1)
    )
    return read_table(spark, data_dir, "boundaries").select(
        explode(request_numbers).alias("request_no"),
        "boundary_id",
        "area_level",
        "name",
        "country",
    )


@query
def list_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of the regions, countries and provinces that can be exported."""
    return boundaries.list_geographies(read_table(spark, data_dir, "boundaries"))


@query
def list_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives that batch exports would write or reject."""
    return boundaries.list_extracts(read_table(spark, data_dir, "boundaries")).drop(
        "extract_id"
    )


@query
def boundary_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent and overlapping boundaries at each level. Overlapping ones would export the same features."""
    return area_reports.boundary_contacts(inputs.boundaries(spark, data_dir))


def _join_level_contacts(
    spark: SparkSession, data_dir: str, layer: str, level: str
) -> DataFrame:
    features = read_features(spark, data_dir, [layer]).select(
        "geom_layer", "dataset", "osm_id", "geom"
    )
    return spatial_join.join_contacts(
        features, inputs.level_index(spark, data_dir, level)
    )


@query
def join_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join points to their provinces, flagging those that lie on the boundary."""
    points = read_layer(spark, data_dir, "point").withColumn(
        "at", geometry.first_vertex()
    )
    index = inputs.level_index(spark, data_dir, "province")
    matched = spatial_join.locate_points(
        points.select("dataset", "osm_id", "at.*"), index, "x", "y"
    )
    return matched.select("boundary_id", "dataset", "osm_id", "on_edge")


@query
def join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lines to the countries they intersect, counting the vertices inside each country."""
    contacts = _join_level_contacts(spark, data_dir, "line", "country")
    return contacts.select(
        "boundary_id",
        "dataset",
        "osm_id",
        geometry.n_vertices(),
        col("n_inside").cast("int"),
    )


@query
def join_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join polygons to the provinces they intersect, flagging those that only touch the boundary."""
    contacts = _join_level_contacts(spark, data_dir, "polygon", "province")
    return contacts.selectExpr(
        "boundary_id", "dataset", "osm_id", "NOT shares_area AS touches_only"
    )


@query
def join_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features within 0.1 degrees of each province."""
    index = inputs.level_index(spark, data_dir, "province", radius=0.1)
    return area_reports.min_distance_by_id(
        read_features(spark, data_dir), index, "distance_deg"
    )


@query
def join_buffered_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features within 5 km of each province."""
    index = inputs.level_index(spark, data_dir, "province", radius=5000, unit="metres")
    return area_reports.min_distance_by_id(
        read_features(spark, data_dir), index, "distance_m"
    )


@query
def unassigned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that a batch export by country would omit."""
    features = read_features(spark, data_dir).select(
        "dataset", "geom_layer", "osm_id", "name", "geom"
    )
    return spatial_join.anti_join_areas(
        features, inputs.country_name_index(spark, data_dir)
    ).drop("geom")


@query
def top_tags_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent tag values per country and layer, to show how each country is mapped."""
    top_tags = area_reports.top_tags(
        read_features(spark, data_dir),
        inputs.country_name_index(spark, data_dir),
        limit=20,
    )
    return top_tags.select(
        "country_name", "geom_layer", "tag_rank", "tag_key", "tag_value", "n_features"
    )


@query
def tagset_counts_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the features that each tagset would extract from each province."""
    index = inputs.level_index(spark, data_dir, "province")
    return area_reports.tagset_counts(
        read_features(spark, data_dir), index, inputs.valid_tagsets(spark, data_dir)
    )


@query
def waterway_kinds_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's waterways by whether they are natural or artificial, and permanent or intermittent."""
    lines = read_features(spark, data_dir, ["line"])
    return area_reports.waterway_counts(
        lines, inputs.country_name_index(spark, data_dir)
    )


@query
def road_length_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum road length in kilometres by province and highway type, omitting totals under one metre."""
    roads = read_layer(spark, data_dir, "line").where("highway IS NOT NULL")
    roads = select_with_feature_key(roads, "highway").dropDuplicates(["feature_key"])
    totals = lengths.length_by_area(
        roads, inputs.level_index(spark, data_dir, "province"), ["highway"]
    )
    with_names = boundaries.with_boundary_names(
        totals.where("length_m >= 1"), read_table(spark, data_dir, "boundaries")
    )
    return with_names.selectExpr(
        "boundary_id",
        "highway",
        "boundary_name",
        "boundary_country",
        "length_m / 1000 length_km",
    )


@query
def approx_landuse_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area of each land use per province in square degrees, counting overlaps once."""
    polygons = read_layer(spark, data_dir, "polygon").where("landuse IS NOT NULL")
    index = inputs.level_index(spark, data_dir, "province")
    coverage = cover.coverage_by_area(
        polygons.withColumn("land_use", folded("landuse")), index, "land_use"
    )
    return coverage.withColumnRenamed("cover", "cover_deg2")


@query
def polygon_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polygon's smallest enclosing polygon and its total number of enclosing polygons."""
    return nesting.polygon_nesting(read_layer(spark, data_dir, "polygon"))


@query
def places_near_main_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each settlement's nearest main road, if there is one within 0.5 degrees."""
    places = drop_null_ids(read_layer(spark, data_dir, "point")).where(
        "place IS NOT NULL"
    )
    (main_road_rule,) = preset("mainroads").include
    roads = drop_null_ids(read_layer(spark, data_dir, "line")).where(
        rule_matches(main_road_rule)
    )
    return nearest.find_nearest_lines(places, roads, radius=0.5).toDF(
        "place_id", "road_id", "distance_deg"
    )
