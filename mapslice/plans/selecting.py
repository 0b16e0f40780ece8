"""Queries that filter, combine and classify features by their tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from mapslice.functions import geometry
from mapslice.operators import layers, tag_filter, themes
from mapslice.plans import inputs, query
from mapslice.runtime import new_output_path
from mapslice.sinks.tables import write_table
from mapslice.sources.tables import read_features, read_table
from mapslice.sources.tagsets import parse_tagsets, preset, preset_names

_ROW_KEY = ("dataset", "geom_layer", "osm_id")
_ROAD_PRESETS = ("roads", "mainroads")


@query
def apply_tagsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that match each valid user tagset."""
    tagsets = inputs.valid_tagsets(spark, data_dir)
    return tag_filter.apply_tagsets(read_features(spark, data_dir), tagsets).select(
        "tagset", *_ROW_KEY
    )


@query
def apply_tagsets_as_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that match each valid user tagset under the documented match options.

    Exclusions always take precedence, a missing tag never excludes a row, and ``no`` does not count as present.
    """
    features = read_features(spark, data_dir)
    tagsets = inputs.valid_tagsets(spark, data_dir)
    return tag_filter.apply_tagsets(
        features, tagsets, tag_filter.DOCUMENTED_MATCH_OPTIONS
    ).select("tagset", *_ROW_KEY)


@query
def check_tagsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the user's tagsets and report invalid tagsets, unused rules and matching row counts."""
    valid, invalid = parse_tagsets(read_table(spark, data_dir, "tagsets"))
    return tag_filter.check_tagsets(read_features(spark, data_dir), valid, invalid)


@query
def count_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each user tagset rule includes or excludes, to debug oversized or empty exports."""
    return tag_filter.count_rule_matches(
        read_features(spark, data_dir), inputs.valid_tagsets(spark, data_dir)
    )


@query
def preset_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the matches of the two road presets under the default and road-specific match options."""
    match_results = [
        struct(
            lit(name).alias("preset"),
            tag_filter.matches_tagset(preset(name)).alias("kept_by_default"),
            tag_filter.matches_tagset(
                preset(name), tag_filter.ROAD_MATCH_OPTIONS
            ).alias("kept_as_documented"),
        )
        for name in _ROAD_PRESETS
    ]
    return (
        read_features(spark, data_dir)
        .select(*_ROW_KEY, "highway", inline(array(*match_results)))
        .where("kept_by_default OR kept_as_documented")
        .select("preset", *_ROW_KEY, "highway", "kept_by_default", "kept_as_documented")
    )


@query
def preset_waterways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that match the waterways preset."""
    waterways = tag_filter.filter_by_tagset(
        read_features(spark, data_dir), preset("waterways")
    )
    return waterways.select(
        *_ROW_KEY, "name", "waterway", "water", col("natural").alias("natural_tag")
    )


@query
def preset_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that match each of the thirteen boundary presets."""
    presets = [
        preset(name)
        for name in preset_names()
        if name not in (*_ROAD_PRESETS, "waterways")
    ]
    selected = tag_filter.apply_tagsets(read_features(spark, data_dir), presets)
    return selected.select(col("tagset").alias("preset"), *_ROW_KEY, "admin_level")


@query
def thin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four tags simplified to booleans, comparing missing tags treated as true and as null."""
    nullable_flags = {
        f"{name}_or_null": layers.tag_to_boolean(name, keep_nulls=True)
        for name in ("intermittent", "toll")
    }
    simplified = layers.simplify_tag_columns(
        read_features(spark, data_dir).withColumns(nullable_flags)
    )
    flags = (
        col(name).alias(f"is_{name}")
        for name in ("culvert", "lock", "intermittent", "toll")
    )
    return simplified.select(*_ROW_KEY, *flags, *nullable_flags)


@query
def clean_numeric_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse population, width and elevation tags as numbers and return them alongside the raw strings."""
    return layers.clean_numeric_tags(read_features(spark, data_dir))


@query
def union_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate features across all datasets and report the source datasets of each."""
    return layers.feature_sources(
        read_features(spark, data_dir),
        "geom_layer",
        "osm_id",
        "name",
        geometry.n_vertices(),
    )


@query
def union_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the distinct features of all layers as geometry collections and report each collection's size."""
    combined = layers.unpack_tags(
        layers.combine_layers(layers.pack_tags(read_features(spark, data_dir)))
    )
    return combined.selectExpr(
        "geom_layer",
        "osm_id",
        "name",
        "capital",
        "tracktype",
        "size(geom) AS n_members",
    )


@query
def dataset_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with conflicting records in overlapping datasets, which would be duplicated in a combined export."""
    return layers.find_dataset_conflicts(read_features(spark, data_dir))


@query
def thematic_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buildings, places, other points, roads and railways to separate tables and list their features."""
    themed = themes.explode_themes(
        read_features(spark, data_dir), themes.subject_themes()
    )
    written = write_table(themed, new_output_path(spark, "themes"), "theme")
    return written.select(
        "theme", "osm_id", "name", "feature_class", geometry.n_vertices()
    )


@query
def landuse_natural_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the land-use and natural layers to separate tables and list their features."""
    themed = themes.explode_themes(
        read_features(spark, data_dir, ["line", "polygon"]), themes.land_cover_themes()
    )
    return write_table(themed, new_output_path(spark, "themes"), "theme").select(
        "theme",
        "geom_layer",
        "osm_id",
        "name",
        "source_tag",
        "feature_class",
        "way_area",
        geometry.n_vertices(),
    )


@query
def road_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each road by level, from motorway to graded track, and include its modifier tags."""
    roads = themes.classify_roads(read_features(spark, data_dir, ["line", "polygon"]))
    return roads.select(
        *_ROW_KEY,
        "road_class",
        "road_level",
        "track_grade",
        "surface",
        "oneway",
        "bicycle",
        "width",
    )


@query
def admin_and_protected_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List administrative areas down to level 6, protected areas and national parks, including unclosed boundaries."""
    areas = themes.admin_and_protected_areas(
        read_features(spark, data_dir, ["line", "polygon"]), lowest_level=6
    )
    return layers.distinct_features(
        areas,
        "geom_layer",
        "osm_id",
        "name",
        "area_kind",
        "level_no",
        geometry.n_vertices(),
    )
