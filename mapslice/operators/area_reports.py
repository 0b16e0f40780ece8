"""Per-area feature reports. Features are projected to the required columns before the spatial join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, inline

from mapslice.functions import geometry
from mapslice.functions.tags import packed_tags, tag_entries
from mapslice.operators import profile, spatial_join, themes
from mapslice.operators.area_index import AreaIndex
from mapslice.operators.layers import select_with_feature_key, drop_null_ids
from mapslice.operators.tag_filter import matching_tagset_names
from mapslice.runtime import union_all
from mapslice.sources.tagsets import Tagset


def distinct_by_area(
    features: DataFrame, index: AreaIndex, *columns: Column | str
) -> DataFrame:
    """Return ``geom_layer`` and ``columns`` for each distinct pair of a feature and an area it belongs to."""
    projected = select_with_feature_key(features, "geom_layer", *columns)
    return (
        spatial_join.join_areas(projected, index)
        .drop("geom")
        .distinct()
        .drop("feature_key")
    )


def min_distance_by_id(
    features: DataFrame, index: AreaIndex, output_col: str = "distance"
) -> DataFrame:
    """Return the minimum distance per area, layer and feature id, for features within the index's radius."""
    nearby = spatial_join.join_nearby(
        drop_null_ids(features).select("geom_layer", "osm_id", "geom"), index
    )
    return nearby.groupBy(index.key, "geom_layer", "osm_id").agg(
        F.min("distance").alias(output_col)
    )


def top_tags(features: DataFrame, index: AreaIndex, limit: int = 20) -> DataFrame:
    """Return the most frequent tag values per area and layer, counting distinct features with a non-null id."""
    tags = packed_tags(profile.profiled_columns(features)).alias("tags")
    counts = (
        distinct_by_area(drop_null_ids(features), index, tags)
        .groupBy(index.key, "geom_layer", "tags")
        .count()
        .select(index.key, "geom_layer", "count", inline(tag_entries("tags")))
        .groupBy(index.key, *profile.VALUE_GROUP_COLUMNS)
        .agg(F.sum("count").alias("n_features"))
    )
    return profile.top_values(counts, [index.key, "geom_layer"], "n_features", limit)


def tagset_counts(
    features: DataFrame, index: AreaIndex, tagsets: Sequence[Tagset]
) -> DataFrame:
    """Count the features and vertices that each tagset would export per area and layer."""
    match_cols = matching_tagset_names(tagsets)
    return (
        union_all(
            distinct_by_area(
                features, index, names.alias("passed"), geometry.n_vertices()
            )
            for names in match_cols
        )
        .select(
            index.key, explode("passed").alias("tagset"), "geom_layer", "n_vertices"
        )
        .groupBy(index.key, "tagset", "geom_layer")
        .agg(count("*").alias("n_features"), F.sum("n_vertices").alias("n_vertices"))
    )


def waterway_counts(lines: DataFrame, index: AreaIndex) -> DataFrame:
    """Count each area's distinct waterways, total and named, by kind and intermittency."""
    group_cols = ["water_kind", "is_intermittent"]
    return (
        distinct_by_area(
            themes.classify_waterways(lines),
            index,
            *group_cols,
            col("name").isNotNull().alias("is_named")
        )
        .groupBy(index.key, *group_cols)
        .agg(count("*").alias("n_features"), count_if("is_named").alias("n_named"))
    )


def boundary_contacts(boundaries: DataFrame) -> DataFrame:
    """Return intersecting same-level boundary pairs, labelled ``touches`` or ``overlaps``, with the lower id first."""
    return spatial_join.join_neighbours(
        boundaries, "boundary_id", within="area_level"
    ).selectExpr(
        "area_level",
        "row_id AS boundary_a",
        "boundary_id AS boundary_b",
        "if(shares_area, 'overlaps', 'touches') AS contact",
    )
