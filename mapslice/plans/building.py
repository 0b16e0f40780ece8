"""Queries that build features from raw OSM elements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from mapslice import schema
from mapslice.functions import geometry
from mapslice.functions.tags import n_tags, filter_tags, tag, tag_text
from mapslice.operators import assemble, hierarchy, networks, repair
from mapslice.operators.elements import TYPED_KEY
from mapslice.operators.features import build_shapes
from mapslice.plans import query
from mapslice.runtime import stage
from mapslice.sources.tables import read_elements, read_features, read_layer


def _first_vertex_columns() -> list[Column]:
    return [
        geometry.first_vertex()["x"].alias("start_lon"),
        geometry.first_vertex()["y"].alias("start_lat"),
    ]


def _aliased_tags(*names: str) -> list[Column]:
    return [tag(name).alias(name) for name in names]


def _way_shapes(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    nodes, ways, _ = read_elements(spark, data_dir)
    ways = ways.where(
        assemble.is_area() if layer == "polygon" else assemble.has_layer_tag(layer)
    )
    return assemble.build_way_shapes(ways, assemble.way_paths(ways, nodes)).where(
        col("geom_layer") == layer
    )


def _relation_shapes(
    spark: SparkSession, data_dir: str, layer: str, relation_types: tuple[str, ...]
) -> DataFrame:
    nodes, ways, relations = read_elements(spark, data_dir)
    relations = assemble.filter_feature_relations(relations, relation_types)
    paths = assemble.way_paths(assemble.filter_member_ways(relations, ways), nodes)
    return assemble.build_relation_shapes(relations, paths).where(
        col("geom_layer") == layer
    )


@query
def project_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each element's tags onto the fixed tag columns and count the retained and dropped tags."""

    def project_element_tags(element_type: str, df: DataFrame) -> DataFrame:
        layer = assemble.layer_for_element_type(element_type)
        return assemble.project_tags(df, layer).withColumn(
            "kept", filter_tags(schema.layer_tags(layer))
        )

    projected = read_elements(spark, data_dir).each(project_element_tags).stacked()
    return projected.select(
        *TYPED_KEY,
        size("kept").alias("n_kept"),
        (size("tags") - size("kept")).alias("n_dropped"),
        "highway",
        "ele",
        "tracktype",
        "tower_type",
        tag_text("kept"),
    )


@query
def build_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point layer from nodes with at least one populated tag column."""
    points = assemble.select_layer(
        assemble.build_point_shapes(read_elements(spark, data_dir).nodes), "point"
    )
    vertex = geometry.first_vertex()
    return points.select(
        "dataset",
        "osm_id",
        vertex["x"].alias("lon"),
        vertex["y"].alias("lat"),
        "name",
        "place",
        "amenity",
        n_tags(points),
    )


@query
def build_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lines from ways by resolving their node references."""
    return _way_shapes(spark, data_dir, "line").select(
        "dataset",
        "osm_id",
        *_aliased_tags("name", "highway"),
        geometry.n_vertices(),
        "n_missing",
        *_first_vertex_columns(),
        geometry.planar_length().alias("length_deg"),
    )


@query
def build_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build polygons from closed, area-like ways and compute their Web Mercator area."""
    return _way_shapes(spark, data_dir, "polygon").select(
        "dataset",
        "osm_id",
        *_aliased_tags("name", "building"),
        geometry.n_vertices(),
        "way_area",
    )


@query
def build_relation_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble polygons from the member ways of multipolygon and boundary relations."""
    return _relation_shapes(spark, data_dir, "polygon", assemble.AREA_RELATIONS).select(
        "dataset",
        "osm_id",
        *_aliased_tags("name"),
        "n_shells",
        (size(geometry.rings()) - col("n_shells")).alias("n_holes"),
        geometry.n_vertices(),
        "way_area",
    )


@query
def build_relation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lines from route relations and unclosed boundary relations."""
    return _relation_shapes(spark, data_dir, "line", assemble.LINE_RELATIONS).select(
        "dataset",
        "osm_id",
        tag("type").alias("relation_type"),
        size("geom.pieces").alias("n_pieces"),
        geometry.n_vertices(),
        *_first_vertex_columns(),
        geometry.planar_length().alias("length_deg"),
    )


@query
def build_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the roads table: major roads and railways with their z-order."""
    elements = read_elements(spark, data_dir)
    routes = elements.where(assemble.is_major_route())
    member_ways = assemble.filter_member_ways(
        routes.relations, elements.ways.where(~assemble.is_major_route())
    )
    shapes = build_shapes(
        routes, elements._replace(ways=routes.ways.unionByName(member_ways))
    )
    return shapes.where("geom_layer = 'line'").select(
        "dataset",
        "osm_id",
        *_aliased_tags("highway", "railway"),
        assemble.road_rank().alias("road_rank"),
        assemble.z_order().alias("z_order"),
        geometry.n_vertices(),
    )


@query
def audit_way_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ways that produce no feature or a defective one, with the reason."""
    nodes, ways, _ = read_elements(spark, data_dir)
    return repair.audit_way_geometry(ways, assemble.way_paths(ways, nodes))


@query
def repair_invalid_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair polygons whose rings cross or touch and return the valid geometries as WKT."""
    return _summarize_repairs(*read_elements(spark, data_dir))


@query
def repair_traced_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roughly traced polygons, most of which are invalid, and return the results as WKT."""
    return _summarize_repairs(*read_elements(spark, data_dir, "traced"))


def _summarize_repairs(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame
) -> DataFrame:
    repaired = repair.repair_shapes(
        ways, relations, stage(assemble.way_paths(ways, nodes), "way-paths")
    )
    return repaired.select(
        "dataset",
        "osm_id",
        *_aliased_tags("name"),
        "problem",
        size("geom.pieces").alias("n_shells"),
        (size(geometry.rings()) - size("geom.pieces")).alias("n_holes"),
        geometry.n_vertices(),
        "way_area",
        geometry.polygon_wkt().alias("wkt"),
    )


@query
def reproject_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's Web Mercator bounding box and its first vertex reprojected back to lon/lat."""
    projected = geometry.reproject("geom", geometry.LON_LAT, geometry.WEB_MERCATOR)
    lon_lat = geometry.from_mercator(geometry.first_vertex())
    return (
        read_features(spark, data_dir)
        .withColumn("geom", projected)
        .select(
            "dataset",
            "geom_layer",
            "osm_id",
            geometry.n_vertices(),
            *(bound.alias(name) for name, bound in geometry.extent().items()),
            lon_lat["x"].alias("back_lon"),
            lon_lat["y"].alias("back_lat"),
        )
    )


@query
def way_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polygon's stored and recomputed Web Mercator area, to backfill nulls and detect stale values."""
    computed_area = geometry.way_area(col("geom.pieces")).alias("way_area")
    return read_layer(spark, data_dir, "polygon").select(
        "dataset", "osm_id", col("way_area").alias("stored_area"), computed_area
    )


@query
def relation_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of relation membership."""
    _, ways, relations = read_elements(spark, data_dir)
    return hierarchy.relation_closure(relations, ways)


@query
def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each road to a connected component. Small components indicate isolated road segments."""
    nodes, ways, _ = read_elements(spark, data_dir)
    return networks.road_networks(ways, nodes)


@query
def river_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each waterway to a river system, with the system's size and most common name."""
    return networks.river_systems(read_layer(spark, data_dir, "line"))
