"""Build point, line and polygon features from nodes, ways and relations.

The builders return narrow *shapes*, ``(dataset, geom_layer, osm_id, tags, geom, way_area)``, with tags still stored
as a map. :func:`select_layer` projects the tags into fixed columns as the last step, to avoid joining wide rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    lit,
    regexp_replace,
    size,
    sort_array,
    try_element_at,
    when,
)

from mapslice import schema
from mapslice.functions import geometry
from mapslice.functions.arrays import size_or_zero
from mapslice.functions.tags import has_any_tag, tag
from mapslice.functions.text import sql_string
from mapslice.kernels import rings
from mapslice.operators.elements import (
    BY_ID,
    BY_REF,
    KEY,
    key_by_ref,
    explode_relation_members,
    explode_way_nodes,
)
from mapslice.runtime import hint_shuffle_join

# A closed way with one of these keys is an area, unless it is tagged ``area=no``.
AREA_KEYS = """
    aeroway amenity building harbour historic landuse leisure man_made military natural office place power
    public_transport shop sport tourism water waterway wetland
""".split()
AREA_RELATIONS = ("multipolygon", "boundary")
LINE_RELATIONS = ("route", "boundary")

# Rendering rank by ``highway`` value. Link roads (``*_link``) share the rank of their parent road class.
ROAD_RANKS = {"motorway": 9, "trunk": 8, "primary": 7, "secondary": 6, "tertiary": 4}
MINOR_ROAD_RANK = 3
MAJOR_ROAD_RANK = 6

SHAPE_COLUMNS = ["dataset", "geom_layer", "osm_id", "tags", "geom", "way_area"]


def layer_for_element_type(element_type: str) -> str:
    """Return the layer whose tag columns apply to an element type. Lines and polygons share the same tag columns."""
    return "point" if element_type == "node" else "line"


def has_layer_tag(layer: str) -> Column:
    return has_any_tag(schema.layer_tags(layer))


def project_tags(elements: DataFrame, layer: str) -> DataFrame:
    """Add the layer's tag columns from ``tags``, dropping rows that have none of those tags."""
    return elements.where(has_layer_tag(layer)).selectExpr(
        "*", *_tag_column_exprs(layer)
    )


def _tag_column_exprs(layer: str) -> list[str]:
    return [
        f"tags[{sql_string(name)}] AS `{schema.tag_column(name)}`"
        for name in schema.layer_tags(layer)
    ]


def is_area() -> Column:
    """Return whether a way's tags make it a polygon rather than a line when it is closed."""
    has_area_tag = tag("area").eqNullSafe("yes") | (
        has_any_tag(AREA_KEYS) & ~tag("area").eqNullSafe("no")
    )
    return has_area_tag & ~tag("natural").eqNullSafe("coastline")


def road_rank() -> Column:
    rank_map = create_map(
        *(lit(entry) for pair in ROAD_RANKS.items() for entry in pair)
    )
    mapped_rank = try_element_at(
        rank_map, regexp_replace(tag("highway"), r"_link\z", "")
    )
    return when(tag("highway").isNull(), 0).otherwise(
        coalesce(mapped_rank, lit(MINOR_ROAD_RANK))
    )


def z_order() -> Column:
    """Compute the rendering order: 10 per level (from ``layer``, bridge and tunnel), plus the road and railway rank."""
    level = when(
        tag("layer").rlike(r"\A[+-]?[0-9]{1,8}\z"), tag("layer").try_cast("int")
    ).otherwise(0)
    bridge, tunnel = (
        tag(name).eqNullSafe("yes").cast("int") for name in ("bridge", "tunnel")
    )
    return (
        (level + bridge - tunnel) * 10
        + road_rank()
        + tag("railway").isNotNull().cast("int") * 5
    )


def is_major_route() -> Column:
    """Return whether a line belongs in the roads table: a major road or any railway."""
    return (road_rank() >= MAJOR_ROAD_RANK) | tag("railway").isNotNull()


def filter_located_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where("lon IS NOT NULL AND lat IS NOT NULL")


def build_point_shapes(nodes: DataFrame) -> DataFrame:
    """Build a point for each node that has coordinates and at least one point-layer tag."""
    geom = geometry.make_single_ring_geometry(
        "point", array(geometry.make_vertex("lon", "lat"))
    )
    return (
        filter_located_nodes(nodes)
        .where(has_layer_tag("point"))
        .withColumns({"geom_layer": lit("point"), "geom": geom})
        .withColumnRenamed("id", "osm_id")
    )


def way_paths(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ordered ``path`` and its ``first_node`` and ``last_node`` for each way with any resolved node."""
    return (
        explode_way_nodes(ways)
        .join(
            hint_shuffle_join(key_by_ref(filter_located_nodes(nodes), "lon", "lat")),
            BY_REF,
        )
        # The join spreads a way's nodes across all partitions, so map-side aggregation would only add a sort.
        .repartition(*BY_ID)
        .groupBy(BY_ID)
        .agg(expr("sort_array(collect_list(struct(position, ref, lon, lat))) AS found"))
        .selectExpr(
            *KEY,
            f"CAST(arrays_zip(found.lon, found.lat) AS {schema.RING_TYPE}) AS path",
            "found[0].ref AS first_node",
            "element_at(found, -1).ref AS last_node",
        )
    )


def build_way_shapes(ways: DataFrame, paths: DataFrame) -> DataFrame:
    """Build a polygon for each closed way that is tagged as an area, and a line for every other tagged way.

    Also adds ``n_missing``, the number of node references that could not be resolved.
    """
    tagged_paths = ways.where(has_layer_tag("line")).join(hint_shuffle_join(paths), KEY)
    return build_path_shapes(
        tagged_paths, (size_or_zero("nodes") - size("path")).alias("n_missing")
    )


def build_path_shapes(tagged_paths: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build shapes from :func:`way_paths` rows that are already joined to their ways' ``tags``."""
    is_closed = (size("path") >= 4) & (col("first_node") == col("last_node"))
    layer = when(is_closed & is_area(), "polygon").otherwise("line")
    return (
        tagged_paths.where("size(path) >= 2")
        .withColumn("geom_layer", layer)
        .select(
            "dataset",
            "geom_layer",
            col("id").alias("osm_id"),
            "tags",
            geometry.make_single_ring_geometry(col("geom_layer"), "path").alias("geom"),
            when(
                col("geom_layer") == "polygon", geometry.mercator_area(col("path"))
            ).alias("way_area"),
            *extra_cols,
        )
    )


def filter_feature_relations(
    relations: DataFrame, types=AREA_RELATIONS + LINE_RELATIONS
) -> DataFrame:
    """Return the relations whose type and tags can produce a feature."""
    return relations.where(tag("type").isin(*types) & has_layer_tag("line"))


def filter_member_ways(relations: DataFrame, ways: DataFrame) -> DataFrame:
    """Return the ways that are members of the given relations."""
    members = explode_relation_members(relations, "way").selectExpr(
        "dataset", "ref AS id"
    )
    return ways.join(hint_shuffle_join(members.distinct()), KEY, "left_semi")


def join_relation_parts(relations: DataFrame, paths: DataFrame) -> DataFrame:
    """Join relations to their member paths as ordered ``parts``; ``is_complete`` is true if every way resolved."""
    valid_paths = key_by_ref(
        paths.where("size(path) >= 2"), "first_node", "last_node", "path"
    )
    relation_parts = (
        explode_relation_members(relations, "way")
        .join(hint_shuffle_join(valid_paths), ["dataset", "ref"], "left")
        .withColumn(
            "part",
            expr(
                "if(path IS NULL, NULL, struct(position, ref, first_node, last_node, path))"
            ),
        )
        .groupBy(KEY)
        .agg(
            sort_array(collect_list("part")).alias("parts"),
            expr("every(part IS NOT NULL) AS is_complete"),
        )
    )
    return relations.select(*KEY, "tags").join(hint_shuffle_join(relation_parts), KEY)


def build_relation_shapes(relations: DataFrame, paths: DataFrame) -> DataFrame:
    """Build polygons for area relations whose ways form closed rings, and lines for routes and open boundaries.

    Member roles are unreliable, so rings are classified as shells or holes by nesting; ``n_shells`` counts the shells.
    ``osm_id`` is the negated relation id, to avoid collisions with way ids.
    """
    stitch_udf = arrow_udf(
        rings.stitch, f"pieces {schema.PIECES_TYPE}, n_shells int"
    ).asNondeterministic()
    is_polygon_candidate = col("is_complete") & tag("type").isin(*AREA_RELATIONS)
    is_closed = col("rings.pieces").isNotNull()
    layer = when(is_closed, "polygon").otherwise("line")
    pieces = expr("coalesce(rings.pieces, transform(parts, part -> array(part.path)))")
    return (
        join_relation_parts(filter_feature_relations(relations), paths)
        .withColumn("rings", stitch_udf(when(is_polygon_candidate, col("parts"))))
        .where(is_closed | (tag("type").isin(*LINE_RELATIONS) & (size("parts") > 0)))
        .select(
            "dataset",
            layer.alias("geom_layer"),
            (-col("id")).alias("osm_id"),
            "tags",
            geometry.make_geometry(layer, pieces).alias("geom"),
            geometry.way_area(col("rings.pieces"), col("rings.n_shells")).alias(
                "way_area"
            ),
            "rings.n_shells",
        )
    )


def select_layer(shapes: DataFrame, layer: str) -> DataFrame:
    """Filter shapes to one layer and project them to that layer's schema."""
    is_point = layer == "point"
    return (
        shapes.where(col("geom_layer") == layer)
        .withColumn("z_order", lit(None).cast("int") if is_point else z_order())
        .selectExpr(
            "osm_id",
            "dataset",
            *_tag_column_exprs(layer),
            "z_order",
            *([] if is_point else ["way_area"]),
            "geom",
        )
    )


def build_feature_tables(shapes: DataFrame) -> dict[str, DataFrame]:
    """Build the ``points``, ``lines``, ``polygons`` and ``roads`` tables. Stage ``shapes`` if all four will be used."""
    tables = {f"{layer}s": select_layer(shapes, layer) for layer in schema.LAYERS}
    return {**tables, "roads": select_layer(shapes.where(is_major_route()), "line")}
