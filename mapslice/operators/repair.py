"""Way geometry validation and repair of invalid polygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, greatest, lit, size, when

from mapslice import schema
from mapslice.functions import geometry
from mapslice.functions.arrays import array_where
from mapslice.kernels import tangles
from mapslice.operators import assemble
from mapslice.operators.elements import KEY
from mapslice.runtime import hint_shuffle_join


def is_tangled(pieces: Column) -> Column:
    """Check whether a polygon's rings cross or touch themselves or each other. Returns false for null input."""
    return arrow_udf(tangles.is_tangled, "boolean").asNondeterministic()(pieces)


def audit_way_geometry(ways: DataFrame, paths: DataFrame) -> DataFrame:
    """Return a row per way and ``problem``: ``too_short``, ``ring_opened``, ``doubled_vertex`` or ``self_crossing``."""
    n_vertices = col("n_vertices")
    is_ring = expr("size(path) >= 4 AND get(path, 0) = try_element_at(path, -1)")
    checks = {
        "too_short": n_vertices < 2,
        "ring_opened": expr(
            "size(nodes) >= 4 AND get(nodes, 0) = try_element_at(nodes, -1) AND NOT first_node <=> get(nodes, 0)"
        ),
        "doubled_vertex": expr(
            "size(filter(path, (vertex, at) -> vertex = get(path, at - 1))) > 0"
        ),
        "self_crossing": col("is_tangled"),
    }
    return (
        ways.join(hint_shuffle_join(paths), KEY, "left")
        .withColumns(
            {
                "n_vertices": greatest(size("path"), lit(0)),
                "is_tangled": is_tangled(when(is_ring, array(array("path")))),
            }
        )
        .withColumn(
            "problems",
            array_where((condition, name) for name, condition in checks.items()),
        )
        .selectExpr(
            "dataset", "id AS way_id", "explode(problems) AS problem", "n_vertices"
        )
    )


def repair_shapes(ways: DataFrame, relations: DataFrame, paths: DataFrame) -> DataFrame:
    """Repair areas whose outlines cross or touch, returning valid polygon shapes with a ``problem`` column.

    Polygons are rebuilt with the even-odd rule and have no pieces if the result is empty. ``problem`` is
    ``self_crossing`` for ways, ``rings_meet`` for relations whose rings close but intersect, and ``shared_junction``
    for relations that cannot be assembled only because more than two ways end at one node. It is ``unrepairable``,
    with no pieces, if rounding keeps introducing new intersections however often the edges are split.
    """
    areas = assemble.filter_feature_relations(relations, assemble.AREA_RELATIONS)

    def filter_self_intersecting(shapes: DataFrame, problem: str) -> DataFrame:
        polygons = shapes.where("geom_layer = 'polygon'").select(
            "dataset", "osm_id", "tags", "geom.pieces"
        )
        return polygons.where(is_tangled(col("pieces"))).withColumn(
            "problem", lit(problem)
        )

    repair_udf = arrow_udf(tangles.untangle, schema.PIECES_TYPE).asNondeterministic()
    return (
        filter_self_intersecting(
            assemble.build_way_shapes(ways, paths), "self_crossing"
        )
        .unionByName(
            filter_self_intersecting(
                assemble.build_relation_shapes(areas, paths), "rings_meet"
            )
        )
        .unionByName(_filter_shared_junctions(areas, paths))
        .withColumn("pieces", repair_udf("pieces"))
        .withColumn("problem", expr("if(pieces IS NULL, 'unrepairable', problem)"))
        .withColumn("pieces", expr("coalesce(pieces, array())"))
        .withColumns(
            {
                "geom_layer": lit("polygon"),
                "geom": geometry.make_geometry("polygon", col("pieces")),
                "way_area": geometry.way_area(col("pieces")),
            }
        )
        .select(*assemble.SHAPE_COLUMNS, "problem")
    )


def _filter_shared_junctions(areas: DataFrame, paths: DataFrame) -> DataFrame:
    """Keep complete relations where an even number of distinct ways end at each node, and more than two at some."""
    sorted_ways = "sort_array(transform(parts, part -> struct(part.ref, part.first_node, part.last_node, part.path)))"
    distinct_ways = (
        "filter(sorted, (way, at) -> NOT way.ref <=> get(sorted, at - 1).ref)"
    )
    return (
        assemble.join_relation_parts(areas, paths)
        .where("is_complete")
        # Wrap each array in explode(array(...)) so it is evaluated once instead of being recomputed in every lambda.
        .selectExpr(*KEY, "tags", f"explode(array({sorted_ways})) AS sorted")
        .selectExpr(*KEY, "tags", f"explode(array({distinct_ways})) AS ways")
        .selectExpr(
            "*",
            "explode(array(sort_array(concat(ways.first_node, ways.last_node)))) AS ends",
        )
        .where("size(array_distinct(ends)) < size(ways)")
        .where(
            "size(filter(ends, (node, at) -> at % 2 = 1 AND node != get(ends, at - 1))) = 0"
        )
        .selectExpr(
            "dataset",
            "-id AS osm_id",
            "tags",
            "array(ways.path) AS pieces",
            "'shared_junction' AS problem",
        )
    )


def apply_repairs(shapes: DataFrame, repaired: DataFrame) -> DataFrame:
    """Replace invalid shapes with their repaired versions, dropping those whose repaired geometry is empty."""
    invalid_keys = repaired.selectExpr("dataset", "osm_id", "false AS is_point")
    valid_shapes = shapes.withColumn("is_point", col("geom_layer") == "point").join(
        invalid_keys, invalid_keys.columns, "left_anti"
    )
    return valid_shapes.drop("is_point").unionByName(
        repaired.where("size(geom.pieces) > 0").drop("problem")
    )
