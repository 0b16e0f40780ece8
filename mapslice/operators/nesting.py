"""Polygon containment hierarchies, such as a building within an estate within a province."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    log2,
    shiftright,
    struct,
)

from mapslice.functions import geometry
from mapslice.functions.identity import fingerprint
from mapslice.operators.area_index import AreaIndex
from mapslice.operators.ranking import number_rows
from mapslice.operators.spatial_join import CONTAINMENT, relate
from mapslice.runtime import (
    run_concurrently,
    hint_shuffle_join,
    broadcast_keys_if_small,
    stage,
    stage_keys,
    stage_with_metrics,
)

_MIN_EXTENT = 2.0**-20
_CELL_KEY = ["dataset", "grid", "grid_col", "grid_row"]
_MEASURES = ("way_area", *geometry.BBOX_FIELDS, "width", "height")
_MAY_ENCLOSE = """big.way_area > way_area AND big.width >= width AND big.height >= height
    AND big.xmin <= xmin AND big.ymin <= ymin AND big.xmax >= xmax AND big.ymax >= ymax"""
_CROWD, _RUN_BITS = 256, 5


def polygon_nesting(polygons: DataFrame) -> DataFrame:
    """Count the ids of larger covering polygons (``n_enclosing``) per dataset and id.

    ``parent_id`` is the covering polygon with the smallest area. Geometry is compared once per distinct outline,
    regardless of how many rows or ids share it.
    """
    fingerprinted = polygons.where(
        "osm_id IS NOT NULL AND way_area IS NOT NULL"
    ).select(
        "dataset",
        "osm_id",
        "way_area",
        "geom",
        fingerprint(["dataset", "way_area", "geom"]).alias("outline"),
    )
    id_outlines, covering_pairs = run_concurrently(
        polygons.sparkSession,
        [
            lambda: stage_keys(fingerprinted.drop("geom").distinct(), "members"),
            lambda: _find_covering_outlines(fingerprinted.drop("osm_id")),
        ],
    )
    outline_counts = id_outlines.groupBy("dataset", "osm_id").agg(
        count("*").alias("n_outlines")
    )
    # Ids that share the same single outline are interchangeable, so collapse them to the lowest id and a count.
    representatives = (
        id_outlines.join(outline_counts, ["dataset", "osm_id"])
        .groupBy(
            col("outline").alias("outer"),
            "way_area",
            expr("if(n_outlines > 1, osm_id, NULL)"),
        )
        .agg(F.min("osm_id").alias("owner_id"), count("*").alias("n_owners"))
        .select("outer", "way_area", "owner_id", "n_owners")
    )
    enclosing = (
        id_outlines.drop("way_area")
        .join(hint_shuffle_join(covering_pairs), "outline")
        .join(representatives, "outer")
        .where("owner_id != osm_id")
        .groupBy("dataset", "osm_id", "owner_id", "n_owners")
        .agg(F.min("way_area").alias("way_area"))
        .groupBy("dataset", "osm_id")
        .agg(
            F.sum("n_owners").alias("n_owners"),
            F.min(struct("way_area", "owner_id")).alias("smallest"),
        )
    )
    return outline_counts.join(enclosing, ["dataset", "osm_id"], "left").selectExpr(
        "dataset",
        "osm_id",
        "CAST(coalesce(n_owners, 0) AS int) AS n_enclosing",
        "smallest.owner_id AS parent_id",
    )


def _find_covering_outlines(polygons: DataFrame) -> DataFrame:
    """Return ``(outline, outer)`` pairs where ``outer`` is larger than ``outline`` and covers it.

    Sizes span many orders of magnitude, so the index is hierarchical, with one grid per size ``level``. Each outline
    is indexed in the few cells its bounding box overlaps at its own level, and probes that level and all coarser
    ones with its lower-left corner.
    """
    level = expr(
        f"ceil(log2(greatest(xmax - xmin, ymax - ymin, {_MIN_EXTENT}D)) / 2) * 2"
    )
    # Outlines with more vertices get more tiles, up to 256 per axis, to keep the edge count per tile low.
    tile_depth = least(ceil(log2(geometry.n_vertices() / 32)), lit(8))
    outlines, metrics = stage_with_metrics(
        polygons.dropDuplicates(["outline"])
        .withColumns(geometry.extent())
        .selectExpr("*", "xmax - xmin AS width", "ymax - ymin AS height")
        .withColumns({"level": level, "outer_cell": F.pow(2, level - tile_depth)}),
        "outlines",
        levels=collect_set("level"),
    )

    def cell_index_sql(coordinate: str) -> str:
        return f"floor({coordinate} / pow(2, grid - 1))"

    outers = (
        outlines.selectExpr(
            "dataset", "level AS grid", "outline", "outer_cell", *_MEASURES
        )
        .selectExpr(
            "*",
            f"explode(sequence({cell_index_sql('xmin')}, {cell_index_sql('xmax')})) AS grid_col",
        )
        .selectExpr(
            "*",
            f"explode(sequence({cell_index_sql('ymin')}, {cell_index_sql('ymax')})) AS grid_row",
        )
    )
    inners = (
        outlines.select("dataset", "level", "outline", *_MEASURES)
        .withColumn(
            "grid", explode(lit(sorted(metrics["levels"])).cast("array<bigint>"))
        )
        .where("grid >= level")
        .selectExpr(
            "*",
            f"{cell_index_sql('xmin')} AS grid_col",
            f"{cell_index_sql('ymin')} AS grid_row",
        )
    )
    bbox_matches = _join_enclosing_extents(inners, outers)
    candidates = stage(
        bbox_matches.selectExpr("outline", "big.outline AS outer", "big.outer_cell"),
        "candidates",
    )
    outer_geoms = outlines.selectExpr("outline AS outer", "outer_cell", "geom")
    outer_geoms = outer_geoms.join(
        stage_keys(candidates.select("outer").distinct(), "outers"),
        "outer",
        "left_semi",
    )
    index = AreaIndex.build(
        outer_geoms, "outer", row_id="outer", cell_size=col("outer_cell")
    )
    inner_geoms = candidates.join(
        hint_shuffle_join(
            outlines.selectExpr("outline", "geom", "'polygon' AS geom_layer")
        ),
        "outline",
    )
    is_covered = ~col("escapes") & (col("n_inside") == geometry.n_vertices())
    return (
        relate(inner_geoms, index, CONTAINMENT)
        .where(is_covered)
        .select("outline", "outer")
    )


def _join_enclosing_extents(inners: DataFrame, outers: DataFrame) -> DataFrame:
    """Join each inner row to the outer rows (``big``) in its cell with a larger area and an enclosing bounding box.

    In dense cells, outer rows are sorted in Z-order to cluster similar bounding boxes, then aggregated into a packed
    R-tree. An inner row descends only into nodes whose maximum area and extent could enclose it.
    """

    def join_tree_level(probes: DataFrame, entries: DataFrame) -> DataFrame:
        packed = entries.select(*_CELL_KEY, "run", struct("*").alias("big"))
        return (
            probes.join(hint_shuffle_join(packed), [*_CELL_KEY, "run"])
            .where(_MAY_ENCLOSE)
            .drop("run")
        )

    spans = (
        array(F.min(field), F.max(field) - F.min(field)).alias(f"{field}_span")
        for field in geometry.BBOX_FIELDS
    )
    dense_cells, metrics = stage_with_metrics(
        outers.groupBy(_CELL_KEY)
        .agg(count("*").alias("n"), *spans)
        .where(col("n") > _CROWD),
        "crowded",
        n_cells=count("*"),
        largest=F.max("n"),
    )
    dense_cells, root = broadcast_keys_if_small(dense_cells, metrics["n_cells"]), lit(
        0
    ).cast("bigint")
    sparse_matches = join_tree_level(
        *(
            df.join(dense_cells, _CELL_KEY, "left_anti").withColumn("run", root)
            for df in (inners, outers)
        )
    )
    if not metrics["n_cells"]:
        return sparse_matches

    dense_outers = outers.join(dense_cells, _CELL_KEY).select(
        *outers.columns, _z_order_key().alias("curve")
    )
    ranked = stage(
        number_rows(dense_outers, _CELL_KEY, ["curve", "outline"], "rank"), "ranked"
    )
    frontier = inners.join(dense_cells, _CELL_KEY, "left_semi").withColumn("run", root)
    for shift in reversed(range(_RUN_BITS, metrics["largest"].bit_length(), _RUN_BITS)):
        tree_nodes = ranked.groupBy(
            *_CELL_KEY, shiftright("rank", shift).alias("child")
        ).agg(
            *(
                (F.min if name.endswith("min") else F.max)(name).alias(name)
                for name in _MEASURES
            )
        )
        frontier = join_tree_level(
            frontier, tree_nodes.withColumn("run", shiftright("child", _RUN_BITS))
        )
        frontier = frontier.withColumn("run", col("big.child")).drop("big")
    leaves = ranked.select(*outers.columns, shiftright("rank", _RUN_BITS).alias("run"))
    return sparse_matches.unionByName(join_tree_level(frontier, leaves))


def _z_order_key() -> Column:
    """Interleave the leading bits of the four bounding box coordinates, each normalized to its range in the cell."""
    quantized = [
        f"floor(nvl(try_divide({c} - {c}_span[0], {c}_span[1]), 0) * {2**15 - 1})"
        for c in geometry.BBOX_FIELDS
    ]
    bits = " + ".join(
        f"{1 << i} * bit_get({coordinate}, bit)"
        for i, coordinate in enumerate(quantized)
    )
    return expr(f"aggregate(sequence(14, 0), 0L, (curve, bit) -> 16 * curve + {bits})")
