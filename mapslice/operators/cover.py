"""Compute how much of each area is covered by a class of polygons, counting overlaps once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, expr

from mapslice.functions import geometry
from mapslice.functions.identity import fingerprint
from mapslice.kernels import overlay
from mapslice.operators import tiles
from mapslice.operators.area_index import AreaIndex
from mapslice.runtime import broadcast_keys_if_small, stage, stage_with_count, union_all

# Tolerance, in square degrees, for rounding error from polygons that only touch an area.
_EPSILON = 1e-13
_SPLIT_FACTOR = 8
# Coordinate precision in degrees. A smaller window is treated as a point.
_RESOLUTION = 1e-7


def coverage_by_area(
    polygons: DataFrame, index: AreaIndex, group_col: str, max_polygons: int = 128
) -> DataFrame:
    """Compute ``cover``, the planar area covered by at least one polygon, per indexed area and ``group_col`` value.

    No geometric union is built. The plane is partitioned into windows that are measured independently and summed,
    with an error far below one percent. Each window starts as a grid cell and is subdivided while more than
    ``max_polygons`` outlines cross it, unless a polygon fully covers it. This bounds the number of outlines per row.
    A window smaller than the coordinate precision counts as fully covered by the polygons that contain its centre.
    """
    shapes = polygons.select(
        group_col, "geom", fingerprint(["geom"]).alias("row_id")
    ).dropDuplicates([group_col, "row_id"])
    shapes = shapes.withColumns({**geometry.extent(), "cell_size": index.cell_size})
    tiled = (
        tiles.tile_shapes(shapes, [group_col, "row_id", *geometry.BBOX_FIELDS])
        .select(
            group_col,
            "grid_row",
            "block",
            "tile",
            *geometry.BBOX_FIELDS,
            expr("explode(sequence(first_col, last_col)) grid_col"),
        )
        .withColumn("side", index.cell_size)
        .selectExpr(
            "*",
            "grid_col * side AS west",
            "grid_row * side AS south",
            "size(tile.edges) = 0 AS fills",
        )
    )
    window_key = [group_col, "west", "south", "side"]
    leaf_dfs = []
    while True:
        tiled = stage(tiled, "windows")
        dense_windows = tiled.groupBy(window_key).agg(
            count_if(~col("fills")).alias("n"), F.max("fills").alias("is_full")
        )
        dense_windows, n_dense = stage_with_count(
            dense_windows.where(col("n") > max_polygons), "crowds"
        )
        if not n_dense:
            leaf_dfs.append(tiled)
            break
        flagged = tiled.join(
            broadcast_keys_if_small(dense_windows.drop("n"), n_dense),
            window_key,
            "left",
        )
        leaf_dfs.append(flagged.where("is_full IS NULL OR fills"))
        tiled = _split(flagged.where("NOT is_full").drop("is_full"))

    # Polygons that fully cover a window map to an identical tile, so collect_set deduplicates them.
    bounds_sql = "west, south, west + side AS east, south + side AS north"
    windows = (
        union_all(leaf_dfs)
        .groupBy(
            group_col,
            "grid_row",
            "grid_col",
            "block",
            expr(f"struct({bounds_sql}) AS window"),
        )
        .agg(
            expr(
                f"collect_set(if(fills, struct({bounds_sql}, 1L AS parity, array() AS edges), tile)) AS polygons"
            )
        )
    )
    covered_area_udf = arrow_udf(overlay.covered_area, "double")
    return (
        index.look_up(windows)
        .select(
            index.key,
            group_col,
            covered_area_udf("window", "polygons", "tile").alias("cover"),
        )
        .groupBy(index.key, group_col)
        .agg(F.sum("cover").alias("cover"))
        .where(col("cover") > _EPSILON)
    )


def _split(tiled: DataFrame) -> DataFrame:
    """Subdivide each polygon's window, keeping the subwindows that it fully covers or that its outline crosses."""

    def explode_subwindows_sql(axis: str, origin_col: str) -> str:
        low, high = (
            f"least(greatest(floor(({axis}{bound} - {origin_col}) / side), 0), {_SPLIT_FACTOR - 1})"
            for bound in ("min", "max")
        )
        return f"explode(sequence({low}, {high})) AS part_{axis}"

    centre = "(west + side / 2)", "(south + side / 2)"
    bbox_intersects = tiles.bbox_intersects_sql(
        "e", "west", "south", "west + side", "south + side"
    )
    line_intersects = f"abs({tiles.side_sql('e', *centre)}) <= (abs(e.x2 - e.x1) + abs(e.y2 - e.y1)) * side / 2"
    return (
        tiled.withColumn("side", col("side") / _SPLIT_FACTOR)
        .selectExpr("*", explode_subwindows_sql("x", "west"))
        .selectExpr("*", explode_subwindows_sql("y", "south"))
        .withColumns(
            {
                "west": expr("west + part_x * side"),
                "south": expr("south + part_y * side"),
            }
        )
        .withColumn(
            "fills",
            expr(
                f"side < {_RESOLUTION}D OR NOT exists(tile.edges, e -> {bbox_intersects} AND {line_intersects})"
            ),
        )
        .where(f"NOT fills OR {tiles.inside_sql(*centre)}")
        .drop("part_x", "part_y")
    )
