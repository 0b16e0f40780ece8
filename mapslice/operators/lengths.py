"""Line length aggregation by area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline

from mapslice.functions import geometry
from mapslice.operators import tiles
from mapslice.operators.area_index import (
    ALL_INSIDE,
    ANY_NEAR,
    AreaIndex,
    raster_mask_sql,
)


def length_by_area(
    lines: DataFrame, index: AreaIndex, group_columns: Sequence[str]
) -> DataFrame:
    """Sum great-circle line length (``length_m``) by area and ``group_columns``. Area boundaries count as inside.

    Each segment is clipped to the grid cells, then split where it crosses the lines through its tile's edges. Every
    resulting subsegment is entirely inside or outside, so only its midpoint is tested. Positions along a segment are
    parameterized from 0 to 1.
    """
    segments = (
        lines.select(*group_columns, explode(geometry.rings()).alias("ring"))
        .select(
            *group_columns,
            inline(geometry.ring_edges("ring")),
            index.cell_size.alias("cell_size"),
        )
        .where("x1 != x2 OR y1 != y2")
        .withColumn(
            "metres", geometry.great_circle_metres(*map(col, ("x1", "y1", "x2", "y2")))
        )
    )

    def cell_crossings_sql(axis: str, cell: str) -> str:
        return ", ".join(
            f"try_divide(({cell} + {n}) * cell_size - {axis}1, {axis}2 - {axis}1)"
            for n in (0, 1)
        )

    crossings_x = cell_crossings_sql("x", "grid_col")
    crossings_y = cell_crossings_sql("y", "grid_row")
    endpoints = {
        axis: ", ".join(
            f"{axis}1 + ({axis}2 - {axis}1) * {t}" for t in ("enters", "leaves")
        )
        for axis in "xy"
    }
    raster_mask = raster_mask_sql(
        *(
            f"{func}({endpoints[axis]})"
            for func in ("least", "greatest")
            for axis in "xy"
        )
    )
    clipped_segments = (
        tiles.explode_edge_cells(segments)
        # Assign a segment that lies on a grid line to the cells on one side only, to avoid double counting.
        .where(
            "(x1 != x2 OR floor(x1 / cell_size) = grid_col) AND (y1 != y2 OR floor(y1 / cell_size) = grid_row)"
        )
        .selectExpr(
            "*",
            f"shiftright(grid_col, {tiles.BLOCK_BITS}) AS block",
            f"""inline(array(struct(
                greatest(0D, least({crossings_x}), least({crossings_y})) AS enters,
                least(1D, greatest({crossings_x}), greatest({crossings_y})) AS leaves)))""",
        )
        .selectExpr("*", f"if(leaves > enters, {raster_mask}, NULL) AS squares")
    )

    start_side = tiles.side_sql("e", "x1", "y1")
    end_side = tiles.side_sql("e", "x2", "y2")
    edge_crossings = f"transform(tile.edges, e -> try_divide({start_side}, {start_side} - {end_side}))"
    split_points = f"sort_array(concat(array(enters, leaves), filter({edge_crossings}, t -> t > enters AND t < leaves)))"
    subsegments = """transform(
        slice(cuts, 2, size(cuts)),
        (stop, at) -> struct(
            stop - cuts[at] AS share,
            x1 + (x2 - x1) * (stop + cuts[at]) / 2 AS x,
            y1 + (y2 - y1) * (stop + cuts[at]) / 2 AS y))"""
    in_bbox = tiles.bbox_intersects_sql("e", "part.x", "part.y", "part.x", "part.y")
    is_covered = f"{tiles.inside_sql('part.x', 'part.y')} OR exists(tile.edges, e -> {in_bbox} AND {start_side} = 0 AND {end_side} = 0)"
    covered_fraction = f"aggregate({subsegments}, 0D, (share, part) -> if({is_covered}, share + part.share, share))"
    return (
        index.look_up(clipped_segments, where=f"{ALL_INSIDE} OR {ANY_NEAR}")
        .selectExpr("*", f"if({ALL_INSIDE}, NULL, {split_points}) AS cuts")
        .selectExpr(
            index.key,
            *group_columns,
            f"metres * if(cuts IS NULL, leaves - enters, {covered_fraction}) AS inside",
        )
        .groupBy(index.key, *group_columns)
        .agg(F.sum("inside").alias("length_m"))
    )
