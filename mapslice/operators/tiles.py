"""Split shapes into tiles so that spatial joins become equi-joins on small rows.

A *tile* represents one shape within one cell of a square grid::

    struct<west, south, east, north, parity, edges: array<struct<x1, y1, x2, y2, mark>>>

It stores only the edges that intersect its bounds, but is enough to run a point-in-polygon test for any point within
them. A ray cast east from the point crosses some of those edges, then others outside the bounds. The outside edges
form chains that either exit the grid row to the north, which ``parity`` accumulates, or end at an endpoint of one of
the tile's own edges.

Instead of counting crossings, the test XORs each crossed edge's ``mark``, a 64-bit hash of its polygon part. The
result is non-zero exactly where some part is crossed an odd number of times, so overlapping parts act as their union.
Lines and points have a mark of 0 and enclose no area.

Cells fully inside a shape have no edges, and adjacent ones within a ``block`` of columns are merged into one row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_xor, expr, inline, lead

from mapslice.functions import geometry
from mapslice.kernels.edges import ROUNDING_TOLERANCE

BLOCK_BITS = 4

# Edges are assigned to every cell within this distance, which far exceeds any rounding error.
TOLERANCE = 1e-9
# Multiplier that splits a double into high and low halves whose products are exact (Dekker, 1971).
_VELTKAMP_SPLITTER = f"{2**27 + 1}D"


@dataclass(frozen=True)
class Margin:
    """Padding of a tile's bounds beyond its cell, as SQL expressions over ``cell_size`` and ``grid_row``.

    ``share`` is a fraction of the cell size, and ``degrees`` is added to it. With ``on_sphere`` these are degrees of
    arc, which span more longitude towards the poles.
    """

    share: float = 0.0
    degrees: float = 0.0
    on_sphere: bool = False

    @property
    def longitude_degrees(self) -> str:
        if not self.on_sphere:
            return f"{self.degrees}D"
        latitude = f"least((abs(grid_row + 0.5D) + 0.5D) * cell_size + {self.y}, 90D)"
        return f"least({self.degrees}D / cos(radians({latitude})), 360D)"

    @property
    def x(self) -> str:
        return f"({self.share}D * cell_size + {self.longitude_degrees})"

    @property
    def y(self) -> str:
        return f"({self.share}D * cell_size + {self.degrees}D)"


def with_cell(rows: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``grid_row``, ``grid_col`` and ``block`` for the point ``(x, y)``. Requires a ``cell_size`` column."""
    grid_col = f"floor({x} / cell_size)"
    return rows.selectExpr(
        "*",
        f"floor({y} / cell_size) AS grid_row",
        f"{grid_col} AS grid_col",
        f"shiftright({grid_col}, {BLOCK_BITS}) AS block",
    )


def explode_edge_cells(edges: DataFrame, margin: Margin = Margin()) -> DataFrame:
    """Explode each ``(x1, y1, x2, y2, cell_size)`` row into the cells along the edge, not its whole bounding box.

    Adds ``grid_row``, ``grid_col`` and ``step``, which indexes the edge's cells within a grid row from west to east.
    """
    pad_x = f"({margin.x} + {TOLERANCE}D)"
    pad_y = f"({margin.y} + {TOLERANCE}D)"

    def cells_between(a: str, b: str, pad: str) -> str:
        low = f"least({a}, {b}) - {pad}"
        high = f"greatest({a}, {b}) + {pad}"
        return f"sequence(floor(({low}) / cell_size), floor(({high}) / cell_size))"

    def x_within_row(endpoint: int) -> str:
        y = f"least(greatest(y{endpoint}, grid_row * cell_size - {pad_y}), (grid_row + 1) * cell_size + {pad_y})"
        return f"if(y1 = y2, x{endpoint}, x1 + (x2 - x1) * least(greatest(({y} - y1) / (y2 - y1), 0D), 1D))"

    return (
        edges.selectExpr(
            "*", f"explode({cells_between('y1', 'y2', pad_y)}) AS grid_row"
        )
        .selectExpr("*", f"{x_within_row(1)} AS x_in", f"{x_within_row(2)} AS x_out")
        .selectExpr(
            "*",
            f"posexplode({cells_between('x_in', 'x_out', pad_x)}) AS (step, grid_col)",
        )
        .drop("x_in", "x_out")
    )


def tile_shapes(
    shapes: DataFrame, keys: Sequence[str], margin: Margin = Margin()
) -> DataFrame:
    """Tile the union of the geometries in each ``keys`` group.

    ``shapes`` must have ``geom``, a power-of-two ``cell_size``, and a ``row_id`` that is unique within each group.
    The result has ``keys``, ``grid_row``, ``block``, ``first_col``, ``last_col`` and ``tile``. The single shuffle
    partitions by key and grid row, so even one very large boundary is spread over many tasks.
    """
    edges = (
        shapes.selectExpr(
            *keys,
            "cell_size",
            "row_id",
            "geom.kind",
            "posexplode(geom.pieces) AS (piece_no, piece)",
        )
        .selectExpr(
            *keys,
            "cell_size",
            "if(kind = 'polygon', xxhash64(row_id, piece_no), 0) AS mark",
            "explode(piece) AS ring",
        )
        .select(*keys, "cell_size", "mark", inline(geometry.ring_edges("ring")))
    )
    north = f"(grid_row + 1) * cell_size + {margin.y}"
    row_window = Window.partitionBy(*keys, "grid_row").orderBy("grid_col")
    boundary_cells = (
        explode_edge_cells(edges, margin)
        .repartition(*keys, "grid_row")
        .groupBy(*keys, "cell_size", "grid_row", "grid_col")
        .agg(
            expr("collect_list(struct(x1, y1, x2, y2, mark)) AS edges"),
            expr(
                f"bit_xor(if(step = 0 AND (y1 >= {north}) != (y2 >= {north}), mark, 0)) AS leaving"
            ),
        )
        .withColumns(
            {
                "parity": bit_xor("leaving").over(row_window),
                "next_col": lead("grid_col").over(row_window),
            }
        )
    )
    # Part 0 is the cell itself. Later parts fill the gap to the next boundary cell, if the gap is inside the shape.
    gap_blocks = f"sequence(shiftright(grid_col + 1, {BLOCK_BITS}), shiftright(next_col - 1, {BLOCK_BITS}))"
    interior_blocks = (
        f"if(parity != 0 AND next_col > grid_col + 1, {gap_blocks}, array())"
    )
    return (
        boundary_cells.selectExpr(
            "*",
            f"posexplode(concat(array(shiftright(grid_col, {BLOCK_BITS})), {interior_blocks})) AS (part, block)",
        )
        .selectExpr(
            "*",
            f"if(part = 0, grid_col, greatest(grid_col + 1, shiftleft(block, {BLOCK_BITS}))) AS first_col",
            f"if(part = 0, grid_col, least(next_col, shiftleft(block + 1, {BLOCK_BITS})) - 1) AS last_col",
        )
        .selectExpr(
            *keys,
            "grid_row",
            "block",
            "first_col",
            "last_col",
            f"""struct(
                first_col * cell_size - {margin.x} AS west, grid_row * cell_size - {margin.y} AS south,
                (last_col + 1) * cell_size + {margin.x} AS east, {north} AS north,
                parity, if(part = 0, edges, array()) AS edges
            ) AS tile""",
        )
    )


def side_sql(edge: str, x: str, y: str) -> str:
    """Build SQL for the orientation determinant: twice the signed area of the triangle formed by an edge and a point.

    The value is positive if the point is left of the edge, and is subject to rounding error.
    """
    return f"({' - '.join(_side_terms(edge, x, y))})"


def _side_terms(edge: str, x: str, y: str) -> tuple[str, str]:
    return (
        f"({edge}.x1 - {x}) * ({edge}.y2 - {y})",
        f"({edge}.x2 - {x}) * ({edge}.y1 - {y})",
    )


def exact_side_sql(edge: str, x: str, y: str) -> str:
    """Build SQL for a value with the exact sign of :func:`side_sql`. It is 0 only if the point is exactly collinear.

    When rounding makes the sign uncertain, the determinant is multiplied out and summed exactly as a nonoverlapping
    floating-point expansion (Shewchuk, 1997). Its largest component then gives the sign of the sum.
    """
    x1, y1, x2, y2 = (f"{edge}.{name}" for name in ("x1", "y1", "x2", "y2"))
    factors = (x1, y2), (f"-{x1}", y), (f"-{x}", y2), (f"-{x2}", y1), (x2, y), (x, y1)

    def split_double(value: str) -> tuple[str, str]:
        high = f"({_VELTKAMP_SPLITTER} * {value} - ({_VELTKAMP_SPLITTER} * {value} - {value}))"
        return high, f"({value} - {high})"

    products = ", ".join(
        f"{a} * {b}" for a in split_double("pair[0]") for b in split_double("pair[1]")
    )
    terms = f"flatten(transform(array({', '.join(f'array({a}, {b})' for a, b in factors)}), pair -> array({products})))"
    total = "(sums[0] + part)"
    error = (
        f"(sums[0] - ({total} - ({total} - sums[0]))) + (part - ({total} - sums[0]))"
    )
    two_sum_step = f"concat(array({total}, {error}), slice(sums, 2, size(sums)))"
    expansion = f"filter(aggregate(reverse(parts), array(term), (sums, part) -> {two_sum_step}), part -> abs(part) > 0)"
    exact = f"coalesce(get(aggregate({terms}, array(0D), (parts, term) -> {expansion}), 0), 0D)"
    approx, (det_left, det_right) = side_sql(edge, x, y), _side_terms(edge, x, y)
    return f"if(abs({approx}) >= {ROUNDING_TOLERANCE}D * (abs({det_left}) + abs({det_right})), {approx}, {exact})"


def bbox_intersects_sql(edge: str, west: str, south: str, east: str, north: str) -> str:
    """Build a SQL predicate for whether an edge's bounding box intersects the given box."""
    return f"""(greatest({edge}.y1, {edge}.y2) >= {south} AND least({edge}.y1, {edge}.y2) <= {north}
        AND greatest({edge}.x1, {edge}.x2) >= {west} AND least({edge}.x1, {edge}.x2) <= {east})"""


def on_outline_sql(x: str, y: str) -> str:
    """Build a SQL predicate for whether a point lies on an edge of ``tile``."""
    return f"exists(tile.edges, e -> {bbox_intersects_sql('e', x, y, x, y)} AND {exact_side_sql('e', x, y)} = 0)"


def inside_sql(x: str, y: str) -> str:
    """Build a point-in-polygon SQL predicate for a point within ``tile``. It is undefined on the shape's boundary."""
    crosses_ray = f"((e.y1 > {y}) != (e.y2 > {y}) AND ({exact_side_sql('e', x, y)} > 0) = (e.y2 > {y}))"
    start, end = (
        f"(e.x{n} >= tile.east AND e.y{n} > {y} AND e.y{n} < tile.north)"
        for n in (1, 2)
    )
    next_parity = f"if({crosses_ray} != ({start} != {end}), so_far ^ e.mark, so_far)"
    return f"(aggregate(tile.edges, tile.parity, (so_far, e) -> {next_parity}) != 0)"
