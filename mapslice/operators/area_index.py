"""A spatial index for joining against areas, which are tiled and staged with size statistics."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, expr, lit, nullifzero

from mapslice.functions import geometry
from mapslice.kernels import raster
from mapslice.kernels.outlines import TILE_FIELDS
from mapslice.operators import tiles
from mapslice.operators.skew import SALT_COLUMN, salt_skewed_keys
from mapslice.runtime import broadcast_if_small, fits_broadcast, stage_with_metrics
from mapslice.schema import validate_choice

CELL_SIZE = 0.25
UNITS = ("degrees", "metres")

# Each cell's window is padded by this fraction of the cell size, so a feature smaller than twice the padding fits in
# the window of the cell that contains its centre.
_CELL_MARGIN = 0.125
# If the mean or maximum edge count per tile exceeds its limit, the cell size is reduced, down to _FINEST_CELL.
_EDGES_PER_TILE = 32
_MOST_EDGES = 4096
_FINEST_CELL = 2.0**-6
_FIRST_COLUMN_MASK = 0x0101010101010101
# Predicates that test a feature's ``squares`` mask against the tile's raster. A feature matching neither is outside.
ALL_INSIDE = "(picture.inside & squares) = squares"
ANY_NEAR = "(picture.near & squares) != 0"
_TILE_BYTES, _EDGE_BYTES = 200, 56
# Tiles are passed to Python as flat columns, which Spark converts several times faster than nested structs.
TILE_COLUMNS = [f"tile.{name}" for name in TILE_FIELDS]


def check_radius(radius: float, unit: str) -> None:
    validate_choice(unit, UNITS, "unit")
    if not 0 <= radius < math.inf:
        raise ValueError(f"the radius must be zero or more, not {radius}")


@dataclass(frozen=True)
class AreaIndex:
    """The tiles of a set of areas, staged once and reusable across joins.

    Each tile has an 8x8 raster, ``picture``, stored as bitmasks of the pixels ``inside`` and ``near`` the outline.
    """

    tiles: DataFrame
    key: str
    cell_size: Column
    margin: tiles.Margin
    radius: float
    bounds: tuple[float | None, ...]
    grid_rows: tuple[int | None, int | None]
    is_broadcast: bool

    @classmethod
    def build(
        cls,
        areas: DataFrame,
        key: str = "boundary_id",
        *,
        row_id: str = "boundary_id",
        radius: float = 0.0,
        unit: str = "degrees",
        cell_size: float | Column | None = None,
    ) -> "AreaIndex":
        """Index the polygons in ``geom``. Rows are identified by ``row_id``, and those sharing a ``key`` form one area.

        ``radius`` buffers each area, in planar degrees or in metres on the sphere. ``cell_size`` is in degrees and is
        rounded up to a power of two; by default it adapts to the complexity of the outlines. It never affects results.
        The tiles are broadcast only if their measured size is small enough.
        """
        check_radius(radius, unit)
        on_sphere = unit == "metres"
        radius_degrees = (
            math.degrees(radius / geometry.EARTH_RADIUS) if on_sphere else float(radius)
        )
        margin = tiles.Margin(_CELL_MARGIN, radius_degrees, on_sphere)
        size = cell_size
        if not isinstance(size, Column):
            size = lit(next_power_of_two(max(cell_size or CELL_SIZE, radius_degrees)))
        shapes = areas.select(
            key, col(row_id).alias("row_id"), "geom", size.alias("cell_size")
        )
        staged, metrics = stage_with_metrics(
            tiles.tile_shapes(shapes, [key], margin).withColumn(
                "picture", _rasterise_tile(radius_degrees)
            ),
            "area-tiles",
            n_bytes=F.sum(
                F.size("tile.edges").cast("bigint") * _EDGE_BYTES + _TILE_BYTES
            ),
            edges_per_tile=avg(nullifzero(F.size("tile.edges"))),
            most_edges=F.max(F.size("tile.edges")),
            first_row=F.min("grid_row"),
            last_row=F.max("grid_row"),
            west=F.min("tile.west"),
            south=F.min("tile.south"),
            east=F.max("tile.east"),
            north=F.max("tile.north"),
        )
        edge_ratio = max(
            (metrics["edges_per_tile"] or 0) / _EDGES_PER_TILE,
            (metrics["most_edges"] or 0) / _MOST_EDGES,
        )
        if cell_size is None and edge_ratio > 1 and radius_degrees <= CELL_SIZE / 2:
            refined_size = max(CELL_SIZE / edge_ratio / 2, _FINEST_CELL)
            return cls.build(
                areas,
                key,
                row_id=row_id,
                radius=radius,
                unit=unit,
                cell_size=refined_size,
            )
        bounds = tuple(metrics[side] for side in ("west", "south", "east", "north"))
        grid_rows = metrics["first_row"], metrics["last_row"]
        n_bytes = metrics["n_bytes"] or 0
        is_broadcast = fits_broadcast(areas.sparkSession, n_bytes)
        return cls(
            broadcast_if_small(staged, n_bytes),
            key,
            size,
            margin,
            radius,
            bounds,
            grid_rows,
            is_broadcast,
        )

    @property
    def is_empty(self) -> bool:
        return self.bounds[0] is None

    def may_reach(self, *extent: Column | str) -> Column:
        """Return a cheap bounding-box prefilter, which can be pushed down to Parquet for stored coordinates."""
        west, south, east, north = map(lit, self.bounds)
        xmin, ymin, xmax, ymax = (
            col(side) if isinstance(side, str) else side for side in extent
        )
        return (xmax >= west) & (xmin <= east) & (ymax >= south) & (ymin <= north)

    def join_sides(
        self, df: DataFrame, on: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the input rows, the tiles, and the join keys to use in addition to ``grid_row`` and ``block``.

        One block of cells can contain a whole city, so skewed keys are salted for shuffle joins. Streaming input cannot
        be counted in advance and is not salted.
        """
        if self.is_broadcast or df.isStreaming:
            return df, self.tiles, list(on)
        return *salt_skewed_keys(df, self.tiles, [*on, "grid_row", "block"]), [
            *on,
            SALT_COLUMN,
        ]

    def look_up(
        self,
        df: DataFrame,
        on: Sequence[str] = (),
        where: str = "true",
        how: str = "inner",
    ) -> DataFrame:
        """Join rows that have a ``grid_row``, ``grid_col`` and ``block`` to the ``tile`` of each area in that cell."""
        df, area_tiles, on = self.join_sides(df, on)
        aliases = {name: f"tile_{name}" for name in (*on, "grid_row", "block")}
        keys_match = " AND ".join(
            f"{name} = {alias}" for name, alias in aliases.items()
        )
        condition = expr(
            f"{keys_match} AND grid_col >= first_col AND grid_col <= last_col AND ({where})"
        )
        return df.join(area_tiles.withColumnsRenamed(aliases), condition, how).drop(
            SALT_COLUMN, f"tile_{SALT_COLUMN}"
        )


def fits_raster_sql(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return SQL testing whether a bounding box fits in the raster of the cell that contains its centre."""
    return f"greatest({xmax} - {xmin}, {ymax} - {ymin}) < {1.99 * _CELL_MARGIN}D * cell_size"


def raster_mask_sql(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return SQL for the bitmask of the pixels that a bounding box covers in its cell's raster."""

    def pixel_index(coord: str, cell: str) -> str:
        return f"int(floor(({coord} / cell_size - {cell} + {_CELL_MARGIN}D) * {8 / (1 + 2 * _CELL_MARGIN)}D))"

    def mask_west_of(column: str) -> str:
        return f"(shiftleft(1L, {column}) - 1) * {_FIRST_COLUMN_MASK}L"

    west = pixel_index(xmin, "grid_col")
    east = pixel_index(xmax, "grid_col")
    south = pixel_index(ymin, "grid_row")
    north = pixel_index(ymax, "grid_row")
    column_mask = f"~({mask_west_of(west)}) & ({mask_west_of(east)} | shiftleft({_FIRST_COLUMN_MASK}L, {east}))"
    return f"({column_mask} & shiftleft(-1L, 8 * {south}) & shiftrightunsigned(-1L, 56 - 8 * {north}))"


def _rasterise_tile(radius_degrees: float) -> Column:
    def rasterise(*columns: pa.Array) -> pa.Array:
        return raster.draw(radius_degrees, tiles.TOLERANCE, *columns)

    return arrow_udf(rasterise, "inside bigint, near bigint")(*TILE_COLUMNS)


def next_power_of_two(value: float) -> float:
    return 2.0 ** math.ceil(math.log2(value))
