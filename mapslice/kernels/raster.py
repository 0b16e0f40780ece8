"""Rasterise each tile to 8x8 bitmasks, so that Spark can locate most features with a few bitwise operations."""

import numpy as np
import pyarrow as pa

from mapslice.kernels.arrays import build_struct_array
from mapslice.kernels.edges import pick
from mapslice.kernels.outlines import Tiles


def draw(radius: float, tolerance: float, *columns: pa.Array) -> pa.Array:
    """Return bitmasks of the cells fully ``inside`` the geometry and those ``near`` (within ``radius`` of) its boundary.

    The grid covers the tile's window excluding the ``radius`` buffer, in row-major order from the south-west corner.
    """
    tiles = Tiles.read(columns)
    boundary_tiles = np.flatnonzero(tiles.edges.count)
    rows = np.repeat(boundary_tiles, 64)
    cell = np.tile(np.arange(64), len(boundary_tiles))
    west, south, east, north = (bound[rows] for bound in tiles.window)
    cell_size = (north - south - 2 * radius) / 8
    x = (west + east) / 2 + (cell % 8 - 3.5) * cell_size
    y = (south + north) / 2 + (cell // 8 - 3.5) * cell_size
    half_size = cell_size / 2 + tolerance
    search_dx = half_size + (east - west) / 2 - 4 * cell_size
    search_dy = half_size + radius

    on_boundary, near = np.zeros((2, len(rows)), bool)
    for cell_idx, edge_idx in tiles.edges.level_with(
        rows, y - search_dy, y + search_dy
    ):
        endpoints = pick(tiles.edges.ends, edge_idx) - [
            x[cell_idx],
            y[cell_idx],
            x[cell_idx],
            y[cell_idx],
        ]
        near[
            cell_idx[
                _intersects_box(endpoints, search_dx[cell_idx], search_dy[cell_idx])
            ]
        ] = True
        if radius:
            on_boundary[
                cell_idx[
                    _intersects_box(endpoints, half_size[cell_idx], half_size[cell_idx])
                ]
            ] = True
    inside = ~(on_boundary if radius else near)
    inside[inside] = tiles.walls.locate(rows[inside], x[inside], y[inside])[0]

    masks = np.array([np.where(tiles.parity != 0, -1, 0), np.zeros_like(tiles.parity)])
    masks[:, boundary_tiles] = (
        np.packbits([inside, near], bitorder="little").view("<i8").reshape(2, -1)
    )
    return build_struct_array(inside=masks[0], near=masks[1])


def _intersects_box(
    endpoints: np.ndarray, half_width: np.ndarray, half_height: np.ndarray
) -> np.ndarray:
    """Return whether each edge intersects an axis-aligned box centred on the origin."""
    x1, y1, x2, y2 = endpoints
    width, height = abs(x2 - x1), abs(y2 - y1)
    bbox_disjoint = (abs(x1 + x2) > width + 2 * half_width) | (
        abs(y1 + y2) > height + 2 * half_height
    )
    return ~bbox_disjoint & (
        abs(x1 * y2 - x2 * y1) <= width * half_height + height * half_width
    )
