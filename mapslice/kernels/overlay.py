"""Compute the union area of a few overlapping polygons, clipped to a small window and an area boundary."""

import numpy as np
import pyarrow as pa

from mapslice.kernels.arrays import fields, parent_indices, concat_ranges, flatten_lists
from mapslice.kernels.outlines import Tiles

_POLYGON, _AREA, _WINDOW = range(3)
# A band with intersecting edges is repeatedly split into _CUTS sub-bands until its entire area is within both
# tolerances: relative (a fraction of its window) and absolute (square degrees).
_CUTS, _SHARE_ERROR, _AREA_ERROR = 4, 1e-5, 1e-9
_MAX_CROSSINGS = 1 << 18


def covered_area(windows: pa.Array, polygons: pa.Array, areas: pa.Array) -> pa.Array:
    """Return the area of each window that lies inside its ``areas`` tile and at least one of its ``polygons`` tiles.

    The window is split into horizontal bands at every vertex. If no edges intersect in a band, the covered width
    varies linearly, so the midpoint rule is exact; other bands are subdivided. Windows are normalised to unit squares
    and stacked vertically, so that all rows are processed in a single sweep.
    """
    west, south, east, north = fields(windows, "west", "south", "east", "north")
    polygon_tiles, counts = flatten_lists(polygons)
    rows = np.arange(len(windows))
    window_edges = [
        (np.array([x, south, x, north]), rows, rows, np.ones_like(rows))
        for x in (west, east)
    ]
    groups = [
        _walls(Tiles.read_structs(polygon_tiles), parent_indices(counts)),
        _walls(Tiles.read_structs(areas), rows),
        *window_edges,
    ]
    edges, row, tile, mark = (
        np.concatenate(column, axis=-1) for column in zip(*groups)
    )
    role = np.repeat(
        [_POLYGON, _AREA, _WINDOW, _WINDOW], [len(group[1]) for group in groups]
    )
    x, y = (edges[::2] - west[row]) / (east - west)[row], (edges[1::2] - south[row]) / (
        north - south
    )[row]
    mask = (y[0] < 1) & (y[1] > 0) & (y[0] < y[1]) & (x.max(axis=0) >= 0)
    x, y, row, labels = (
        x[:, mask],
        y[:, mask],
        row[mask],
        np.array([role, tile, mark])[:, mask],
    )
    y_min, y_max = np.clip(y, 0, 1) + row

    coverage = np.zeros(len(windows))
    band_bounds = np.unique([y_min, y_max])
    window_area = (east - west) * (north - south)
    tolerance = np.minimum(_SHARE_ERROR, _AREA_ERROR / window_area)
    stack = [(band_bounds[:-1], np.diff(band_bounds))]
    while stack:
        bottom, height = stack.pop()
        y_mid = bottom + height / 2
        first_band = np.searchsorted(y_mid, y_min)
        counts = np.searchsorted(y_mid, y_max) - first_band
        if counts.sum() > _MAX_CROSSINGS and len(bottom) > 1:
            stack += zip(np.array_split(bottom, 2), np.array_split(height, 2))
            continue
        edge_idx = parent_indices(counts)
        band = concat_ranges(first_band, counts)
        slope = ((x[1] - x[0]) / (y[1] - y[0]))[edge_idx]
        x_mid = x[0, edge_idx] + slope * (y_mid[band] - row[edge_idx] - y[0, edge_idx])
        width, needs_split = _sweep_bands(
            len(bottom), band, x_mid, slope * height[band] / 2, labels[:, edge_idx]
        )
        needs_split &= height > tolerance[bottom.astype(int)]
        coverage += np.bincount(
            bottom.astype(int), np.where(needs_split, 0, width * height), len(windows)
        )
        if needs_split.any():
            sub_height = np.repeat(height[needs_split] / _CUTS, _CUTS)
            stack.append(
                (
                    np.repeat(bottom[needs_split], _CUTS)
                    + sub_height * (np.arange(len(sub_height)) % _CUTS),
                    sub_height,
                )
            )
    return pa.array(coverage * window_area)


def _walls(tiles: Tiles, tile_row: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the edges in ``tiles.walls`` oriented south to north, with the row, tile and mark of each."""
    endpoints = tiles.walls.ends
    tile = tiles.walls.row
    return (
        np.where(endpoints[1] <= endpoints[3], endpoints, endpoints[[2, 3, 0, 1]]),
        tile_row[tile],
        tile,
        tiles.walls.mark,
    )


def _sweep_bands(
    n_bands: int, band, x_mid, half_dx, labels
) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's covered width at mid-height and whether an edge that affects coverage is crossed in it."""
    order = np.lexsort((-x_mid, band))
    band, x_mid, half_dx, (role, tile, mark) = (
        band[order],
        x_mid[order],
        half_dx[order],
        labels[:, order],
    )
    band_start = np.searchsorted(band, band)

    # Sweeping east to west, each edge enters its shape (1), exits it (-1), or moves between its pieces (0).
    shape_order = np.lexsort((tile, role, band))
    is_shape_start = np.diff(
        np.array([band, role, tile])[:, shape_order], prepend=-1
    ).any(axis=0)
    prefix_xor = np.concatenate([[0], np.bitwise_xor.accumulate(mark[shape_order])])
    outside_parity = prefix_xor[
        np.maximum.accumulate(np.arange(len(band)) * is_shape_start)
    ]
    depth_delta = np.empty(len(band), np.int64)
    depth_delta[shape_order] = (prefix_xor[1:] != outside_parity).astype(int) - (
        prefix_xor[:-1] != outside_parity
    )

    def compute_depth(target_role: int, order=slice(None)) -> np.ndarray:
        prefix_sum = np.concatenate(
            [[0], np.cumsum((depth_delta * (role == target_role))[order])]
        )
        return prefix_sum[1:] - prefix_sum[band_start]

    covered = (
        (compute_depth(_POLYGON) > 0)
        & (compute_depth(_AREA) > 0)
        & (compute_depth(_WINDOW) > 0)
    )
    width = np.bincount(
        band[:-1], np.where(covered[:-1], x_mid[:-1] - x_mid[1:], 0), n_bands
    )

    is_crossed = np.zeros(len(band), bool)
    for x_end in (x_mid - half_dx, x_mid + half_dx):
        sort_key = 4 * band - np.clip(x_end, -1, 2)
        is_crossed |= (
            np.maximum.accumulate(sort_key)
            - np.minimum.accumulate(sort_key[::-1])[::-1]
        ) > 1e-9
    # An edge is interior to the union if it stays covered even with every polygon at its narrowest in the band.
    narrowest_order = np.lexsort((depth_delta * abs(half_dx) - x_mid, band))
    is_interior = role == _POLYGON
    is_interior[narrowest_order] &= compute_depth(
        _POLYGON, narrowest_order
    ) > np.maximum(depth_delta[narrowest_order], 0)
    affects_coverage = ~is_interior & (x_mid >= 0) & (x_mid <= 1)
    return (
        width,
        np.bincount(band[is_crossed & affects_coverage], minlength=n_bands) > 0,
    )
