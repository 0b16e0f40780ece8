"""Spatial predicates and distances between a feature and an area, computed from their edges within one grid cell.

Each kernel takes the area's tile columns followed by the feature's, and returns one result per row.
A small feature is passed as its pieces and an is-polygon flag instead of tile columns.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from mapslice.functions.geometry import EARTH_RADIUS
from mapslice.kernels.arrays import iter_index_pairs, build_struct_array
from mapslice.kernels.edges import edges_cross, has_length, pick, side
from mapslice.kernels.outlines import TILE_FIELDS, Tiles


class _TilePair:
    """State shared by all kernels: point-in-polygon results for the feature's vertices, and crossing edge pairs."""

    def __init__(self, columns: Sequence[pa.Array]):
        area = columns[: len(TILE_FIELDS)]
        feature = columns[len(TILE_FIELDS) :]
        self.size = len(area[0])
        self.area = Tiles.read(area)
        self.feature = (
            Tiles.read(feature)
            if len(feature) == len(area)
            else Tiles.whole(*feature, self.area.window)
        )
        self.own, self.other = feature_edges, area_edges = (
            self.feature.edges,
            self.area.edges,
        )
        self.vertex_rows, vertices = self.in_window(
            feature_edges.row, feature_edges.ends[:2]
        )
        self.inside, self.on_outline = self.area.walls.locate(
            self.vertex_rows, *vertices
        )
        self.n_inside = np.bincount(
            self.vertex_rows[self.inside | self.on_outline], minlength=self.size
        )
        crossings = [np.empty((2, 0), np.int64)]
        for i, j in area_edges.level_with(
            feature_edges.row,
            np.minimum(*feature_edges.ends[1::2]),
            np.maximum(*feature_edges.ends[1::2]),
        ):
            crossings.append(
                np.array([i, j])[
                    :,
                    edges_cross(pick(feature_edges.ends, i), pick(area_edges.ends, j)),
                ]
            )
        self.crossing, self.crossed = np.hstack(crossings)

    def any_in(self, *rows: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate(rows), minlength=self.size) > 0

    def in_window(
        self, rows: np.ndarray, rays: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter to the points or rays whose origin lies within the windows of both tiles."""
        indices = np.flatnonzero(
            self.feature.spans(rows, *rays[:2]) & self.area.spans(rows, *rays[:2])
        )
        return rows[indices], pick(rays, indices)

    def meeting(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: the geometries intersect; edges cross or a vertex of one is strictly inside the other."""
        rows, area_vertices = self.in_window(self.other.row, self.other.ends[:2])
        in_feature, on_boundary = self.feature.walls.locate(rows, *area_vertices)
        enters_interior = self.any_in(
            self.vertex_rows[self.inside & ~self.on_outline],
            rows[in_feature & ~on_boundary],
            self.own.row[self.crossing],
        )
        return (
            enters_interior | (self.n_inside > 0) | self.any_in(rows[on_boundary]),
            enters_interior,
        )

    def has_corner(self, row_mask: np.ndarray, in_area: bool) -> np.ndarray:
        """Return whether a sector at any vertex lies inside the feature and, per ``in_area``, in or outside the area.

        Vertices of both geometries are tested. If no edges cross, every region enclosed by the two boundaries has such
        a sector as a corner.
        """
        edges = np.hstack([self.own.ends, self.other.ends])
        rows = np.concatenate([self.own.row, self.other.row])
        indices = np.flatnonzero(row_mask[rows] & has_length(edges))
        forward_rays = pick(edges, indices)
        rows, rays = self.in_window(
            np.tile(rows[indices], 2),
            np.hstack([forward_rays, forward_rays[[2, 3, 0, 1]]]),
        )
        matches = self.feature.walls.flanks(rows, rays) & (
            self.area.walls.flanks(rows, rays) == in_area
        )
        return self.any_in(rows[matches.any(axis=0)])


def contact(*columns: pa.Array) -> pa.Array:
    """Return ``meets`` (intersects), ``shares_area`` (interiors overlap) and ``n_inside`` (vertices in the area)."""
    pair = _TilePair(columns)
    intersects, enters_interior = pair.meeting()
    has_area = pair.any_in(pair.feature.walls.row[pair.feature.walls.mark != 0])
    shares_area = has_area & (
        enters_interior
        | pair.has_corner(has_area & intersects & ~enters_interior, in_area=True)
    )
    return build_struct_array(
        meets=intersects, shares_area=shares_area, n_inside=pair.n_inside
    )


def containment(*columns: pa.Array) -> pa.Array:
    """Return ``escapes`` (part of the polygon lies outside the area) and ``n_inside`` (vertices in the area)."""
    pair = _TilePair(columns)
    # An edge that crosses the shared boundary of two adjacent pieces of the area stays inside the area.
    on_shared_boundary = np.zeros(len(pair.crossing), bool)
    starts = np.searchsorted(pair.crossing, pair.crossing)
    for i, j in iter_index_pairs(
        starts, np.searchsorted(pair.crossing, pair.crossing, side="right") - starts
    ):
        a = pick(pair.other.ends, pair.crossed[i])
        b = pick(pair.other.ends, pair.crossed[j])
        on_shared_boundary[
            i[(i != j) & (side(a, *b[:2]) == 0) & (side(a, *b[2:]) == 0)]
        ] = True
    exits_area = pair.any_in(
        pair.vertex_rows[~pair.inside & ~pair.on_outline],
        pair.own.row[pair.crossing[~on_shared_boundary]],
    )
    return build_struct_array(
        escapes=exits_area | pair.has_corner(~exits_area, in_area=False),
        n_inside=pair.n_inside,
    )


def degrees_apart(*columns: pa.Array) -> pa.Array:
    """Return the minimum planar ``distance`` in degrees, or 0 if the geometries intersect."""
    return _compute_distances(_TilePair(columns), on_sphere=False)


def metres_apart(*columns: pa.Array) -> pa.Array:
    """Return the minimum great-circle ``distance`` in metres, or 0 if the geometries intersect."""
    return _compute_distances(_TilePair(columns), on_sphere=True)


def _compute_distances(pair: _TilePair, on_sphere: bool) -> pa.Array:
    distance = np.where(pair.meeting()[0], 0.0, np.inf)
    disjoint_indices = np.flatnonzero(distance[pair.own.row] > 0)
    for i, j in pair.other.paired_with(pair.own.row[disjoint_indices]):
        a = pick(pair.own.ends, disjoint_indices[i])
        b = pick(pair.other.ends, j)
        edge_distances = np.minimum(
            _point_to_edge_distance(*a[:2], b, on_sphere),
            _point_to_edge_distance(*b[:2], a, on_sphere),
        )
        np.minimum.at(distance, pair.own.row[disjoint_indices[i]], edge_distances)
    return build_struct_array(distance=distance)


def _point_to_edge_distance(
    x: np.ndarray, y: np.ndarray, edges: np.ndarray, on_sphere: bool
) -> np.ndarray:
    """Return the distance from each point to the nearest point on its edge.

    On the sphere, the nearest point is found in an equirectangular projection centred on the query point.
    """
    px = edges[0] - x
    py = edges[1] - y
    dx = edges[2] - edges[0]
    dy = edges[3] - edges[1]
    x_scale_sq = np.cos(np.radians(y)) ** 2 if on_sphere else 1.0
    t = np.clip(
        -(x_scale_sq * px * dx + py * dy)
        / np.maximum(x_scale_sq * dx * dx + dy * dy, 1e-300),
        0,
        1,
    )
    dlon, dlat = px + t * dx, py + t * dy
    if not on_sphere:
        return np.hypot(dlon, dlat)
    dlon, dlat, y = np.radians([dlon, dlat, y])
    haversine = (
        np.sin(dlat / 2) ** 2 + np.cos(y) * np.cos(y + dlat) * np.sin(dlon / 2) ** 2
    )
    return 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
