"""Detect self-intersecting or self-touching boundaries and rebuild them as valid rings."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from mapslice.kernels.arrays import (
    FlatGeometries,
    iter_index_pairs,
    build_pieces_array,
    split,
)
from mapslice.kernels.edges import edges_cross, has_length, holds
from mapslice.kernels.outlines import Edges
from mapslice.kernels.rings import nest_rings

# Rounding an intersection to the nearest representable point can create a new one; noding usually converges in a
# few passes. A boundary that has not converged within this limit yields a null result.
_MAX_NODING_PASSES = 100


def is_tangled(pieces: pa.Array) -> pa.Array:
    """Return whether any two non-adjacent edges of each geometry intersect, ignoring zero-length edges."""
    geometries = FlatGeometries(pieces)
    edges = geometries.edges()
    nonzero = has_length(edges)
    edges = edges[:, nonzero]
    ring = geometries.vertex_ring[nonzero]
    row = geometries.vertex_row[nonzero]
    ring_size = np.bincount(ring)
    self_intersects = np.zeros(len(pieces), bool)
    for i, j in _find_candidate_pairs(edges, row):
        non_adjacent = (ring[i] != ring[j]) | (
            (abs(i - j) != 1) & (abs(i - j) != ring_size[ring[i]] - 1)
        )
        a = edges[:, i[non_adjacent]]
        b = edges[:, j[non_adjacent]]
        touches = (
            holds(a, *b[:2]) | holds(a, *b[2:]) | holds(b, *a[:2]) | holds(b, *a[2:])
        )
        self_intersects[row[i[non_adjacent]][touches | edges_cross(a, b)]] = True
    return pa.array(self_intersects)


def untangle(pieces: pa.Array) -> pa.Array:
    """Rebuild each geometry as valid pieces using the even-odd rule.

    The result is empty if no area is enclosed, and null if rounding prevents noding from converging.
    """
    geometries = FlatGeometries(pieces)
    repaired = []
    for edges in split(
        geometries.edges().T, np.bincount(geometries.vertex_row, minlength=len(pieces))
    ):
        if (noded_edges := _split_at_intersections(edges.T)) is None:
            repaired.append(None)
            continue
        rings = _trace_rings(noded_edges)
        repaired.append(
            nest_rings(rings, [ring[:2].mean(axis=0, keepdims=True) for ring in rings])[
                0
            ]
        )
    return build_pieces_array(repaired)


def _find_candidate_pairs(
    edges: np.ndarray, row: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of edges in the same row whose bounding boxes overlap, using a west-to-east sweep."""
    unique_x, ranks = np.unique(np.sort(edges[::2], axis=0), return_inverse=True)
    west, east = ranks.reshape(2, -1) + row * len(unique_x)
    south, north = np.sort(edges[1::2], axis=0)
    order = np.argsort(west)
    starts = np.arange(len(order)) + 1
    for a, b in iter_index_pairs(
        starts, np.searchsorted(west[order], east[order], side="right") - starts
    ):
        i, j = order[a], order[b]
        overlaps_y = (south[i] <= north[j]) & (south[j] <= north[i])
        yield i[overlaps_y], j[overlaps_y]


def _split_at_intersections(edges: np.ndarray) -> np.ndarray | None:
    """Split edges at every intersection. Pairs of coincident segments enclose no area and are removed."""
    for _ in range(_MAX_NODING_PASSES):
        split_points = [{(x1, y1), (x2, y2)} for x1, y1, x2, y2 in edges.T.tolist()]
        for i, j in _find_candidate_pairs(edges, np.zeros(edges.shape[1], np.int64)):
            crossing = edges_cross(edges[:, i], edges[:, j])
            points = _intersection_points(edges[:, i[crossing]], edges[:, j[crossing]])
            intersections = [(i[crossing], points), (j[crossing], points)]
            for edge_idx, endpoints in (
                (i, edges[:2, j]),
                (i, edges[2:, j]),
                (j, edges[:2, i]),
                (j, edges[2:, i]),
            ):
                touching = holds(edges[:, edge_idx], *endpoints)
                intersections.append((edge_idx[touching], endpoints[:, touching]))
            for edge_indices, coords in intersections:
                for edge_idx, coord in zip(edge_indices.tolist(), coords.T.tolist()):
                    split_points[edge_idx].add(tuple(coord))
        segment_counts = Counter()
        for points, is_steep in zip(
            split_points, abs(edges[3] - edges[1]) > abs(edges[2] - edges[0])
        ):
            ordered = sorted(
                points, key=(lambda point: point[::-1]) if is_steep else None
            )
            segment_counts.update(
                min(a, b) + max(a, b) for a, b in zip(ordered, ordered[1:])
            )
        edges = (
            np.array([edge for edge, count in segment_counts.items() if count % 2])
            .reshape(-1, 4)
            .T
        )
        if all(len(points) <= 2 for points in split_points):
            return edges
    return None


def _intersection_points(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    dir_a = a[2:] - a[:2]
    dir_b = b[2:] - b[:2]
    offset = b[:2] - a[:2]
    det = dir_a[0] * dir_b[1] - dir_a[1] * dir_b[0]
    t = np.divide(
        offset[0] * dir_b[1] - offset[1] * dir_b[0],
        det,
        out=np.full(len(det), 0.5),
        where=det != 0,
    )
    return np.clip(
        a[:2] + t * dir_a, np.minimum(b[:2], b[2:]), np.maximum(b[:2], b[2:])
    )


def _trace_rings(edges: np.ndarray) -> list[np.ndarray]:
    """Trace simple rings from fully noded edges, pairing edges that bound the same interior sector at a junction."""
    adjacency = defaultdict(list)
    for x1, y1, x2, y2 in edges.T.tolist():
        adjacency[x1, y1].append((x2, y2))
        adjacency[x2, y2].append((x1, y1))
    row = np.zeros(edges.shape[1], np.int64)
    boundary = Edges(edges, row, mark=row + 1, n_rows=1)
    successors = {}
    for point, neighbours in adjacency.items():
        if len(neighbours) > 2:
            neighbours.sort(
                key=lambda other: math.atan2(other[1] - point[1], other[0] - point[0])
            )
            if not boundary.flanks(row[:1], np.array([point + neighbours[0]]).T)[0, 0]:
                neighbours.append(neighbours.pop(0))
        for a, b in zip(neighbours[::2], neighbours[1::2]):
            successors[a, point], successors[b, point] = b, a
    rings = []
    for prev_point, point in list(successors):
        path = {prev_point: None}
        while (prev_point, point) in successors:
            next_point = successors.pop((prev_point, point))
            del successors[next_point, point]
            if point in path:
                ring = [point]
                while point in path:
                    ring.append(path.popitem()[0])
                rings.append(np.array(ring))
            path[point] = None
            prev_point, point = point, next_point
    return rings
