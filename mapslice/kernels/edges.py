"""Exact geometric predicates for points and edges. Edges are ``(4, n)`` arrays of ``x1, y1, x2, y2``."""

from fractions import Fraction

import numpy as np

# Relative error bound: the sign of a 2x2 determinant of differences is reliable if its magnitude exceeds this
# fraction of the summed magnitudes of its terms (Shewchuk, 1997).
ROUNDING_TOLERANCE = 3.4e-16


def pick(edges: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``edges[:, indices]`` with contiguous rows for fast row-wise arithmetic."""
    return edges.take(indices, axis=1)


def side(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the orientation of each point relative to its edge: 1 if left, -1 if right, 0 if exactly collinear."""
    x1, y1, x2, y2 = edges
    det_left = (x1 - x) * (y2 - y)
    det_right = (x2 - x) * (y1 - y)
    signs = np.sign(det_left - det_right)
    is_uncertain = np.abs(det_left - det_right) < ROUNDING_TOLERANCE * (
        np.abs(det_left) + np.abs(det_right)
    )
    for i in (
        np.flatnonzero(is_uncertain & has_length(edges)) if is_uncertain.any() else ()
    ):
        ax, ay, bx, by, px, py = map(Fraction, (*edges[:, i], x[i], y[i]))
        exact_det = (ax - px) * (by - py) - (bx - px) * (ay - py)
        signs[i] = (exact_det > 0) - (exact_det < 0)
    return signs


def has_length(edges: np.ndarray) -> np.ndarray:
    return (edges[0] != edges[2]) | (edges[1] != edges[3])


def in_bbox(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = edges
    return ~(
        ((x < x1) & (x < x2))
        | ((x > x1) & (x > x2))
        | ((y < y1) & (y < y2))
        | ((y > y1) & (y > y2))
    )


def holds(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return whether each point lies on its edge, including the endpoints."""
    return (side(edges, x, y) == 0) & in_bbox(edges, x, y)


def edges_cross(edges_a: np.ndarray, edges_b: np.ndarray) -> np.ndarray:
    """Return whether each pair of edges properly intersects, crossing at a point interior to both."""
    return (side(edges_a, *edges_b[:2]) * side(edges_a, *edges_b[2:]) < 0) & (
        side(edges_b, *edges_a[:2]) * side(edges_b, *edges_a[2:]) < 0
    )
