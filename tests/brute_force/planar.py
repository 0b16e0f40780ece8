"""Planar spatial predicates in exact rational arithmetic, with no grid or perturbation.

Areas are computed by splitting the plane into vertical slabs at every vertex and edge intersection.
"""

import math
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise

import numpy as np

EARTH_RADIUS = 6378137.0


class Shape:
    def __init__(self, kind: str, pieces: list):
        self.kind, self.pieces = kind, pieces
        self.vertices = [point for piece in pieces for ring in piece for point in ring]
        edge_rows = [
            (*a, *b, piece_index)
            for piece_index, piece in enumerate(pieces)
            for ring in piece
            for a, b in pairwise(ring if len(ring) > 1 else ring * 2)
        ]
        self.edges = np.array(edge_rows, float).reshape(-1, 5)
        self.low, self.high = (
            ufunc(self.edges[:, :2], self.edges[:, 2:4])
            for ufunc in (np.minimum, np.maximum)
        )
        self.box = (
            *self.low.min(axis=0, initial=np.inf).tolist(),
            *self.high.max(axis=0, initial=-np.inf).tolist(),
        )

    @classmethod
    def of(cls, geom: dict) -> "Shape":
        return cls(
            geom["kind"],
            [
                [[(p["x"], p["y"]) for p in ring] for ring in piece]
                for piece in geom["pieces"]
            ],
        )

    def edges_near(self, west, south, east, north) -> list:
        overlaps_bbox = (self.low <= (float(east), float(north))).all(axis=1) & (
            self.high >= (float(west), float(south))
        ).all(axis=1)
        return self.edges[overlaps_bbox].tolist()

    def is_near(self, other: "Shape", margin: float = 0.0) -> bool:
        a, b = self.box, other.box
        return (
            a[0] - margin <= b[2]
            and b[0] - margin <= a[2]
            and a[1] - margin <= b[3]
            and b[1] - margin <= a[3]
        )

    def on_outline(self, point) -> bool:
        return any(
            _orientation(edge, point) == 0 and _in_bbox(edge, point)
            for edge in self.edges_near(*point, *point)
        )

    def holds(self, point) -> bool:
        if self.on_outline(point):
            return True
        odd_crossing_pieces = set()
        for edge in (
            self.edges_near(*point, math.inf, point[1])
            if self.kind == "polygon"
            else ()
        ):
            if (edge[1] > point[1]) != (edge[3] > point[1]) and (
                _orientation(edge, point) > 0
            ) == (edge[3] > edge[1]):
                odd_crossing_pieces ^= {edge[4]}
        return bool(odd_crossing_pieces)


def _orientation(edge, point) -> Fraction | int:
    if tuple(point) in (tuple(edge[:2]), tuple(edge[2:4])):
        return 0
    x1, y1, x2, y2, x, y = map(Fraction, (*edge[:4], *point))
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def _bbox(edge) -> tuple:
    return (
        min(edge[0], edge[2]),
        min(edge[1], edge[3]),
        max(edge[0], edge[2]),
        max(edge[1], edge[3]),
    )


def _in_bbox(edge, point) -> bool:
    west, south, east, north = _bbox(edge)
    return west <= point[0] <= east and south <= point[1] <= north


def _share_endpoint(a, b) -> bool:
    return a[:2] in (b[:2], b[2:4]) or a[2:4] in (b[:2], b[2:4])


def edges_intersect(a, b) -> bool:
    (a_west, a_south, a_east, a_north), (b_west, b_south, b_east, b_north) = _bbox(
        a
    ), _bbox(b)
    if a_west > b_east or b_west > a_east or a_south > b_north or b_south > a_north:
        return False
    if _share_endpoint(a, b):
        return True
    return (
        _orientation(a, b[:2]) * _orientation(a, b[2:4]) <= 0
        and _orientation(b, a[:2]) * _orientation(b, a[2:4]) <= 0
    )


def _intersecting_edges(a: Shape, b: Shape):
    return (
        (edge, other)
        for edge in a.edges_near(*b.box)
        for other in b.edges_near(*_bbox(edge))
        if edges_intersect(edge, other)
    )


def _ring_starts_inside(a: Shape, b: Shape) -> list[bool]:
    return [b.holds(ring[0]) for piece in a.pieces for ring in piece]


def meets(a: Shape, b: Shape) -> bool:
    return a.is_near(b) and (
        any(_ring_starts_inside(a, b))
        or any(_ring_starts_inside(b, a))
        or any(_intersecting_edges(a, b))
    )


def _intersection_fraction(edge, other) -> Fraction | None:
    start = _orientation(other, edge[:2])
    end = _orientation(other, edge[2:4])
    return None if start == end else Fraction(start, start - end)


def _interpolate(edge, fraction: Fraction) -> tuple[Fraction, Fraction]:
    x1, y1, x2, y2 = map(Fraction, edge[:4])
    return x1 + fraction * (x2 - x1), y1 + fraction * (y2 - y1)


@cache
def _line_equation(*edge: float) -> tuple:
    """Return the x range, intercept and slope of a non-vertical edge."""
    x1, y1, x2, y2 = map(Fraction, edge)
    slope = (y2 - y1) / (x2 - x1)
    return min(edge[::2]), max(edge[::2]), y1 - slope * x1, slope


def iter_trapezoids(shapes: list[Shape], west: float, east: float):
    """Yield the area of each trapezoid between shape boundaries and the indices of the shapes that cover it."""
    slab_bounds = {
        x for shape in shapes for x, _ in shape.vertices if west <= x <= east
    } | {west, east}
    for a, b in [
        *combinations(shapes, 2),
        *((shape, shape) for shape in shapes if len(shape.edges) < 50),
    ]:
        intersections = (
            (edge, _intersection_fraction(edge, other))
            for edge, other in _intersecting_edges(a, b)
            if not _share_endpoint(edge, other)
        )
        slab_bounds |= {
            _interpolate(edge, fraction)[0]
            for edge, fraction in intersections
            if fraction is not None
        }
    pending_edges = sorted(
        (*_line_equation(*edge), shape_index, piece_index)
        for shape_index, shape in enumerate(shapes)
        for *edge, piece_index in shape.edges_near(west, -math.inf, east, math.inf)
        if edge[0] != edge[2]
    )[::-1]
    active_edges = []
    for left, right in pairwise(sorted(x for x in slab_bounds if west <= x <= east)):
        while pending_edges and pending_edges[-1][0] <= left:
            active_edges.append(pending_edges.pop())
        active_edges = [line for line in active_edges if line[1] > left]
        mid_x, crossings, odd_crossing_pieces = (
            (Fraction(left) + Fraction(right)) / 2,
            [],
            set(),
        )
        for _, _, intercept, slope, shape_index, piece_index in active_edges:
            crossings.append(
                (float(y := intercept + slope * mid_x), y, shape_index, piece_index)
            )
        for (low, exact_low, *piece_key), (high, exact_high, *_) in pairwise(
            sorted(crossings)
        ):
            odd_crossing_pieces ^= {tuple(piece_key)}
            if odd_crossing_pieces and exact_low != exact_high:
                yield (right - left) * (high - low), {
                    shape_index for shape_index, _ in odd_crossing_pieces
                }


def shares_area(a: Shape, b: Shape) -> bool:
    if not any(_intersecting_edges(a, b)) and any(
        ring_area(piece[0]) for piece in a.pieces
    ):
        return meets(a, b)
    return any(
        len(covering_shapes) == 2
        for _, covering_shapes in iter_trapezoids(
            [a, b], max(a.box[0], b.box[0]), min(a.box[2], b.box[2])
        )
    )


def belongs_to_area(feature: Shape, area: Shape) -> bool:
    return feature.is_near(area) and (
        shares_area if feature.kind == "polygon" else meets
    )(feature, area)


def covers(outer: Shape, inner: Shape) -> bool:
    if not any(_intersecting_edges(inner, outer)):
        return all(_ring_starts_inside(inner, outer)) and not any(
            _ring_starts_inside(outer, inner)
        )
    return not any(
        covering_shapes == {0}
        for _, covering_shapes in iter_trapezoids(
            [inner, outer], inner.box[0], inner.box[2]
        )
    )


def fraction_inside(edge, area: Shape) -> float:
    """Return the fraction of a segment that lies inside an area or on its boundary."""
    intersections = (
        _intersection_fraction(edge, other) for other in area.edges_near(*_bbox(edge))
    )
    breakpoints = sorted(
        {
            Fraction(0),
            Fraction(1),
            *(
                fraction
                for fraction in intersections
                if fraction is not None and 0 < fraction < 1
            ),
        }
    )
    return float(
        sum(
            stop - start
            for start, stop in pairwise(breakpoints)
            if area.holds(_interpolate(edge, (start + stop) / 2))
        )
    )


def great_circle(x1, y1, x2, y2):
    x1, y1, x2, y2 = map(np.radians, (x1, y1, x2, y2))
    return (
        2
        * EARTH_RADIUS
        * np.arcsin(
            np.sqrt(
                np.sin((y2 - y1) / 2) ** 2
                + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
            )
        )
    )


def distance(
    a: Shape, b: Shape, search_radius: float, on_sphere: bool = False
) -> float:
    """Return the minimum distance between shapes within ``search_radius`` degrees, by ternary search along each edge."""
    if not a.is_near(b, search_radius):
        return math.inf
    if meets(a, b):
        return 0.0
    distance_fn = (
        great_circle if on_sphere else lambda x1, y1, x2, y2: np.hypot(x2 - x1, y2 - y1)
    )
    bbox_padding = np.array(
        [-search_radius, -search_radius, search_radius, search_radius]
    )
    a_edges = a.edges_near(*b.box + bbox_padding)
    b_edges = b.edges_near(*a.box + bbox_padding)
    vertex_edge_pairs = [
        (*edge[offset : offset + 2], *other[:4])
        for edges, other_edges in ((a_edges, b_edges), (b_edges, a_edges))
        for edge in edges
        for other in other_edges
        for offset in (0, 2)
    ]
    if not vertex_edge_pairs:
        return math.inf
    x, y, x1, y1, x2, y2 = np.array(vertex_edge_pairs).T
    upper_bounds = distance_fn(x, y, x1, y1)
    x, y, x1, y1, x2, y2 = np.array(vertex_edge_pairs)[
        upper_bounds - 1.1 * distance_fn(x1, y1, x2, y2) <= upper_bounds.min()
    ].T
    low, high = np.zeros(len(x)), np.ones(len(x))
    for _ in range(90):
        thirds = np.array([2 * low + high, low + 2 * high]) / 3
        left_dist, right_dist = distance_fn(
            x, y, x1 + thirds * (x2 - x1), y1 + thirds * (y2 - y1)
        )
        low = np.where(left_dist < right_dist, low, thirds[0])
        high = np.where(left_dist < right_dist, thirds[1], high)
    return float(left_dist.min())


def ring_area(ring) -> Fraction:
    return (
        abs(
            sum(
                Fraction(a[0]) * Fraction(b[1]) - Fraction(b[0]) * Fraction(a[1])
                for a, b in pairwise(ring)
            )
        )
        / 2
    )


def mercator(point) -> tuple[float, float]:
    latitude = math.radians(min(max(point[1], -85.0511), 85.0511))
    return EARTH_RADIUS * math.radians(point[0]), EARTH_RADIUS * math.asinh(
        math.tan(latitude)
    )


def mercator_area(ring) -> float:
    return float(ring_area(list(map(mercator, ring))))


def crosses_itself(ring) -> bool:
    deduplicated_ring = [
        point for i, point in enumerate(ring) if i == 0 or point != ring[i - 1]
    ]
    segments = Shape("line", [[[a, b]] for a, b in pairwise(deduplicated_ring)])
    return any(
        1 < other[4] - edge[4] < len(deduplicated_ring) - 2
        for edge, other in _intersecting_edges(segments, segments)
    )
