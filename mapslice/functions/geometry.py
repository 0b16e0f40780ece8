"""Constructors, measurements and projections for geometry columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    asin,
    atan,
    coalesce,
    col,
    concat,
    concat_ws,
    cos,
    degrees,
    expr,
    flatten,
    get,
    greatest,
    hypot,
    least,
    lit,
    log,
    pi,
    radians,
    sin,
    sinh,
    size,
    sort_array,
    sqrt,
    struct,
    tan,
    transform,
    try_divide,
    when,
    xxhash64,
)

from mapslice.schema import validate_choice

# Web Mercator sphere radius in metres, and the latitude limit of the projection's square extent.
EARTH_RADIUS = 6378137.0
MAX_LATITUDE = 85.0511

LON_LAT = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"

BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def make_vertex(x: Column | str, y: Column | str) -> Column:
    return struct(_to_column(x).alias("x"), _to_column(y).alias("y"))


def make_geometry(kind: Column | str, parts: Column) -> Column:
    """Build a geometry struct. ``kind`` is the geometry type, given as a literal or a column."""
    return struct(lit(kind).alias("kind"), parts.alias("pieces"))


def make_single_ring_geometry(kind: Column | str, ring: Column | str) -> Column:
    """Build a single-part geometry from one ring or linestring."""
    return make_geometry(kind, array(array(ring)))


def rings(geom: Column | str = "geom") -> Column:
    return flatten(_to_column(geom)["pieces"])


def vertices(geom: Column | str = "geom") -> Column:
    return flatten(rings(geom))


def first_vertex(geom: Column | str = "geom") -> Column:
    return get(get(get(_to_column(geom)["pieces"], 0), 0), 0)


def n_vertices(geom: Column | str = "geom") -> Column:
    return size(vertices(geom)).alias("n_vertices")


def extent(geom: Column | str = "geom") -> dict[str, Column]:
    """Return the ``xmin``, ``ymin``, ``xmax`` and ``ymax`` bounds, which are null if there are no vertices."""
    points = vertices(geom)
    xs, ys = points["x"], points["y"]
    return dict(
        zip(BBOX_FIELDS, (array_min(xs), array_min(ys), array_max(xs), array_max(ys)))
    )


def bounding_box(geom: Column | str = "geom") -> Column:
    """Return the :func:`extent` as a struct."""
    return struct(*(bound.alias(name) for name, bound in extent(geom).items()))


def ring_edges(ring: Column | str) -> Column:
    """Return one ``(x1, y1, x2, y2)`` edge per vertex of a ring or linestring.

    The last edge has zero length, so every vertex starts exactly one edge and points need no special handling.
    """
    ring = _to_column(ring)
    end_points = concat(F.slice(ring, 2, size(ring)), F.slice(ring, -1, 1))
    edges = arrays_zip(ring["x"], ring["y"], end_points["x"], end_points["y"])
    return edges.cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")


def has_repeated_vertex(geom: Column | str = "geom") -> Column:
    """Check whether a polygon has duplicate vertices other than the closing vertex of each ring."""
    distinct_hashes = array_distinct(
        transform(vertices(geom), lambda vertex: xxhash64(vertex))
    )
    return size(distinct_hashes) + size(rings(geom)) < size(vertices(geom))


def remove_spikes(geom: Column | str = "geom") -> Column:
    """Remove a polygon's spikes (retraced edges that enclose no area). Rings are split into individual edges."""

    def cancel_edge_pairs(edges: Column) -> Column:
        def is_last_of_odd_run(edge: Column, i: Column) -> Column:
            is_odd = ~edge.eqNullSafe(get(edges, i - 1)) | (
                (i - array_position(edges, edge)) % 2 == 1
            )
            return (edge[0] != edge[1]) & ~edge.eqNullSafe(get(edges, i + 1)) & is_odd

        return F.filter(edges, is_last_of_odd_run)

    def to_undirected_edges(ring: Column) -> Column:
        return transform(
            F.slice(ring, 2, size(ring)), lambda end, i: sort_array(array(ring[i], end))
        )

    edges = transform(
        _to_column(geom)["pieces"],
        lambda part: sort_array(flatten(transform(part, to_undirected_edges))),
    )
    return make_geometry("polygon", transform(edges, cancel_edge_pairs))


def total(values: Column) -> Column:
    """Sum a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def planar_length(geom: Column | str = "geom") -> Column:
    """Compute the planar length in the geometry's coordinate units."""

    def compute_edge_lengths(ring: Column) -> Column:
        end_points = F.slice(ring, 2, size(ring))
        return transform(
            end_points,
            lambda end, i: hypot(end["x"] - ring[i]["x"], end["y"] - ring[i]["y"]),
        )

    return total(flatten(transform(rings(geom), compute_edge_lengths)))


def ring_area(ring: Column) -> Column:
    """Compute a ring's unsigned area with the shoelace formula.

    Coordinates are taken relative to the first vertex to preserve precision for small rings far from the origin.
    """

    def add_cross_product(acc: Column, point: Column) -> Column:
        origin = coalesce(acc["origin"], point)
        x = point["x"] - origin["x"]
        y = point["y"] - origin["y"]
        twice_area = acc["twice"] + (acc["x"] * y - x * acc["y"])
        return struct(
            origin.alias("origin"),
            x.alias("x"),
            y.alias("y"),
            twice_area.alias("twice"),
        )

    initial = expr(
        "named_struct('origin', CAST(NULL AS struct<x:double,y:double>), 'x', 0D, 'y', 0D, 'twice', 0D)"
    )
    return aggregate(
        ring, initial, add_cross_product, lambda acc: F.abs(acc["twice"]) / 2
    )


def to_mercator(point: Column) -> Column:
    latitude = radians(
        greatest(least(point["y"], lit(MAX_LATITUDE)), lit(-MAX_LATITUDE))
    )
    return make_vertex(
        radians(point["x"]) * EARTH_RADIUS,
        log(tan(pi() / 4 + latitude / 2)) * EARTH_RADIUS,
    )


def from_mercator(point: Column) -> Column:
    return make_vertex(
        degrees(point["x"] / EARTH_RADIUS),
        degrees(atan(sinh(point["y"] / EARTH_RADIUS))),
    )


def reproject(geom: Column | str, source: str, target: str) -> Column:
    """Convert a geometry between ``EPSG:4326`` and ``EPSG:3857``, preserving its structure."""
    geom = _to_column(geom)
    valid_crs = (LON_LAT, WEB_MERCATOR)
    if validate_choice(source, valid_crs, "coordinate system") == validate_choice(
        target, valid_crs, "coordinate system"
    ):
        return geom
    convert = to_mercator if target == WEB_MERCATOR else from_mercator
    parts = transform(
        geom["pieces"],
        lambda part: transform(part, lambda ring: transform(ring, convert)),
    )
    return make_geometry(geom["kind"], parts)


def mercator_area(ring: Column) -> Column:
    """Compute the area of a longitude/latitude ring in Web Mercator square metres."""
    return ring_area(transform(ring, to_mercator))


def way_area(parts: Column, n_shells: Column | None = None) -> Column:
    """Compute the Web Mercator area of shells minus holes. Parts beyond ``n_shells``, if given, are orphan holes."""
    n_shells = size(parts) if n_shells is None else n_shells

    def compute_signed_areas(part: Column, part_index: Column) -> Column:
        return transform(
            part,
            lambda ring, i: mercator_area(ring)
            * when((i == 0) & (part_index < n_shells), 1).otherwise(-1),
        )

    return total(flatten(transform(parts, compute_signed_areas)))


def as_collection(geom: Column | str = "geom") -> Column:
    """Split a geometry into an array of single-part geometries, so layers of different types can share a column."""
    geom = _to_column(geom)
    return transform(
        geom["pieces"], lambda part: make_geometry(geom["kind"], array(part))
    )


def polygon_wkt(geom: Column | str = "geom") -> Column:
    """Serialise a polygon geometry as well-known text (WKT)."""

    def to_wkt(coords: Column, depth: int) -> Column:
        if not depth:
            return concat_ws(" ", coords["x"], coords["y"])
        return concat(
            lit("("),
            array_join(transform(coords, lambda v: to_wkt(v, depth - 1)), ", "),
            lit(")"),
        )

    parts = _to_column(geom)["pieces"]
    return concat(
        lit("MULTIPOLYGON "), when(size(parts) > 0, to_wkt(parts, 3)).otherwise("EMPTY")
    )


def great_circle_metres(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Compute the haversine distance in metres between two longitude/latitude points."""
    sin_half_dlat = sin(radians(y2 - y1) / 2)
    sin_half_dlon = sin(radians(x2 - x1) / 2)
    hav = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(y1)) * cos(radians(y2)) * sin_half_dlon * sin_half_dlon
    )
    return asin(sqrt(least(hav, lit(1.0)))) * (2 * EARTH_RADIUS)


def distance_to_edge(x: Column, y: Column, edge: Column) -> Column:
    """Compute the planar distance from ``(x, y)`` to the nearest point on an edge."""
    dx = edge["x2"] - edge["x1"]
    dy = edge["y2"] - edge["y1"]
    px, py = x - edge["x1"], y - edge["y1"]
    fraction = least(
        greatest(try_divide(px * dx + py * dy, dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )
    return hypot(px - fraction * dx, py - fraction * dy)
