"""Prepare geometry for the GIS writers: project to Web Mercator, compute bounding boxes and pack rings as doubles."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mapslice.functions.geometry import EARTH_RADIUS, MAX_LATITUDE
from mapslice.kernels.arrays import FlatGeometries, offsets, split

# EPSG:3857 definitions as stored in SpatiaLite databases and shapefiles.
SRID = 3857
PROJ4 = "+proj=merc +a=6378137 +b=6378137 +lat_ts=0 +lon_0=0 +x_0=0 +y_0=0 +k=1 +units=m +nadgrids=@null +no_defs"
WKT = (
    'PROJCS["WGS_1984_Web_Mercator_Auxiliary_Sphere",GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",'
    'SPHEROID["WGS_1984",6378137.0,298.257223563]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]],'
    'PROJECTION["Mercator_Auxiliary_Sphere"],PARAMETER["False_Easting",0.0],PARAMETER["False_Northing",0.0],'
    'PARAMETER["Central_Meridian",0.0],PARAMETER["Standard_Parallel_1",0.0],'
    'PARAMETER["Auxiliary_Sphere_Type",0.0],UNIT["Meter",1.0]]'
)
VERTEX_BYTES = 16


@dataclass(frozen=True)
class LayerFile:
    """Streaming input for writing one layer file. ``shapes`` must be consumed before ``rows``.

    ``create(name, n_bytes)`` opens an output stream. ``rows`` yields attribute tables paired with their encoded shapes.
    Formats that store shapes in a separate file receive them through ``shapes`` instead, along with ``totals`` if the
    file is non-empty.
    """

    name: str
    create: Callable[[str, int], AbstractContextManager]
    layer: str
    fields: pa.Schema
    totals: dict | None
    shapes: Iterator[pa.Array]
    rows: Iterator[tuple[pa.Table, pa.Array]]
    work_dir: str | None


def project_pieces(
    pieces: pa.Array, clockwise: np.ndarray
) -> tuple[np.ndarray, list[list[list[bytes]]]]:
    """Project geometries to Web Mercator and return the ``(4, n)`` bounding boxes and each row's packed pieces.

    In rows where ``clockwise`` is set, shells are oriented clockwise and holes counter-clockwise.
    """
    shapes = FlatGeometries(pieces)
    latitude = np.radians(np.clip(shapes.y, -MAX_LATITUDE, MAX_LATITUDE))
    points = EARTH_RADIUS * np.column_stack(
        [np.radians(shapes.x), np.log(np.tan(np.pi / 4 + latitude / 2))]
    )
    if clockwise.any():
        is_shell = np.diff(shapes.ring_piece, prepend=-1) > 0
        needs_reversal = (
            signed_areas(points, shapes.vertices_per_ring) > 0
        ) == is_shell
        needs_reversal &= clockwise[shapes.piece_row[shapes.ring_piece]]
        bounds = offsets(shapes.vertices_per_ring)
        ring_idx = shapes.vertex_ring
        vertex_idx = np.arange(len(points))
        points = points[
            np.where(
                needs_reversal[ring_idx],
                bounds[ring_idx] + bounds[ring_idx + 1] - 1 - vertex_idx,
                vertex_idx,
            )
        ]
    bbox_min = np.full((2, len(pieces)), np.inf)
    bbox_max = np.full((2, len(pieces)), -np.inf)
    for axis in (0, 1):
        np.minimum.at(bbox_min[axis], shapes.vertex_row, points[:, axis])
        np.maximum.at(bbox_max[axis], shapes.vertex_row, points[:, axis])
    rings = split(
        points.astype("<f8").tobytes(), shapes.vertices_per_ring * VERTEX_BYTES
    )
    return np.vstack([bbox_min, bbox_max]), split(
        split(rings, shapes.rings_per_piece), shapes.pieces_per_row
    )


def signed_areas(points: np.ndarray, vertex_counts: np.ndarray) -> np.ndarray:
    """Return the signed area of each consecutive ring in ``points``, positive for counter-clockwise rings."""
    ring_idx = np.repeat(np.arange(len(vertex_counts)), vertex_counts)
    x, y = (points - points[offsets(vertex_counts)[ring_idx]]).T
    return (
        np.bincount(
            ring_idx[:-1], x[:-1] * y[1:] - x[1:] * y[:-1], minlength=len(vertex_counts)
        )
        / 2
    )
