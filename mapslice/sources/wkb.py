"""Decoder for well-known binary (WKB), the geometry encoding used by spatial databases and GeoParquet."""

import struct
from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from mapslice.kernels.arrays import build_list_array, build_pieces_array
from mapslice.schema import GEOM_TYPE

_GEOMETRY_KINDS = {1: "point", 2: "line", 3: "polygon"}
_COLLECTION_TYPES = (4, 5, 6, 7)
_HAS_Z = 0x80000000
_HAS_M = 0x40000000
_HAS_SRID = 0x20000000


def from_wkb(blob: Column) -> Column:
    """Parse ISO or extended WKB into an array of single-part geometries. Z and M coordinates are dropped."""
    return arrow_udf(_decode, f"array<{GEOM_TYPE}>")(blob)


def _decode(blobs: pa.Array) -> pa.Array:
    rows = [
        list(_iter_geometries(BytesIO(blob))) if blob else []
        for blob in blobs.to_pylist()
    ]
    kinds = pa.array([kind for row in rows for kind, _ in row], pa.string())
    pieces = build_pieces_array([[piece] for row in rows for _, piece in row])
    return build_list_array(
        pa.StructArray.from_arrays([kinds, pieces], ["kind", "pieces"]),
        [len(row) for row in rows],
    )


def _iter_geometries(stream: BytesIO) -> Iterator[tuple[str, list[np.ndarray]]]:
    byte_order = "<" if stream.read(1) == b"\x01" else ">"

    def read_uint32() -> int:
        return struct.unpack(byte_order + "I", stream.read(4))[0]

    def read_points(count: int) -> np.ndarray:
        return np.frombuffer(
            stream.read(8 * n_dims * count), byte_order + "f8"
        ).reshape(count, n_dims)[:, :2]

    type_code = read_uint32()
    dim_code, geom_type = divmod(type_code & 0xFFFF, 1000)
    n_dims = (
        2 + (dim_code + 1) // 2 + bool(type_code & _HAS_Z) + bool(type_code & _HAS_M)
    )
    if type_code & _HAS_SRID:
        read_uint32()
    if geom_type in _COLLECTION_TYPES:
        for _ in range(read_uint32()):
            yield from _iter_geometries(stream)
    elif geom_type in _GEOMETRY_KINDS:
        n_rings = read_uint32() if _GEOMETRY_KINDS[geom_type] == "polygon" else 1
        yield _GEOMETRY_KINDS[geom_type], [
            read_points(1 if _GEOMETRY_KINDS[geom_type] == "point" else read_uint32())
            for _ in range(n_rings)
        ]
    else:
        raise ValueError(f"unsupported WKB geometry type {type_code}")
