"""Streaming writer for a single-layer SpatiaLite file.

SQLite requires a seekable file. With a mounted work directory, the database is built there in constant memory.
Without one, for example when writing to an object store, it is built in memory.
"""

import os
import shutil
import sqlite3
import struct
from collections.abc import Iterator
from contextlib import closing, contextmanager

import numpy as np
import pyarrow as pa

from mapslice.files import COPY_BUFFER_BYTES, ManagedDirectory
from mapslice.sinks.projected import PROJ4, SRID, VERTEX_BYTES, WKT, LayerFile

# Geometry class codes. Lines and polygons are stored as multi-part geometries so that each file has a single class.
SINGLE_CLASSES = {"point": 1, "line": 2, "polygon": 3}
STORED_CLASSES = {"point": 1, "line": 5, "polygon": 6}
_GEOMETRY_TYPE_NAMES = {
    "point": "POINT",
    "line": "MULTILINESTRING",
    "polygon": "MULTIPOLYGON",
}
_COLUMN_TYPES = {
    pa.bool_(): "BOOLEAN",
    pa.int32(): "INTEGER",
    pa.int64(): "BIGINT",
    pa.float64(): "FLOAT",
}

# Blob layout: header (start marker, byte order, SRID, extent, marker, class), coordinates, end marker.
BLOB_HEAD = "<2Bi4dBi"
PIECE_HEAD = "<Bi"
COUNT = "<i"

_COORDINATE_SYSTEM = (SRID, "epsg", SRID, "WGS 84 / Pseudo-Mercator", PROJ4, WKT)
_CATALOG_DDL = """
    CREATE TABLE spatial_ref_sys (
        srid INTEGER NOT NULL PRIMARY KEY, auth_name TEXT NOT NULL, auth_srid INTEGER NOT NULL,
        ref_sys_name TEXT NOT NULL, proj4text TEXT NOT NULL, srtext TEXT NOT NULL);
    CREATE TABLE geometry_columns (
        f_table_name TEXT NOT NULL, f_geometry_column TEXT NOT NULL, geometry_type INTEGER NOT NULL,
        coord_dimension INTEGER NOT NULL, srid INTEGER NOT NULL, spatial_index_enabled INTEGER NOT NULL,
        PRIMARY KEY (f_table_name, f_geometry_column));
"""


def write(file: LayerFile) -> int:
    """Write a database with a ``points``, ``lines`` or ``polygons`` table and return the row count."""
    with work_file(file.work_dir) as path, closing(
        sqlite3.connect(path or ":memory:")
    ) as conn:
        n_rows = _populate_database(conn, file)
        if path:
            with open(path, "rb") as source, file.create(
                file.name, os.path.getsize(path)
            ) as stream:
                shutil.copyfileobj(source, stream, COPY_BUFFER_BYTES)
        else:
            with file.create(file.name, len(content := conn.serialize())) as stream:
                stream.write(content)
    return n_rows


@contextmanager
def work_file(work_dir: str | None) -> Iterator[str | None]:
    """Yield a path in a new subdirectory of ``work_dir`` that is removed on exit, or ``None`` without ``work_dir``."""
    if not work_dir:
        yield None
        return
    temp_dir = ManagedDirectory(work_dir, ".sqlite")
    os.makedirs(temp_dir.path)
    try:
        yield os.path.join(temp_dir.path, "layer")
    finally:
        temp_dir.remove()


def _populate_database(conn: sqlite3.Connection, file: LayerFile) -> int:
    table, n_rows = f"{file.layer}s", 0
    columns_ddl = ", ".join(
        f'"{field.name}" {_COLUMN_TYPES.get(field.type, "TEXT")}'
        for field in file.fields
    )
    geometry_column = (table, "geom", STORED_CLASSES[file.layer], 2, SRID, 0)
    conn.executescript(
        f"PRAGMA journal_mode = OFF; PRAGMA synchronous = OFF; {_CATALOG_DDL}"
    )
    conn.execute(
        "INSERT INTO spatial_ref_sys VALUES (?, ?, ?, ?, ?, ?)", _COORDINATE_SYSTEM
    )
    conn.execute(
        "INSERT INTO geometry_columns VALUES (?, ?, ?, ?, ?, ?)", geometry_column
    )
    conn.execute(
        f"CREATE TABLE {table} (fid INTEGER PRIMARY KEY, {columns_ddl}, geom {_GEOMETRY_TYPE_NAMES[file.layer]})"
    )
    for attributes, shapes in file.rows:
        columns = {
            f'"{column}"': _to_sqlite_values(values)
            for column, values in zip(attributes.column_names, attributes.columns)
            if values.null_count < len(values)
        }
        columns["geom"] = shapes.to_numpy(zero_copy_only=False)
        placeholders = ", ".join("?" * len(columns))
        conn.executemany(
            f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({placeholders})",
            zip(*columns.values()),
        )
        n_rows += len(shapes)
    conn.commit()
    return n_rows


def _to_sqlite_values(column: pa.ChunkedArray) -> list:
    if not pa.types.is_string(column.type):
        return column.to_pylist()
    # SQLite stores NaN as NULL, and Python binds it several times faster than None.
    return np.where(column.is_valid().to_numpy(), column.to_numpy(), np.nan).tolist()


def encode_shape(
    layer: str, bbox: list[float], pieces: list[list[bytes]]
) -> bytes | None:
    """Encode a geometry as a SpatiaLite blob, or return ``None`` if it has no vertices."""
    if bbox[0] > bbox[2]:
        return None
    chunks = [
        struct.pack(BLOB_HEAD, 0x00, 0x01, SRID, *bbox, 0x7C, STORED_CLASSES[layer])
    ]
    if layer == "point":
        return chunks[0] + pieces[0][0][:VERTEX_BYTES] + b"\xfe"
    if layer == "line":
        pieces = [[linestring] for piece in pieces for linestring in piece]
    chunks.append(struct.pack(COUNT, len(pieces)))
    for piece in pieces:
        chunks.append(struct.pack(PIECE_HEAD, 0x69, SINGLE_CLASSES[layer]))
        if layer == "polygon":
            chunks.append(struct.pack(COUNT, len(piece)))
        for ring in piece:
            chunks += (struct.pack(COUNT, len(ring) // VERTEX_BYTES), ring)
    return b"".join([*chunks, b"\xfe"])
