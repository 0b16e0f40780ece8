"""Read back the files written by :func:`mapslice.sinks.gis.write_layers` to verify their contents."""

import shutil
import sqlite3
import struct
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapslice import files, schema
from mapslice.kernels.arrays import (
    build_list_array,
    offsets,
    parent_indices,
    build_struct_array,
)
from mapslice.runtime import arrow_schema, locate, task_count
from mapslice.sinks import shapefile, spatialite
from mapslice.sinks.gis import FORMATS, WORK_DIR_SETTING
from mapslice.sinks.projected import VERTEX_BYTES, signed_areas

_BATCH_ROWS, _BATCH_BYTES = 5_000, 8 << 20
_RANGE_ROWS, _TO_THE_END = 100_000, 1 << 62


def read_layers(
    manifest: DataFrame, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read all layers into one DataFrame of Web Mercator features. ``columns`` limits which attributes are decoded.

    Each file is split across tasks by row range, and each task holds one batch at a time. SQLite cannot read remote
    storage, so a single task copies a remote database to ``spark.mapslice.sqliteWorkDir``, or loads it into memory
    if that is unset. Shapefiles do not distinguish nulls from blank strings or preserve trailing spaces.
    """
    spark = manifest.sparkSession
    folder = locate(spark, folder)
    selected_columns = (
        schema.feature_fields().keys()
        if columns is None
        else {"dataset", "geom", *columns}
    )
    fields = {
        name: data_type
        for name, data_type in schema.feature_fields().items()
        if name in selected_columns
    }
    ddl = schema.ddl({"geom_layer": "string", **fields})
    layer_files = manifest.where(manifest["path"].rlike(rf"\.({'|'.join(FORMATS)})$"))
    is_mounted = files.to_local_path(folder) is not None
    split_rows = (
        f"if({is_mounted} OR endswith(path, '.shp'), {_RANGE_ROWS}, {_TO_THE_END})"
    )
    splits = layer_files.selectExpr(
        "*", f"explode(sequence(0, greatest(n_features - 1, 0), {split_rows})) AS start"
    )
    # Leave the last range open-ended so that the whole file is read regardless of the manifest's row count.
    stop_expr = f"if(start + {split_rows} < n_features, start + {split_rows}, {_TO_THE_END}) AS stop"
    return (
        splits.selectExpr(
            "url_decode(folder) AS dataset", "geom_layer", "path", "start", stop_expr
        )
        .repartition(task_count(spark, splits.count()))
        .mapInArrow(
            partial(
                _read, folder, spark.conf.get(WORK_DIR_SETTING, None), arrow_schema(ddl)
            ),
            ddl,
        )
    )


def _read(
    folder: str,
    work_dir: str | None,
    output_schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        path = files.join(folder, split["path"])
        layer = split["geom_layer"]
        rows = range(split["start"], split["stop"])
        if path.endswith(".shp"):
            decoded = _read_shapefile(path, layer, output_schema, rows)
        else:
            decoded = _read_spatialite(path, layer, output_schema, rows, work_dir)
        for pieces, values in decoded:
            n_rows = len(pieces)
            values |= {
                name: pa.repeat(split[name], n_rows)
                for name in ("dataset", "geom_layer")
            }
            values["geom"] = build_struct_array(
                kind=values["geom_layer"], pieces=pieces
            )
            columns = [
                (
                    values[field.name]
                    if field.name in values
                    else pa.nulls(n_rows, field.type)
                )
                for field in output_schema
            ]
            yield from pa.table(columns, output_schema).to_batches(_BATCH_ROWS)


def _attribute_columns(layer: str) -> list[str]:
    return [
        name for name in schema.layer_fields(layer) if name not in ("dataset", "geom")
    ]


def _as_pieces(points: np.ndarray, ring_sizes, piece_sizes, row_sizes) -> pa.Array:
    return build_list_array(
        build_list_array(
            build_list_array(
                build_struct_array(x=points[:, 0], y=points[:, 1]), ring_sizes
            ),
            piece_sizes,
        ),
        row_sizes,
    )


def _decode_points(buffers: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(buffers), "<f8").reshape(-1, 2)


@contextmanager
def _open_database(path: str, work_dir: str | None) -> Iterator[sqlite3.Connection]:
    mounted_path = files.to_local_path(path)
    with spatialite.work_file(None if mounted_path else work_dir) as temp_path:
        if temp_path:
            with files.open_file(path) as source, open(temp_path, "wb") as target:
                shutil.copyfileobj(source, target, files.COPY_BUFFER_BYTES)
        local_path = mounted_path or temp_path
        db_uri = (
            f"file:{quote(local_path)}?mode=ro&immutable=1"
            if local_path
            else ":memory:"
        )
        with closing(sqlite3.connect(db_uri, uri=True)) as conn:
            if not local_path:
                conn.deserialize(files.read_bytes(path))
            yield conn


def _read_spatialite(
    path: str, layer: str, output_schema: pa.Schema, rows: range, work_dir: str | None
) -> Iterator[tuple[pa.Array, dict]]:
    names = [name for name in _attribute_columns(layer) if name in output_schema.names]
    with _open_database(path, work_dir) as conn:
        table, geom_column = conn.execute(
            "SELECT f_table_name, f_geometry_column FROM geometry_columns"
        ).fetchone()
        select_list = ", ".join(f'"{name}"' for name in (geom_column, *names))
        buffered, n_bytes = [], 0
        query = f'SELECT {select_list} FROM "{table}" WHERE rowid > ? AND rowid <= ?'
        for record in conn.execute(query, (rows.start, rows.stop)):
            buffered.append(record)
            n_bytes += len(record[0] or b"")
            if len(buffered) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield _decode_records(buffered, names, layer, output_schema)
                buffered, n_bytes = [], 0
        if buffered:
            yield _decode_records(buffered, names, layer, output_schema)


def _decode_records(
    records: list[tuple], names: list[str], layer: str, output_schema: pa.Schema
) -> tuple[pa.Array, dict]:
    blobs, *columns = zip(*records)
    shapes = [_decode_blob_pieces(blob, layer) if blob else [] for blob in blobs]
    pieces = [piece for shape in shapes for piece in shape]
    rings = [ring for piece in pieces for ring in piece]
    sizes = (
        [len(ring) // VERTEX_BYTES for ring in rings],
        list(map(len, pieces)),
        list(map(len, shapes)),
    )
    values = {
        name: pa.array(column, output_schema.field(name).type)
        for name, column in zip(names, columns)
    }
    return _as_pieces(_decode_points(rings), *sizes), values


def _decode_blob_pieces(blob: bytes, layer: str) -> list[list[bytes]]:
    offset = struct.calcsize(spatialite.BLOB_HEAD)

    def read_bytes(n_bytes: int) -> bytes:
        nonlocal offset
        offset += n_bytes
        return blob[offset - n_bytes : offset]

    def read_count() -> int:
        return int.from_bytes(read_bytes(4), "little")

    if layer == "point":
        return [[read_bytes(VERTEX_BYTES)]]
    pieces = []
    for _ in range(read_count()):
        read_bytes(struct.calcsize(spatialite.PIECE_HEAD))
        pieces.append(
            [
                read_bytes(read_count() * VERTEX_BYTES)
                for _ in range(read_count() if layer == "polygon" else 1)
            ]
        )
    return pieces


def _read_shapefile(
    path: str, layer: str, output_schema: pa.Schema, rows: range
) -> Iterator[tuple[pa.Array, dict]]:
    stem = path.removesuffix(".shp")
    with files.open_file(path) as shp, files.open_file(
        f"{stem}.shx"
    ) as shx, files.open_file(f"{stem}.dbf") as dbf:
        n_rows, header_bytes, record_bytes = struct.unpack("<I2H", dbf.read_at(8, 4))
        header, start_row, stop_row = (
            dbf.read_at(header_bytes, 0),
            rows.start,
            min(rows.stop, n_rows),
        )
        while start_row < stop_row:
            entries = shx.read_at(
                8 * min(_BATCH_ROWS, stop_row - start_row),
                shapefile.HEADER_BYTES + 8 * start_row,
            )
            starts, sizes = (
                2 * np.frombuffer(entries, ">i4").astype(np.int64).reshape(-1, 2).T
            )
            count = max(
                1, int(np.searchsorted(np.cumsum(sizes + record_bytes), _BATCH_BYTES))
            )
            shapes = shp.read_at(int(sizes[:count].sum()) + 8 * count, int(starts[0]))
            records = np.frombuffer(
                dbf.read_at(
                    count * record_bytes, header_bytes + start_row * record_bytes
                ),
                np.uint8,
            )
            yield _decode_shape_pieces(shapes, layer), _decode_attributes(
                header, records.reshape(count, record_bytes), layer, output_schema
            )
            start_row += count


def _decode_shape_pieces(content: bytes, layer: str) -> pa.Array:
    point_buffers = []
    ring_sizes = []
    rings_per_row = []
    offset = 0
    while offset < len(content):
        end = offset + 8 + 2 * struct.unpack_from(">i", content, offset + 4)[0]
        shape_type = struct.unpack_from("<i", content, offset + 8)[0]
        bounds = [0, 1] if shape_type else [0]
        if shape_type > shapefile.SHAPE_TYPES["point"]:
            n_rings, n_points = struct.unpack_from("<2i", content, offset + 44)
            bounds = [
                *struct.unpack_from(f"<{n_rings}i", content, offset + 52),
                n_points,
            ]
        point_buffers.append(content[end - bounds[-1] * VERTEX_BYTES : end])
        ring_sizes += [stop - start for start, stop in zip(bounds, bounds[1:])]
        rings_per_row.append(len(bounds) - 1)
        offset = end
    points = _decode_points(point_buffers)
    ring_row = parent_indices(np.array(rings_per_row, np.int64))
    is_piece_start = np.ones(len(ring_sizes), bool)
    if layer == "polygon":
        is_piece_start = _are_shells(
            points, np.array(ring_sizes, np.int64), np.diff(ring_row, prepend=-1) > 0
        )
    piece_sizes = np.diff(np.flatnonzero(is_piece_start), append=len(ring_sizes))
    return _as_pieces(
        points,
        ring_sizes,
        piece_sizes,
        np.bincount(ring_row[is_piece_start], minlength=len(point_buffers)),
    )


def _are_shells(
    points: np.ndarray, ring_sizes: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return a mask of the shells: each record's first ring and all clockwise rings.

    A ring collapsed to zero area at the map edge is a hole if it lies within the preceding shell's bounding box.
    """
    areas = signed_areas(points, ring_sizes)
    bounds = offsets(ring_sizes)
    is_shell = is_first | (areas < 0)
    for ring in np.flatnonzero(~is_first & (areas == 0)):
        shell = next(i for i in range(ring - 1, -1, -1) if is_shell[i])
        inner, outer = (points[bounds[i] : bounds[i + 1]] for i in (ring, shell))
        is_shell[ring] = (inner.min(axis=0) < outer.min(axis=0)).any() or (
            inner.max(axis=0) > outer.max(axis=0)
        ).any()
    return is_shell


def _decode_attributes(
    header: bytes, records: np.ndarray, layer: str, output_schema: pa.Schema
) -> dict:
    field_to_column = dict(
        zip(shapefile.field_names(_attribute_columns(layer)), _attribute_columns(layer))
    )
    values, position, n_rows = {}, 1, len(records)
    for name, width in struct.iter_unpack("<11s5xB15x", header[32:-1]):
        if (
            column := field_to_column.get(name.rstrip(b"\0").decode())
        ) in output_schema.names:
            buffer = pa.py_buffer(records[:, position : position + width].tobytes())
            text = (
                pa.Array.from_buffers(pa.binary(width), n_rows, [None, buffer])
                .cast(pa.binary())
                .cast(pa.string())
            )
            data_type = output_schema.field(column).type
            text = (
                pc.utf8_rtrim(text, " ")
                if data_type == pa.string()
                else pc.utf8_trim(text, " ")
            )
            values[column] = pc.if_else(pc.equal(text, ""), None, text).cast(data_type)
        position += width
    return values
